-- Active high-bill accounts by outreach priority.
WITH g AS (
    SELECT CASE WHEN Contract = 'Month-to-month' AND tenure <= 12 THEN '1 — CRITICAL (contact 48h)'
                WHEN Contract = 'Month-to-month' AND tenure <= 24 THEN '2 — HIGH (contact this week)'
                WHEN Contract = 'Month-to-month' THEN '3 — MODERATE (next campaign)'
                ELSE '4 — STANDARD (automated nurture)' END AS outreach_priority,
           CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) AS tier_rate,
           count(*) FILTER (WHERE Churn_Binary = 0) AS active_customers,
           CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0) AS avg_monthly_charge,
           CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DECIMAL(20,2)) AS total_mrr
    FROM clean_accounts WHERE MonthlyCharges >= 65.00 GROUP BY 1)
SELECT outreach_priority, active_customers, avg_monthly_charge, total_mrr, tier_rate,
       active_customers * tier_rate AS estimated_churners,
       0.25 * active_customers * tier_rate * avg_monthly_charge AS mrr_recoverable
FROM g WHERE active_customers > 0
