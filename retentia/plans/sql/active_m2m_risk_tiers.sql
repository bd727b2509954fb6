-- Expected churners among active month-to-month accounts per tenure tier.
WITH g AS (
    SELECT CASE WHEN tenure BETWEEN 0 AND 12 THEN 'CRITICAL — 0 to 12 months' WHEN tenure BETWEEN 13 AND 24 THEN 'HIGH — 13 to 24 months' ELSE 'MODERATE — 25+ months' END AS risk_tier,
           CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) AS tier_rate,
           count(*) FILTER (WHERE Churn_Binary = 0) AS active_m2m_customers,
           CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0) AS avg_monthly_charge,
           CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DECIMAL(20,2)) AS total_mrr_at_risk,
           CAST(sum(tenure) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(tenure) FILTER (WHERE Churn_Binary = 0), 0) AS avg_tenure_months
    FROM clean_accounts WHERE Contract = 'Month-to-month' GROUP BY 1)
SELECT risk_tier, active_m2m_customers, avg_monthly_charge, total_mrr_at_risk,
       CAST(total_mrr_at_risk * 12 AS DECIMAL(20,2)) AS annualised_mrr_at_risk, avg_tenure_months, tier_rate,
       active_m2m_customers * tier_rate AS estimated_churners,
       avg_monthly_charge * active_m2m_customers * tier_rate AS estimated_mrr_loss
FROM g WHERE active_m2m_customers > 0
