-- Priority per value tier, contract and tenure band cell (three tiers).
WITH g AS (
    SELECT CASE WHEN MonthlyCharges >= (SELECT lower_bound FROM value_tiers WHERE tier_order = 1) THEN (SELECT tier FROM value_tiers WHERE tier_order = 1) WHEN MonthlyCharges >= (SELECT lower_bound FROM value_tiers WHERE tier_order = 2) THEN (SELECT tier FROM value_tiers WHERE tier_order = 2) ELSE (SELECT tier FROM value_tiers WHERE tier_order = 3) END AS value_tier, Contract, tenure_band, count(*) AS customers, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
           100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
           CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly,
           CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS seg_mrr,
           CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
    FROM clean_accounts GROUP BY 1, 2, 3 HAVING count(*) >= 30)
SELECT value_tier, Contract, tenure_band, customers, churned, churn_rate_pct, avg_monthly, seg_mrr, annual_at_risk,
       CASE WHEN round(CAST(churn_rate_pct AS DECIMAL(38,12)), 2) >= 50 AND round(CAST(avg_monthly AS DECIMAL(38,12)), 2) >= 65 THEN '1 — CRITICAL'
            WHEN round(CAST(churn_rate_pct AS DECIMAL(38,12)), 2) >= 35 AND round(CAST(avg_monthly AS DECIMAL(38,12)), 2) >= 65 THEN '2 — HIGH'
            WHEN round(CAST(churn_rate_pct AS DECIMAL(38,12)), 2) >= 20 AND round(CAST(avg_monthly AS DECIMAL(38,12)), 2) >= 65 THEN '3 — MODERATE'
            ELSE '4 — MONITOR' END AS retention_priority
FROM g
