-- Monthly churn over the first two years with a risk flag.
SELECT tenure, count(*) AS customers_at_tenure, count(*) FILTER (WHERE Churn_Binary = 1) AS churned_at_tenure,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS mrr_lost,
       CASE WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.50 THEN 'CRITICAL'
            WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.35 THEN 'HIGH'
            WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.20 THEN 'MODERATE' ELSE 'LOW' END AS risk_flag
FROM clean_accounts WHERE tenure BETWEEN 1 AND 24 GROUP BY tenure
