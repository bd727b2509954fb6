-- Expected churners and revenue loss over the next year per tenure band.
WITH g AS (
    SELECT tenure_band,
           CAST(round(CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DECIMAL(38,10)) / count(*), 4) AS DECIMAL(6,4)) AS r,
           count(*) FILTER (WHERE Churn_Binary = 0) AS active_customers,
           CAST(round(CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DECIMAL(38,10)) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0), 2) AS DECIMAL(10,2)) AS avg_monthly_active,
           CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DECIMAL(20,2)) AS active_mrr
    FROM clean_accounts GROUP BY tenure_band)
SELECT tenure_band, active_customers, avg_monthly_active, active_mrr, r AS observed_churn_rate,
       CAST(r * 100 AS DOUBLE) AS historical_churn_rate_pct,
       CAST(active_customers * r AS DOUBLE) AS expected_churners_12mo,
       CAST(active_customers * r * avg_monthly_active AS DOUBLE) AS projected_mrr_loss_monthly,
       CAST(active_customers * r * avg_monthly_active * 12 AS DOUBLE) AS projected_annual_revenue_loss,
       CAST(active_customers * r * avg_monthly_active * 6 AS DOUBLE) AS savings_if_churn_halved
FROM g WHERE active_customers > 0
