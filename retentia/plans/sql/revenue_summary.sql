-- Monthly and annual revenue lost to churn.
SELECT CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS total_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0) AS DECIMAL(20,2)) AS retained_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_revenue_at_risk,
       100.0::DOUBLE * CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(MonthlyCharges), 0) AS DOUBLE), 0) AS pct_mrr_lost,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_all,
       CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_monthly_churned,
       CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0) AS avg_monthly_retained,
       CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(TotalCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_total_charges_churned
FROM clean_accounts
