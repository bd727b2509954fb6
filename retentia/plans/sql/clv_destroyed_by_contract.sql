-- Lifetime value lost per contract.
WITH h AS (SELECT CAST(sum(tenure) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(tenure) FILTER (WHERE Churn_Binary = 0), 0) AS h FROM clean_accounts),
g AS (
    SELECT Contract, count(*) FILTER (WHERE Churn_Binary = 1) AS churned_customers, CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_monthly_churned,
           CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(TotalCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_clv_at_churn
    FROM clean_accounts GROUP BY Contract)
SELECT Contract, churned_customers, avg_monthly_churned, avg_clv_at_churn,
       avg_monthly_churned * h.h AS projected_clv_if_retained,
       avg_monthly_churned * h.h - avg_clv_at_churn AS clv_gap_per_churner,
       churned_customers * (avg_monthly_churned * h.h - avg_clv_at_churn) AS total_clv_destroyed
FROM g CROSS JOIN h
