-- Value gained per contract if churners stayed longer.
WITH g AS (
    SELECT Contract, count(*) FILTER (WHERE Churn_Binary = 1) AS churned_customers, CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS a,
           CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(TotalCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_clv_at_churn
    FROM clean_accounts GROUP BY Contract)
SELECT Contract, churned_customers, a AS avg_monthly_churned, avg_clv_at_churn, a * 3 AS clv_uplift_per_churner_3mo, churned_customers * a * 3 AS total_clv_uplift_3mo, a * 6 AS clv_uplift_per_churner_6mo, churned_customers * a * 6 AS total_clv_uplift_6mo, a * 12 AS clv_uplift_per_churner_12mo, churned_customers * a * 12 AS total_clv_uplift_12mo,
       0.85 * a * 6 AS max_cost_per_customer_for_6mo_retention
FROM g
