-- Portfolio value, value lost with churners and value had they stayed.
WITH b AS (
    SELECT CAST(sum(TotalCharges) AS DECIMAL(20,2)) AS total_portfolio_clv,
           CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 1) AS DECIMAL(20,2)) AS total_clv_of_churners,
           CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) AS clv_retained,
           count(*) FILTER (WHERE Churn_Binary = 1) AS total_churned_customers, count(*) AS total_customers,
           CAST(sum(tenure) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(tenure) FILTER (WHERE Churn_Binary = 0), 0) AS h, CAST(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS a
    FROM clean_accounts)
SELECT total_portfolio_clv, total_clv_of_churners,
       CAST(total_clv_of_churners AS DOUBLE) / nullif(total_churned_customers, 0) AS avg_clv_per_churner,
       clv_retained / nullif(total_customers - total_churned_customers, 0) AS avg_clv_per_retained_customer,
       total_churned_customers * a * h AS projected_clv_if_churners_stayed,
       total_churned_customers * a * h - CAST(total_clv_of_churners AS DOUBLE) AS total_clv_destroyed,
       a * h - CAST(total_clv_of_churners AS DOUBLE) / nullif(total_churned_customers, 0) AS clv_gap_per_churner,
       total_churned_customers, total_customers,
       100.0::DOUBLE * total_churned_customers / nullif(total_customers, 0) AS churn_rate_pct
FROM b
