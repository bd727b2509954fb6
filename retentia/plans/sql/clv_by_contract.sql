-- Lifetime value per contract as multiples of month-to-month.
WITH g AS (
    SELECT Contract, count(*) AS customers, CAST(sum(TotalCharges) AS DOUBLE) / nullif(count(TotalCharges), 0) AS avg_clv, CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / nullif(count(TotalCharges) FILTER (WHERE Churn_Binary = 1), 0) AS avg_clv_churned,
           CAST(sum(TotalCharges) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(TotalCharges) FILTER (WHERE Churn_Binary = 0), 0) AS avg_clv_retained, CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly, CAST(sum(tenure) AS DOUBLE) / nullif(count(tenure), 0) AS avg_tenure
    FROM clean_accounts GROUP BY Contract)
SELECT *, avg_clv / nullif(max(CASE WHEN Contract = 'Month-to-month' THEN avg_clv END) OVER (), 0) AS clv_multiple,
       avg_clv - max(CASE WHEN Contract = 'Month-to-month' THEN avg_clv END) OVER () AS clv_uplift
FROM g
