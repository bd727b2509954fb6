-- Realised and projected lifetime value by contract and churn status.
WITH h AS (SELECT CAST(sum(tenure) FILTER (WHERE Churn_Binary = 0) AS DOUBLE) / nullif(count(tenure) FILTER (WHERE Churn_Binary = 0), 0) AS h FROM clean_accounts)
SELECT Contract, Churn, count(*) AS n,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly,
       CAST(sum(tenure) AS DOUBLE) / nullif(count(tenure), 0) AS avg_tenure,
       min(TotalCharges) AS min_total, max(TotalCharges) AS max_total,
       CAST(sum(TotalCharges) AS DECIMAL(20,2)) AS sum_total,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) * any_value(h.h) AS projected_clv
FROM clean_accounts CROSS JOIN h
GROUP BY Contract, Churn
