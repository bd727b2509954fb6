-- Churn with and without each protective add-on.
WITH u AS (
    SELECT 'OnlineSecurity' AS service_name, OnlineSecurity AS has_service, Churn_Binary, MonthlyCharges FROM clean_accounts
    UNION ALL SELECT 'OnlineBackup', OnlineBackup, Churn_Binary, MonthlyCharges FROM clean_accounts
    UNION ALL SELECT 'DeviceProtection', DeviceProtection, Churn_Binary, MonthlyCharges FROM clean_accounts
    UNION ALL SELECT 'TechSupport', TechSupport, Churn_Binary, MonthlyCharges FROM clean_accounts),
g AS (
    SELECT service_name, has_service, count(*) AS customers, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
           100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
           CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge
    FROM u WHERE has_service IN ('Yes', 'No') GROUP BY 1, 2)
SELECT service_name, has_service, customers, churned, churn_rate_pct, avg_monthly_charge,
       churn_rate_pct - max(CASE WHEN has_service = 'No' THEN churn_rate_pct END) OVER (PARTITION BY service_name) AS delta_vs_no_service_pp,
       CASE WHEN has_service = 'No' THEN churn_rate_pct / nullif(max(CASE WHEN has_service = 'Yes' THEN churn_rate_pct END) OVER (PARTITION BY service_name), 0) END AS risk_multiplier_without_service
FROM g
