-- Five overlapping demographic segments side by side.
SELECT 'SeniorCitizen = Yes' AS demographic_segment, count(*) FILTER (WHERE SeniorCitizen = 'Yes') AS customers,
       count(*) FILTER (WHERE SeniorCitizen = 'Yes' AND Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE SeniorCitizen = 'Yes' AND Churn_Binary = 1) / nullif(count(*) FILTER (WHERE SeniorCitizen = 'Yes'), 0) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE SeniorCitizen = 'Yes' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE SeniorCitizen = 'Yes' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
FROM clean_accounts
UNION ALL
SELECT 'Partner = No' AS demographic_segment, count(*) FILTER (WHERE Partner = 'No') AS customers,
       count(*) FILTER (WHERE Partner = 'No' AND Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Partner = 'No' AND Churn_Binary = 1) / nullif(count(*) FILTER (WHERE Partner = 'No'), 0) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Partner = 'No' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE Partner = 'No' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
FROM clean_accounts
UNION ALL
SELECT 'Dependents = No' AS demographic_segment, count(*) FILTER (WHERE Dependents = 'No') AS customers,
       count(*) FILTER (WHERE Dependents = 'No' AND Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Dependents = 'No' AND Churn_Binary = 1) / nullif(count(*) FILTER (WHERE Dependents = 'No'), 0) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Dependents = 'No' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE Dependents = 'No' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
FROM clean_accounts
UNION ALL
SELECT 'Gender = Female' AS demographic_segment, count(*) FILTER (WHERE gender = 'Female') AS customers,
       count(*) FILTER (WHERE gender = 'Female' AND Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE gender = 'Female' AND Churn_Binary = 1) / nullif(count(*) FILTER (WHERE gender = 'Female'), 0) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE gender = 'Female' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE gender = 'Female' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
FROM clean_accounts
UNION ALL
SELECT 'Gender = Male' AS demographic_segment, count(*) FILTER (WHERE gender = 'Male') AS customers,
       count(*) FILTER (WHERE gender = 'Male' AND Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE gender = 'Male' AND Churn_Binary = 1) / nullif(count(*) FILTER (WHERE gender = 'Male'), 0) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE gender = 'Male' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE gender = 'Male' AND Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_at_risk
FROM clean_accounts
