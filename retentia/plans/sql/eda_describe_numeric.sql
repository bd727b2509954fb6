-- Summary statistics of each numeric column.
SELECT 'SeniorCitizen' AS "column", count(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) AS count, avg(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) AS mean,
       CASE WHEN count(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) >= 2 THEN stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) END AS std, min(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) AS min,
       quantile_cont(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, 0.25) AS p25, quantile_cont(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, 0.5) AS p50, quantile_cont(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, 0.75) AS p75, max(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) AS max
FROM clean_accounts
UNION ALL
SELECT 'tenure' AS "column", count(CAST(tenure AS DOUBLE)) AS count, avg(CAST(tenure AS DOUBLE)) AS mean,
       CASE WHEN count(CAST(tenure AS DOUBLE)) >= 2 THEN stddev_samp(CAST(tenure AS DOUBLE)) END AS std, min(CAST(tenure AS DOUBLE)) AS min,
       quantile_cont(CAST(tenure AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure AS DOUBLE), 0.75) AS p75, max(CAST(tenure AS DOUBLE)) AS max
FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS "column", count(CAST(MonthlyCharges AS DOUBLE)) AS count, avg(CAST(MonthlyCharges AS DOUBLE)) AS mean,
       CASE WHEN count(CAST(MonthlyCharges AS DOUBLE)) >= 2 THEN stddev_samp(CAST(MonthlyCharges AS DOUBLE)) END AS std, min(CAST(MonthlyCharges AS DOUBLE)) AS min,
       quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(MonthlyCharges AS DOUBLE), 0.75) AS p75, max(CAST(MonthlyCharges AS DOUBLE)) AS max
FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS "column", count(CAST(TotalCharges AS DOUBLE)) AS count, avg(CAST(TotalCharges AS DOUBLE)) AS mean,
       CASE WHEN count(CAST(TotalCharges AS DOUBLE)) >= 2 THEN stddev_samp(CAST(TotalCharges AS DOUBLE)) END AS std, min(CAST(TotalCharges AS DOUBLE)) AS min,
       quantile_cont(CAST(TotalCharges AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(TotalCharges AS DOUBLE), 0.75) AS p75, max(CAST(TotalCharges AS DOUBLE)) AS max
FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS "column", count(CAST(Churn_Binary AS DOUBLE)) AS count, avg(CAST(Churn_Binary AS DOUBLE)) AS mean,
       CASE WHEN count(CAST(Churn_Binary AS DOUBLE)) >= 2 THEN stddev_samp(CAST(Churn_Binary AS DOUBLE)) END AS std, min(CAST(Churn_Binary AS DOUBLE)) AS min,
       quantile_cont(CAST(Churn_Binary AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(Churn_Binary AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(Churn_Binary AS DOUBLE), 0.75) AS p75, max(CAST(Churn_Binary AS DOUBLE)) AS max
FROM clean_accounts
