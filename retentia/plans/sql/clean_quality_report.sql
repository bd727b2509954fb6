-- Post-cleaning checks with status.
SELECT "check", "column", CAST(observed AS BIGINT) AS observed,
       CASE WHEN "check" = 'row_count' THEN 'INFO' WHEN observed = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
SELECT 'row_count' AS "check", '*' AS "column", count(*) AS observed FROM clean_accounts
UNION ALL
SELECT 'duplicate_keys', 'customerID', count(*) - count(DISTINCT customerID) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'customerID', count(*) FILTER (WHERE customerID IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'SeniorCitizen', count(*) FILTER (WHERE SeniorCitizen IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'Partner', count(*) FILTER (WHERE Partner IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'Dependents', count(*) FILTER (WHERE Dependents IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'tenure', count(*) FILTER (WHERE tenure IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'PhoneService', count(*) FILTER (WHERE PhoneService IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'MultipleLines', count(*) FILTER (WHERE MultipleLines IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'InternetService', count(*) FILTER (WHERE InternetService IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'OnlineSecurity', count(*) FILTER (WHERE OnlineSecurity IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'OnlineBackup', count(*) FILTER (WHERE OnlineBackup IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'DeviceProtection', count(*) FILTER (WHERE DeviceProtection IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'TechSupport', count(*) FILTER (WHERE TechSupport IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'StreamingTV', count(*) FILTER (WHERE StreamingTV IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'StreamingMovies', count(*) FILTER (WHERE StreamingMovies IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'Contract', count(*) FILTER (WHERE Contract IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'PaperlessBilling', count(*) FILTER (WHERE PaperlessBilling IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'PaymentMethod', count(*) FILTER (WHERE PaymentMethod IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'MonthlyCharges', count(*) FILTER (WHERE MonthlyCharges IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'TotalCharges', count(*) FILTER (WHERE TotalCharges IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'Churn', count(*) FILTER (WHERE Churn IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'tenure_band', count(*) FILTER (WHERE tenure_band IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'Churn_Binary', count(*) FILTER (WHERE Churn_Binary IS NULL) FROM clean_accounts
UNION ALL
SELECT 'null_cells', 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL) FROM clean_accounts
UNION ALL
SELECT 'unknown_band', 'tenure_band', count(*) FILTER (WHERE tenure_band = 'Unknown') FROM clean_accounts
UNION ALL
SELECT 'unlabeled', 'Churn_Binary', count(*) FILTER (WHERE Churn_Binary IS NULL) FROM clean_accounts
) q
