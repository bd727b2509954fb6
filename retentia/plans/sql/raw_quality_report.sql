-- Data-quality problem counts of the raw extract per check and column.
SELECT "check", "column", CAST(observed AS BIGINT) AS observed FROM (
SELECT 'row_count' AS "check", '*' AS "column", count(*) AS observed FROM account_extract
UNION ALL
SELECT 'distinct_keys', 'customerID', count(DISTINCT trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) FROM account_extract
UNION ALL
SELECT 'duplicate_keys', 'customerID', count(*) - count(DISTINCT trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) FROM account_extract
UNION ALL
SELECT 'exact_copies', '*', (SELECT count(*) FROM account_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_extract))
UNION ALL
SELECT 'null_cells', 'customerID', count(*) FILTER (WHERE customerID IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'customerID', count(*) FILTER (WHERE (customerID IS NOT NULL AND trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'gender', count(*) FILTER (WHERE (gender IS NOT NULL AND trim(gender, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'SeniorCitizen', count(*) FILTER (WHERE SeniorCitizen IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'SeniorCitizen', count(*) FILTER (WHERE (SeniorCitizen IS NOT NULL AND trim(SeniorCitizen, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'Partner', count(*) FILTER (WHERE Partner IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'Partner', count(*) FILTER (WHERE (Partner IS NOT NULL AND trim(Partner, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'Dependents', count(*) FILTER (WHERE Dependents IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'Dependents', count(*) FILTER (WHERE (Dependents IS NOT NULL AND trim(Dependents, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'tenure', count(*) FILTER (WHERE tenure IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'tenure', count(*) FILTER (WHERE (tenure IS NOT NULL AND trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'PhoneService', count(*) FILTER (WHERE PhoneService IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'PhoneService', count(*) FILTER (WHERE (PhoneService IS NOT NULL AND trim(PhoneService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'MultipleLines', count(*) FILTER (WHERE MultipleLines IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'MultipleLines', count(*) FILTER (WHERE (MultipleLines IS NOT NULL AND trim(MultipleLines, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'InternetService', count(*) FILTER (WHERE InternetService IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'InternetService', count(*) FILTER (WHERE (InternetService IS NOT NULL AND trim(InternetService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'OnlineSecurity', count(*) FILTER (WHERE OnlineSecurity IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'OnlineSecurity', count(*) FILTER (WHERE (OnlineSecurity IS NOT NULL AND trim(OnlineSecurity, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'OnlineBackup', count(*) FILTER (WHERE OnlineBackup IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'OnlineBackup', count(*) FILTER (WHERE (OnlineBackup IS NOT NULL AND trim(OnlineBackup, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'DeviceProtection', count(*) FILTER (WHERE DeviceProtection IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'DeviceProtection', count(*) FILTER (WHERE (DeviceProtection IS NOT NULL AND trim(DeviceProtection, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'TechSupport', count(*) FILTER (WHERE TechSupport IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'TechSupport', count(*) FILTER (WHERE (TechSupport IS NOT NULL AND trim(TechSupport, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'StreamingTV', count(*) FILTER (WHERE StreamingTV IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'StreamingTV', count(*) FILTER (WHERE (StreamingTV IS NOT NULL AND trim(StreamingTV, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'StreamingMovies', count(*) FILTER (WHERE StreamingMovies IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'StreamingMovies', count(*) FILTER (WHERE (StreamingMovies IS NOT NULL AND trim(StreamingMovies, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'Contract', count(*) FILTER (WHERE Contract IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'Contract', count(*) FILTER (WHERE (Contract IS NOT NULL AND trim(Contract, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'PaperlessBilling', count(*) FILTER (WHERE PaperlessBilling IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'PaperlessBilling', count(*) FILTER (WHERE (PaperlessBilling IS NOT NULL AND trim(PaperlessBilling, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'PaymentMethod', count(*) FILTER (WHERE PaymentMethod IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'PaymentMethod', count(*) FILTER (WHERE (PaymentMethod IS NOT NULL AND trim(PaymentMethod, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'MonthlyCharges', count(*) FILTER (WHERE MonthlyCharges IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'MonthlyCharges', count(*) FILTER (WHERE (MonthlyCharges IS NOT NULL AND trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'TotalCharges', count(*) FILTER (WHERE TotalCharges IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'TotalCharges', count(*) FILTER (WHERE (TotalCharges IS NOT NULL AND trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'null_cells', 'Churn', count(*) FILTER (WHERE Churn IS NULL) FROM account_extract
UNION ALL
SELECT 'blank_cells', 'Churn', count(*) FILTER (WHERE (Churn IS NOT NULL AND trim(Churn, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'gender', count(*) FILTER (WHERE gender IS NOT NULL AND NOT (gender IS NOT NULL AND trim(gender, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND gender NOT IN ('Male', 'Female')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'SeniorCitizen', count(*) FILTER (WHERE SeniorCitizen IS NOT NULL AND NOT (SeniorCitizen IS NOT NULL AND trim(SeniorCitizen, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND SeniorCitizen NOT IN ('0', '1')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'Partner', count(*) FILTER (WHERE Partner IS NOT NULL AND NOT (Partner IS NOT NULL AND trim(Partner, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND Partner NOT IN ('Yes', 'No')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'Dependents', count(*) FILTER (WHERE Dependents IS NOT NULL AND NOT (Dependents IS NOT NULL AND trim(Dependents, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND Dependents NOT IN ('Yes', 'No')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'PhoneService', count(*) FILTER (WHERE PhoneService IS NOT NULL AND NOT (PhoneService IS NOT NULL AND trim(PhoneService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND PhoneService NOT IN ('Yes', 'No')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'MultipleLines', count(*) FILTER (WHERE MultipleLines IS NOT NULL AND NOT (MultipleLines IS NOT NULL AND trim(MultipleLines, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND MultipleLines NOT IN ('Yes', 'No', 'No phone service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'InternetService', count(*) FILTER (WHERE InternetService IS NOT NULL AND NOT (InternetService IS NOT NULL AND trim(InternetService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND InternetService NOT IN ('DSL', 'Fiber optic', 'No')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'OnlineSecurity', count(*) FILTER (WHERE OnlineSecurity IS NOT NULL AND NOT (OnlineSecurity IS NOT NULL AND trim(OnlineSecurity, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND OnlineSecurity NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'OnlineBackup', count(*) FILTER (WHERE OnlineBackup IS NOT NULL AND NOT (OnlineBackup IS NOT NULL AND trim(OnlineBackup, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND OnlineBackup NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'DeviceProtection', count(*) FILTER (WHERE DeviceProtection IS NOT NULL AND NOT (DeviceProtection IS NOT NULL AND trim(DeviceProtection, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND DeviceProtection NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'TechSupport', count(*) FILTER (WHERE TechSupport IS NOT NULL AND NOT (TechSupport IS NOT NULL AND trim(TechSupport, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND TechSupport NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'StreamingTV', count(*) FILTER (WHERE StreamingTV IS NOT NULL AND NOT (StreamingTV IS NOT NULL AND trim(StreamingTV, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND StreamingTV NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'StreamingMovies', count(*) FILTER (WHERE StreamingMovies IS NOT NULL AND NOT (StreamingMovies IS NOT NULL AND trim(StreamingMovies, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND StreamingMovies NOT IN ('Yes', 'No', 'No internet service')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'Contract', count(*) FILTER (WHERE Contract IS NOT NULL AND NOT (Contract IS NOT NULL AND trim(Contract, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND Contract NOT IN ('Month-to-month', 'One year', 'Two year')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'PaperlessBilling', count(*) FILTER (WHERE PaperlessBilling IS NOT NULL AND NOT (PaperlessBilling IS NOT NULL AND trim(PaperlessBilling, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND PaperlessBilling NOT IN ('Yes', 'No')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'PaymentMethod', count(*) FILTER (WHERE PaymentMethod IS NOT NULL AND NOT (PaymentMethod IS NOT NULL AND trim(PaymentMethod, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND PaymentMethod NOT IN ('Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)')) FROM account_extract
UNION ALL
SELECT 'out_of_domain', 'Churn', count(*) FILTER (WHERE Churn IS NOT NULL AND NOT (Churn IS NOT NULL AND trim(Churn, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND Churn NOT IN ('Yes', 'No')) FROM account_extract
UNION ALL
SELECT 'not_numeric', 'tenure', count(*) FILTER (WHERE tenure IS NOT NULL AND NOT (tenure IS NOT NULL AND trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND NOT coalesce(regexp_full_match(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false)) FROM account_extract
UNION ALL
SELECT 'not_numeric', 'MonthlyCharges', count(*) FILTER (WHERE MonthlyCharges IS NOT NULL AND NOT (MonthlyCharges IS NOT NULL AND trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND NOT coalesce(regexp_full_match(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false)) FROM account_extract
UNION ALL
SELECT 'not_numeric', 'TotalCharges', count(*) FILTER (WHERE TotalCharges IS NOT NULL AND NOT (TotalCharges IS NOT NULL AND trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AND NOT coalesce(regexp_full_match(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false)) FROM account_extract
) q
