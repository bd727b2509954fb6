-- Count of every stored value of every label column.
SELECT 'gender' AS "column", gender AS value, count(*) AS n FROM account_extract GROUP BY gender
UNION ALL
SELECT 'SeniorCitizen' AS "column", SeniorCitizen AS value, count(*) AS n FROM account_extract GROUP BY SeniorCitizen
UNION ALL
SELECT 'Partner' AS "column", Partner AS value, count(*) AS n FROM account_extract GROUP BY Partner
UNION ALL
SELECT 'Dependents' AS "column", Dependents AS value, count(*) AS n FROM account_extract GROUP BY Dependents
UNION ALL
SELECT 'PhoneService' AS "column", PhoneService AS value, count(*) AS n FROM account_extract GROUP BY PhoneService
UNION ALL
SELECT 'MultipleLines' AS "column", MultipleLines AS value, count(*) AS n FROM account_extract GROUP BY MultipleLines
UNION ALL
SELECT 'InternetService' AS "column", InternetService AS value, count(*) AS n FROM account_extract GROUP BY InternetService
UNION ALL
SELECT 'OnlineSecurity' AS "column", OnlineSecurity AS value, count(*) AS n FROM account_extract GROUP BY OnlineSecurity
UNION ALL
SELECT 'OnlineBackup' AS "column", OnlineBackup AS value, count(*) AS n FROM account_extract GROUP BY OnlineBackup
UNION ALL
SELECT 'DeviceProtection' AS "column", DeviceProtection AS value, count(*) AS n FROM account_extract GROUP BY DeviceProtection
UNION ALL
SELECT 'TechSupport' AS "column", TechSupport AS value, count(*) AS n FROM account_extract GROUP BY TechSupport
UNION ALL
SELECT 'StreamingTV' AS "column", StreamingTV AS value, count(*) AS n FROM account_extract GROUP BY StreamingTV
UNION ALL
SELECT 'StreamingMovies' AS "column", StreamingMovies AS value, count(*) AS n FROM account_extract GROUP BY StreamingMovies
UNION ALL
SELECT 'Contract' AS "column", Contract AS value, count(*) AS n FROM account_extract GROUP BY Contract
UNION ALL
SELECT 'PaperlessBilling' AS "column", PaperlessBilling AS value, count(*) AS n FROM account_extract GROUP BY PaperlessBilling
UNION ALL
SELECT 'PaymentMethod' AS "column", PaymentMethod AS value, count(*) AS n FROM account_extract GROUP BY PaymentMethod
UNION ALL
SELECT 'Churn' AS "column", Churn AS value, count(*) AS n FROM account_extract GROUP BY Churn
