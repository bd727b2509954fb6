-- Count, distinct values and most common value of each text column.
WITH v AS (
SELECT 'gender' AS col, gender AS value FROM clean_accounts
UNION ALL
SELECT 'SeniorCitizen' AS col, SeniorCitizen AS value FROM clean_accounts
UNION ALL
SELECT 'Partner' AS col, Partner AS value FROM clean_accounts
UNION ALL
SELECT 'Dependents' AS col, Dependents AS value FROM clean_accounts
UNION ALL
SELECT 'PhoneService' AS col, PhoneService AS value FROM clean_accounts
UNION ALL
SELECT 'MultipleLines' AS col, MultipleLines AS value FROM clean_accounts
UNION ALL
SELECT 'InternetService' AS col, InternetService AS value FROM clean_accounts
UNION ALL
SELECT 'OnlineSecurity' AS col, OnlineSecurity AS value FROM clean_accounts
UNION ALL
SELECT 'OnlineBackup' AS col, OnlineBackup AS value FROM clean_accounts
UNION ALL
SELECT 'DeviceProtection' AS col, DeviceProtection AS value FROM clean_accounts
UNION ALL
SELECT 'TechSupport' AS col, TechSupport AS value FROM clean_accounts
UNION ALL
SELECT 'StreamingTV' AS col, StreamingTV AS value FROM clean_accounts
UNION ALL
SELECT 'StreamingMovies' AS col, StreamingMovies AS value FROM clean_accounts
UNION ALL
SELECT 'Contract' AS col, Contract AS value FROM clean_accounts
UNION ALL
SELECT 'PaperlessBilling' AS col, PaperlessBilling AS value FROM clean_accounts
UNION ALL
SELECT 'PaymentMethod' AS col, PaymentMethod AS value FROM clean_accounts
UNION ALL
SELECT 'Churn' AS col, Churn AS value FROM clean_accounts
UNION ALL
SELECT 'tenure_band' AS col, tenure_band AS value FROM clean_accounts
), c AS (SELECT col, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY col, value),
s AS (SELECT col, sum(n) AS count, count(*) AS "unique", arg_min(value, (-n, value)) AS top, max(n) AS freq FROM c GROUP BY col),
k AS (SELECT * FROM (VALUES ('gender'), ('SeniorCitizen'), ('Partner'), ('Dependents'), ('PhoneService'), ('MultipleLines'), ('InternetService'), ('OnlineSecurity'), ('OnlineBackup'), ('DeviceProtection'), ('TechSupport'), ('StreamingTV'), ('StreamingMovies'), ('Contract'), ('PaperlessBilling'), ('PaymentMethod'), ('Churn'), ('tenure_band')) t(col))
SELECT k.col AS "column", CAST(coalesce(s.count, 0) AS BIGINT) AS count, CAST(coalesce(s."unique", 0) AS BIGINT) AS "unique", s.top, CAST(s.freq AS BIGINT) AS freq
FROM k LEFT JOIN s ON s.col = k.col
