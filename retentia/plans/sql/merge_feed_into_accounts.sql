-- Accounts after upserting every delivered feed state into the extract states:
-- latest time wins, then feed over extract, then later file name, then larger line number.
WITH p AS (SELECT file_name, line_no, received_at, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS t FROM account_feed_lines),
s AS (SELECT file_name, line_no, received_at, regexp_extract_all(',' || t, ',("[^"]*(?:"|$)|[^,]*)', 1) AS f FROM p WHERE t <> '' AND t <> 'customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn'),
feed AS (SELECT file_name, line_no, received_at, regexp_replace(f[1], '^"(.*)"$', '\1') AS customerID, regexp_replace(f[2], '^"(.*)"$', '\1') AS gender, regexp_replace(f[3], '^"(.*)"$', '\1') AS SeniorCitizen, regexp_replace(f[4], '^"(.*)"$', '\1') AS Partner, regexp_replace(f[5], '^"(.*)"$', '\1') AS Dependents, regexp_replace(f[6], '^"(.*)"$', '\1') AS tenure, regexp_replace(f[7], '^"(.*)"$', '\1') AS PhoneService, regexp_replace(f[8], '^"(.*)"$', '\1') AS MultipleLines, regexp_replace(f[9], '^"(.*)"$', '\1') AS InternetService, regexp_replace(f[10], '^"(.*)"$', '\1') AS OnlineSecurity, regexp_replace(f[11], '^"(.*)"$', '\1') AS OnlineBackup, regexp_replace(f[12], '^"(.*)"$', '\1') AS DeviceProtection, regexp_replace(f[13], '^"(.*)"$', '\1') AS TechSupport, regexp_replace(f[14], '^"(.*)"$', '\1') AS StreamingTV, regexp_replace(f[15], '^"(.*)"$', '\1') AS StreamingMovies, regexp_replace(f[16], '^"(.*)"$', '\1') AS Contract, regexp_replace(f[17], '^"(.*)"$', '\1') AS PaperlessBilling, regexp_replace(f[18], '^"(.*)"$', '\1') AS PaymentMethod, regexp_replace(f[19], '^"(.*)"$', '\1') AS MonthlyCharges, regexp_replace(f[20], '^"(.*)"$', '\1') AS TotalCharges, regexp_replace(f[21], '^"(.*)"$', '\1') AS Churn FROM s WHERE len(f) = 21),
candidates AS (
    SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, extracted_at, 0 AS src, loaded_at, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS line_no FROM account_extract
    UNION ALL
    SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, received_at, 1, CAST(NULL AS TIMESTAMPTZ), file_name, line_no FROM feed),
w AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))
        ORDER BY extracted_at DESC, src DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1),
c AS (
    SELECT trim(w.customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS customerID,
           CASE lower(trim(w.gender, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
           CASE lower(trim(w.SeniorCitizen, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' END AS SeniorCitizen,
           CASE lower(trim(w.Partner, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Partner,
           CASE lower(trim(w.Dependents, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Dependents,
           CASE WHEN coalesce(regexp_full_match(trim(w.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) AND TRY_CAST(trim(w.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(w.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(w.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10)) AS INTEGER) END AS tenure,
           CASE lower(trim(w.PhoneService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS PhoneService,
           CASE lower(trim(w.MultipleLines, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no phone service' THEN 'No phone service' END AS MultipleLines,
           CASE lower(trim(w.InternetService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'dsl' THEN 'DSL' WHEN 'fiber optic' THEN 'Fiber optic' WHEN 'no' THEN 'No' END AS InternetService,
           CASE lower(trim(w.OnlineSecurity, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS OnlineSecurity,
           CASE lower(trim(w.OnlineBackup, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS OnlineBackup,
           CASE lower(trim(w.DeviceProtection, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS DeviceProtection,
           CASE lower(trim(w.TechSupport, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS TechSupport,
           CASE lower(trim(w.StreamingTV, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS StreamingTV,
           CASE lower(trim(w.StreamingMovies, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS StreamingMovies,
           CASE lower(trim(w.Contract, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS Contract,
           CASE lower(trim(w.PaperlessBilling, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS PaperlessBilling,
           CASE lower(trim(w.PaymentMethod, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'electronic check' THEN 'Electronic check' WHEN 'mailed check' THEN 'Mailed check' WHEN 'bank transfer (automatic)' THEN 'Bank transfer (automatic)' WHEN 'credit card (automatic)' THEN 'Credit card (automatic)' END AS PaymentMethod,
           CASE WHEN coalesce(regexp_full_match(trim(w.MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(w.MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(10,2)) END AS MonthlyCharges,
           CASE WHEN w.TotalCharges IS NOT NULL AND trim(w.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN CAST(0 AS DECIMAL(10,2)) WHEN coalesce(regexp_full_match(trim(w.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(w.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(10,2)) END AS TotalCharges,
           CASE lower(trim(w.Churn, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Churn,
           w.extracted_at, w.src
    FROM w)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12 months' WHEN tenure BETWEEN 13 AND 24 THEN '13-24 months'
         WHEN tenure BETWEEN 25 AND 48 THEN '25-48 months' WHEN tenure BETWEEN 49 AND 72 THEN '49-72 months' ELSE 'Unknown' END AS tenure_band,
    CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS INTEGER) AS Churn_Binary,
    extracted_at,
    CASE WHEN src = 1 THEN 'feed' ELSE 'extract' END AS source
FROM c
