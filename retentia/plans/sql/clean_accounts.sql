-- Current clean state of every account: the latest export per trimmed key,
-- labels matched to their domain ignoring case, numbers parsed from plain text.
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12 months'
         WHEN tenure BETWEEN 13 AND 24 THEN '13-24 months'
         WHEN tenure BETWEEN 25 AND 48 THEN '25-48 months'
         WHEN tenure BETWEEN 49 AND 72 THEN '49-72 months'
         ELSE 'Unknown' END AS tenure_band,
    CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS INTEGER) AS Churn_Binary,
    extracted_at
FROM (
    SELECT trim(r.customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS customerID,
           CASE lower(trim(r.gender, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
           CASE lower(trim(r.SeniorCitizen, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' END AS SeniorCitizen,
           CASE lower(trim(r.Partner, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Partner,
           CASE lower(trim(r.Dependents, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Dependents,
           CASE WHEN coalesce(regexp_full_match(trim(r.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) AND TRY_CAST(trim(r.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(r.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(r.tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(38,10)) AS INTEGER) END AS tenure,
           CASE lower(trim(r.PhoneService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS PhoneService,
           CASE lower(trim(r.MultipleLines, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no phone service' THEN 'No phone service' END AS MultipleLines,
           CASE lower(trim(r.InternetService, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'dsl' THEN 'DSL' WHEN 'fiber optic' THEN 'Fiber optic' WHEN 'no' THEN 'No' END AS InternetService,
           CASE lower(trim(r.OnlineSecurity, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS OnlineSecurity,
           CASE lower(trim(r.OnlineBackup, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS OnlineBackup,
           CASE lower(trim(r.DeviceProtection, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS DeviceProtection,
           CASE lower(trim(r.TechSupport, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS TechSupport,
           CASE lower(trim(r.StreamingTV, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS StreamingTV,
           CASE lower(trim(r.StreamingMovies, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'no internet service' THEN 'No internet service' END AS StreamingMovies,
           CASE lower(trim(r.Contract, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'month-to-month' THEN 'Month-to-month' WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS Contract,
           CASE lower(trim(r.PaperlessBilling, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS PaperlessBilling,
           CASE lower(trim(r.PaymentMethod, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'electronic check' THEN 'Electronic check' WHEN 'mailed check' THEN 'Mailed check' WHEN 'bank transfer (automatic)' THEN 'Bank transfer (automatic)' WHEN 'credit card (automatic)' THEN 'Credit card (automatic)' END AS PaymentMethod,
           CASE WHEN coalesce(regexp_full_match(trim(r.MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(r.MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(10,2)) END AS MonthlyCharges,
           CASE WHEN r.TotalCharges IS NOT NULL AND trim(r.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN CAST(0 AS DECIMAL(10,2)) WHEN coalesce(regexp_full_match(trim(r.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(r.TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(10,2)) END AS TotalCharges,
           CASE lower(trim(r.Churn, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS Churn,
           r.extracted_at
    FROM account_extract r
    QUALIFY row_number() OVER (PARTITION BY trim(r.customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) ORDER BY r.extracted_at DESC, r.loaded_at DESC) = 1
) c
