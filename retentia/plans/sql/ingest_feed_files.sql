-- Raw account rows parsed from delivered feed lines with exactly 21 fields.
WITH p AS (
    SELECT file_name, line_no, received_at, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS t FROM account_feed_lines),
s AS (
    SELECT file_name, line_no, received_at, regexp_extract_all(',' || t, ',("[^"]*(?:"|$)|[^,]*)', 1) AS f
    FROM p WHERE t <> '' AND t <> 'customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn')
SELECT file_name, line_no, received_at,
       regexp_replace(f[1], '^"(.*)"$', '\1') AS customerID,
       regexp_replace(f[2], '^"(.*)"$', '\1') AS gender,
       regexp_replace(f[3], '^"(.*)"$', '\1') AS SeniorCitizen,
       regexp_replace(f[4], '^"(.*)"$', '\1') AS Partner,
       regexp_replace(f[5], '^"(.*)"$', '\1') AS Dependents,
       regexp_replace(f[6], '^"(.*)"$', '\1') AS tenure,
       regexp_replace(f[7], '^"(.*)"$', '\1') AS PhoneService,
       regexp_replace(f[8], '^"(.*)"$', '\1') AS MultipleLines,
       regexp_replace(f[9], '^"(.*)"$', '\1') AS InternetService,
       regexp_replace(f[10], '^"(.*)"$', '\1') AS OnlineSecurity,
       regexp_replace(f[11], '^"(.*)"$', '\1') AS OnlineBackup,
       regexp_replace(f[12], '^"(.*)"$', '\1') AS DeviceProtection,
       regexp_replace(f[13], '^"(.*)"$', '\1') AS TechSupport,
       regexp_replace(f[14], '^"(.*)"$', '\1') AS StreamingTV,
       regexp_replace(f[15], '^"(.*)"$', '\1') AS StreamingMovies,
       regexp_replace(f[16], '^"(.*)"$', '\1') AS Contract,
       regexp_replace(f[17], '^"(.*)"$', '\1') AS PaperlessBilling,
       regexp_replace(f[18], '^"(.*)"$', '\1') AS PaymentMethod,
       regexp_replace(f[19], '^"(.*)"$', '\1') AS MonthlyCharges,
       regexp_replace(f[20], '^"(.*)"$', '\1') AS TotalCharges,
       regexp_replace(f[21], '^"(.*)"$', '\1') AS Churn
FROM s WHERE len(f) = 21
