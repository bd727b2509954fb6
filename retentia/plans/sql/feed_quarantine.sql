-- Feed lines that cannot be read as account rows.
WITH p AS (
    SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS t FROM account_feed_lines),
s AS (
    SELECT file_name, line_no, line, len(regexp_extract_all(',' || t, ',("[^"]*(?:"|$)|[^,]*)', 1)) AS field_count
    FROM p WHERE t <> '' AND t <> 'customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn')
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count FROM s WHERE field_count <> 21
