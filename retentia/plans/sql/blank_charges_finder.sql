-- Raw rows whose TotalCharges is blank.
SELECT customerID, tenure, MonthlyCharges, TotalCharges, extracted_at, 'blank TotalCharges' AS note
FROM account_extract WHERE (TotalCharges IS NOT NULL AND trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '')
