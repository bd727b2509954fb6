-- Least and greatest value of each numeric text column.
SELECT 'tenure' AS "column", count(CASE WHEN coalesce(regexp_full_match(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 1 END) AS parsed, min(CASE WHEN coalesce(regexp_full_match(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS min_value, max(CASE WHEN coalesce(regexp_full_match(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(tenure, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS max_value FROM account_extract
UNION ALL
SELECT 'MonthlyCharges' AS "column", count(CASE WHEN coalesce(regexp_full_match(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 1 END) AS parsed, min(CASE WHEN coalesce(regexp_full_match(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS min_value, max(CASE WHEN coalesce(regexp_full_match(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(MonthlyCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS max_value FROM account_extract
UNION ALL
SELECT 'TotalCharges' AS "column", count(CASE WHEN coalesce(regexp_full_match(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 1 END) AS parsed, min(CASE WHEN coalesce(regexp_full_match(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS min_value, max(CASE WHEN coalesce(regexp_full_match(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN TRY_CAST(trim(TotalCharges, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(12,2)) END) AS max_value FROM account_extract
