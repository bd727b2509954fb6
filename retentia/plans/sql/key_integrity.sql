-- Whether raw account keys are present and unique.
SELECT total_rows, distinct_ids, total_rows - distinct_ids AS duplicate_rows, null_ids,
       CASE WHEN total_rows - distinct_ids = 0 AND null_ids = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS total_rows, count(DISTINCT trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS distinct_ids,
             count(*) FILTER (WHERE customerID IS NULL OR trim(customerID, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '') AS null_ids
      FROM account_extract) k
