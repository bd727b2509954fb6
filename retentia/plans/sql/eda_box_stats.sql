-- Box-plot statistics per column and churn label.
WITH v AS (
    SELECT 'MonthlyCharges' AS col, CASE WHEN Churn_Binary = 1 THEN 'Yes' ELSE 'No' END AS Churn, CAST(MonthlyCharges AS DOUBLE) AS x FROM clean_accounts WHERE Churn_Binary IN (0, 1) AND MonthlyCharges IS NOT NULL
    UNION ALL SELECT 'tenure', CASE WHEN Churn_Binary = 1 THEN 'Yes' ELSE 'No' END, CAST(tenure AS DOUBLE) FROM clean_accounts WHERE Churn_Binary IN (0, 1) AND tenure IS NOT NULL
    UNION ALL SELECT 'TotalCharges', CASE WHEN Churn_Binary = 1 THEN 'Yes' ELSE 'No' END, CAST(TotalCharges AS DOUBLE) FROM clean_accounts WHERE Churn_Binary IN (0, 1) AND TotalCharges IS NOT NULL),
s AS (SELECT col, Churn, count(*) AS count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY col, Churn)
SELECT s.col AS "column", s.Churn, s.count, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN v ON v.col = s.col AND v.Churn = s.Churn
GROUP BY s.col, s.Churn, s.count, q1, median, q3
