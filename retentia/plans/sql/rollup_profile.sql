-- Contract by tenure band with subtotals and a grand total.
SELECT CASE WHEN grouping(Contract) = 1 THEN 'TOTAL' ELSE Contract END AS Contract,
       CASE WHEN grouping(tenure_band) = 1 THEN 'TOTAL' ELSE tenure_band END AS tenure_band,
       count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct
FROM clean_accounts GROUP BY ROLLUP (Contract, tenure_band)
