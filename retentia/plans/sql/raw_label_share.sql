-- Each stored churn label with its share of raw rows.
SELECT Churn, count(*) AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_total
FROM account_extract GROUP BY Churn
