-- Headline churn figures of the whole base.
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / nullif(count(*), 0) AS churn_rate_pct,
       100.0::DOUBLE * (count(*) - count(*) FILTER (WHERE Churn_Binary = 1)) / nullif(count(*), 0) AS retention_rate_pct
FROM clean_accounts
