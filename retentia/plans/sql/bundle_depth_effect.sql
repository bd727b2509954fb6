-- Churn by number of add-ons held.
WITH g AS (
    SELECT CAST((CASE WHEN OnlineSecurity = 'Yes' THEN 1 ELSE 0 END + CASE WHEN OnlineBackup = 'Yes' THEN 1 ELSE 0 END + CASE WHEN DeviceProtection = 'Yes' THEN 1 ELSE 0 END + CASE WHEN TechSupport = 'Yes' THEN 1 ELSE 0 END + CASE WHEN StreamingTV = 'Yes' THEN 1 ELSE 0 END + CASE WHEN StreamingMovies = 'Yes' THEN 1 ELSE 0 END) AS INTEGER) AS addon_count,
        count(*) AS n,
        count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
        count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
        CAST(sum(MonthlyCharges) AS DOUBLE) / count(MonthlyCharges) AS avg_monthly,
        CAST(sum(tenure) AS DOUBLE) / count(tenure) AS avg_tenure,
        CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
        CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr
    FROM clean_accounts
    GROUP BY 1
), t AS (
    SELECT sum(n) AS total_n, sum(churned) AS total_churned, sum(churned_mrr) AS total_churned_mrr, sum(segment_mrr) AS total_mrr FROM g
)
SELECT addon_count,
    n,
    churned,
    retained,
    100.0::DOUBLE * churned / n AS churn_rate_pct,
    avg_monthly,
    avg_tenure,
    segment_mrr,
    churned_mrr,
    100.0::DOUBLE * n / nullif(total_n, 0) AS pct_of_base,
    100.0::DOUBLE * churned / nullif(total_churned, 0) AS share_of_churn,
    100.0::DOUBLE * CAST(churned_mrr AS DOUBLE) / nullif(CAST(total_churned_mrr AS DOUBLE), 0) AS pct_of_churned_mrr
FROM g CROSS JOIN t
