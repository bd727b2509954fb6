-- Contract by tenure band value cells.
WITH g AS (
    SELECT Contract, tenure_band,
        count(*) AS n,
        count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
        count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
        CAST(sum(MonthlyCharges) AS DOUBLE) / count(MonthlyCharges) AS avg_monthly,
        CAST(sum(tenure) AS DOUBLE) / count(tenure) AS avg_tenure,
        CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
        CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
        CAST(sum(TotalCharges) AS DOUBLE) / nullif(count(TotalCharges), 0) AS avg_clv,
        CAST(sum(TotalCharges) AS DECIMAL(20,2)) AS total_clv
    FROM clean_accounts
    GROUP BY Contract, tenure_band
), t AS (
    SELECT sum(n) AS total_n, sum(churned) AS total_churned, sum(churned_mrr) AS total_churned_mrr, sum(segment_mrr) AS total_mrr FROM g
)
SELECT Contract, tenure_band,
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
    100.0::DOUBLE * CAST(churned_mrr AS DOUBLE) / nullif(CAST(total_churned_mrr AS DOUBLE), 0) AS pct_of_churned_mrr,
    avg_clv,
    total_clv
FROM g CROSS JOIN t
