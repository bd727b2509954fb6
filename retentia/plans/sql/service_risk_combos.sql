-- Internet, security, support and contract cells with at least 30 accounts.
WITH g AS (
    SELECT InternetService, OnlineSecurity, TechSupport, Contract,
        count(*) AS n,
        count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
        count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
        CAST(sum(MonthlyCharges) AS DOUBLE) / count(MonthlyCharges) AS avg_monthly,
        CAST(sum(tenure) AS DOUBLE) / count(tenure) AS avg_tenure,
        CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
        CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr
    FROM clean_accounts
    WHERE InternetService <> 'No' AND OnlineSecurity <> 'No internet service' AND TechSupport <> 'No internet service'
    GROUP BY InternetService, OnlineSecurity, TechSupport, Contract
), t AS (
    SELECT sum(n) AS total_n, sum(churned) AS total_churned, sum(churned_mrr) AS total_churned_mrr, sum(segment_mrr) AS total_mrr FROM g
)
SELECT InternetService, OnlineSecurity, TechSupport, Contract,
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
    CAST(churned_mrr * 12 AS DECIMAL(20,2)) AS annual_revenue_at_risk
FROM g CROSS JOIN t
WHERE n >= 30
