-- Churned against retained accounts.
WITH g AS (
    SELECT Churn,
        count(*) AS n,
        count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
        count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
        CAST(sum(MonthlyCharges) AS DOUBLE) / count(MonthlyCharges) AS avg_monthly,
        CAST(sum(tenure) AS DOUBLE) / count(tenure) AS avg_tenure,
        CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
        CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
        min(MonthlyCharges) AS min_monthly,
        max(MonthlyCharges) AS max_monthly,
        min(tenure) AS min_tenure,
        max(tenure) AS max_tenure,
        count(*) FILTER (WHERE SeniorCitizen = 'Yes') AS _senior,
        count(*) FILTER (WHERE Partner = 'Yes') AS _partner,
        count(*) FILTER (WHERE Dependents = 'Yes') AS _dependents
    FROM clean_accounts
    GROUP BY Churn
), t AS (
    SELECT sum(n) AS total_n, sum(churned) AS total_churned, sum(churned_mrr) AS total_churned_mrr, sum(segment_mrr) AS total_mrr FROM g
)
SELECT Churn,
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
    min_monthly,
    max_monthly,
    min_tenure,
    max_tenure,
    100.0::DOUBLE * _senior / n AS pct_senior,
    100.0::DOUBLE * _partner / n AS pct_partner,
    100.0::DOUBLE * _dependents / n AS pct_dependents
FROM g CROSS JOIN t
