-- Churn and revenue by lifecycle stage.
WITH stages(stage_order, low, high, lifecycle_stage) AS (
    VALUES (1, 0, 3, 'NEW (0-3 months)'), (2, 4, 12, 'DEVELOPING (4-12 months)'), (3, 13, 24, 'GROWING (13-24 months)'),
           (4, 25, 48, 'MATURING (25-48 months)'), (5, 49, 72, 'LOYAL (49-72 months)')
), g AS (
    SELECT lifecycle_stage, stage_order,
        count(*) AS n,
        count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
        count(*) FILTER (WHERE Churn_Binary = 0) AS retained,
        CAST(sum(MonthlyCharges) AS DOUBLE) / count(MonthlyCharges) AS avg_monthly,
        CAST(sum(tenure) AS DOUBLE) / count(tenure) AS avg_tenure,
        CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
        CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
        count(*) FILTER (WHERE SeniorCitizen = 'Yes') AS _senior,
        count(*) FILTER (WHERE Contract = 'Month-to-month') AS _m2m
    FROM clean_accounts LEFT JOIN stages ON tenure BETWEEN low AND high
    GROUP BY 1, 2
), t AS (
    SELECT sum(n) AS total_n, sum(churned) AS total_churned, sum(churned_mrr) AS total_churned_mrr, sum(segment_mrr) AS total_mrr FROM g
)
SELECT lifecycle_stage,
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
    stage_order,
    100.0::DOUBLE * _senior / n AS pct_senior,
    100.0::DOUBLE * _m2m / n AS pct_m2m
FROM g CROSS JOIN t
