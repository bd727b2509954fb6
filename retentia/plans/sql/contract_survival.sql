-- Kaplan-Meier survival by contract and tenure month.
WITH seen AS (
    SELECT Contract, tenure, Churn_Binary FROM clean_accounts WHERE tenure BETWEEN 0 AND 72
), points AS (
    SELECT Contract, CAST(unnest(range(max(tenure) + 1)) AS INTEGER) AS month FROM seen GROUP BY Contract
), counted AS (
    SELECT p.Contract, p.month, count(*) FILTER (WHERE s.tenure >= p.month) AS at_risk,
           count(*) FILTER (WHERE s.tenure = p.month AND s.Churn_Binary = 1) AS churned
    FROM points p JOIN seen s ON p.Contract IS NOT DISTINCT FROM s.Contract GROUP BY ALL
), rates AS (
    SELECT *, churned / at_risk AS hazard FROM counted
), curve AS (
    SELECT *, product(1 - hazard) OVER (PARTITION BY Contract ORDER BY month) AS survival FROM rates
)
SELECT *, coalesce(sum(survival) OVER (PARTITION BY Contract ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS expected_months
FROM curve
