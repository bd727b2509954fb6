-- Return on converting month-to-month accounts per scenario.
WITH b AS (
    SELECT CAST(count(*) FILTER (WHERE Contract = 'Month-to-month') AS DOUBLE) AS n,
           CAST(sum(MonthlyCharges) FILTER (WHERE Contract = 'Month-to-month') AS DOUBLE) / nullif(count(MonthlyCharges) FILTER (WHERE Contract = 'Month-to-month'), 0) AS a,
           CAST(count(*) FILTER (WHERE Contract = 'Month-to-month' AND Churn_Binary = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE Contract = 'Month-to-month'), 0)
         - CAST(count(*) FILTER (WHERE Contract = 'One year' AND Churn_Binary = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE Contract = 'One year'), 0) AS d
    FROM clean_accounts),
s AS (SELECT scenario, CAST(rate AS DOUBLE) AS r, CAST(cost_per_account AS DOUBLE) AS k FROM retention_scenarios WHERE scenario_kind = 'conversion')
SELECT scenario, n * r AS customers_targeted, n * r * k AS programme_cost, n * r * d AS churn_events_prevented,
       n * r * d * a AS monthly_revenue_saved, n * r * d * a * 12.0 AS annual_revenue_saved,
       n * r * d * a * 12.0 - n * r * k AS net_annual_benefit, n * r * d * a * 12.0 / nullif(n * r * k, 0) AS roi_ratio
FROM s CROSS JOIN b
