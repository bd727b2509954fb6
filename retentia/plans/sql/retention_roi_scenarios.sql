-- Win-back return per recovery scenario.
WITH b AS (SELECT CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) AS c,
                  CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DOUBLE) AS m FROM clean_accounts),
s AS (SELECT scenario, CAST(rate AS DOUBLE) AS r, CAST(cost_per_account AS DOUBLE) AS k FROM retention_scenarios WHERE scenario_kind = 'recovery')
SELECT scenario, r * 100.0 AS recovery_rate_pct, c * r AS customers_targeted, m * r AS monthly_revenue_recovered,
       m * r * 12.0 AS annual_revenue_recovered, c * r * k AS programme_cost, m * r * 12.0 - c * r * k AS net_annual_benefit,
       m * r * 12.0 / nullif(c * r * k, 0) AS roi_ratio
FROM s CROSS JOIN b
