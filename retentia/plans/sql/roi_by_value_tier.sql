-- Cost and return of contacting churned accounts per value tier (three tiers).
WITH g AS (
    SELECT CASE WHEN MonthlyCharges >= (SELECT lower_bound FROM value_tiers WHERE tier_order = 1) THEN (SELECT tier FROM value_tiers WHERE tier_order = 1) WHEN MonthlyCharges >= (SELECT lower_bound FROM value_tiers WHERE tier_order = 2) THEN (SELECT tier FROM value_tiers WHERE tier_order = 2) ELSE (SELECT tier FROM value_tiers WHERE tier_order = 3) END AS value_tier, count(*) AS churned_customers, CAST(sum(MonthlyCharges) AS DECIMAL(20,2)) AS churned_mrr
    FROM clean_accounts WHERE Churn_Binary = 1 GROUP BY 1)
SELECT g.value_tier, churned_customers, t.cost_per_contact, churned_mrr,
       CAST(12 * churned_mrr AS DECIMAL(20,2)) AS annual_revenue_lost,
       CAST(churned_customers AS DOUBLE) * CAST(t.cost_per_contact AS DOUBLE) AS contact_cost,
       0.25 * CAST(12 * churned_mrr AS DOUBLE) AS revenue_saved,
       0.25 * CAST(12 * churned_mrr AS DOUBLE) - CAST(churned_customers AS DOUBLE) * CAST(t.cost_per_contact AS DOUBLE) AS net_benefit,
       0.25 * CAST(12 * churned_mrr AS DOUBLE) / nullif(CAST(churned_customers AS DOUBLE) * CAST(t.cost_per_contact AS DOUBLE), 0) AS roi_ratio
FROM g LEFT JOIN value_tiers t ON t.tier = g.value_tier
