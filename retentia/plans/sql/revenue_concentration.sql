-- Churned revenue by monthly bill tier.
WITH g AS (
    SELECT CASE WHEN MonthlyCharges > 70 THEN 'High (> $70/month)' WHEN MonthlyCharges >= 35 THEN 'Mid ($35-$70/month)' ELSE 'Low (< $35/month)' END AS charge_tier,
           count(*) AS churned_customers,
           CAST(sum(MonthlyCharges) AS DECIMAL(20,2)) AS churned_mrr,
           CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge,
           CAST(sum(tenure) AS DOUBLE) / nullif(count(tenure), 0) AS avg_tenure_months
    FROM clean_accounts WHERE Churn_Binary = 1 GROUP BY 1)
SELECT charge_tier, churned_customers,
       100.0::DOUBLE * churned_customers / nullif(sum(churned_customers) OVER (), 0) AS pct_of_churned_customers,
       churned_mrr,
       100.0::DOUBLE * CAST(churned_mrr AS DOUBLE) / nullif(CAST(sum(churned_mrr) OVER () AS DOUBLE), 0) AS pct_of_churned_mrr,
       avg_monthly_charge, avg_tenure_months
FROM g
