-- High bill, month-to-month, first-year accounts: one row.
SELECT 'HV + Month-to-month + Tenure 0-12mo' AS risk_combination,
       count(*) AS customers, count(*) FILTER (WHERE Churn_Binary = 1) AS already_churned,
       count(*) - count(*) FILTER (WHERE Churn_Binary = 1) AS still_active,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / nullif(count(*), 0) AS churn_rate_pct,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       CAST(12 * coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS annual_revenue_lost,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 0), 0) AS DECIMAL(20,2)) AS active_mrr_still_at_risk
FROM clean_accounts
WHERE MonthlyCharges >= 65.00 AND Contract = 'Month-to-month' AND tenure <= 12
