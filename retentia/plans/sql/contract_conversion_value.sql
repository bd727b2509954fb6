-- Realised value per contract against month-to-month.
WITH g AS (
    SELECT Contract, count(*) AS customers, CAST(sum(tenure) AS DOUBLE) / nullif(count(tenure), 0) AS avg_tenure_months, CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge,
           CAST(sum(TotalCharges) AS DOUBLE) / nullif(count(TotalCharges), 0) AS avg_realised_clv, max(TotalCharges) AS max_realised_clv,
           CAST(sum(TotalCharges) AS DECIMAL(20,2)) AS total_portfolio_clv
    FROM clean_accounts GROUP BY Contract)
SELECT Contract, customers, avg_tenure_months, avg_monthly_charge, avg_realised_clv, max_realised_clv,
       avg_realised_clv / nullif(max(CASE WHEN Contract = 'Month-to-month' THEN avg_realised_clv END) OVER (), 0) AS clv_multiple_vs_m2m,
       avg_realised_clv - max(CASE WHEN Contract = 'Month-to-month' THEN avg_realised_clv END) OVER () AS avg_clv_gap_vs_m2m,
       total_portfolio_clv
FROM g
