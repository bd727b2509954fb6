-- Realised value by tenure month against month one.
WITH g AS (
    SELECT tenure, count(*) AS customers, CAST(sum(TotalCharges) AS DOUBLE) / nullif(count(TotalCharges), 0) AS avg_clv, CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly,
           100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct
    FROM clean_accounts WHERE tenure >= 1 GROUP BY tenure HAVING count(*) >= 20)
SELECT tenure, customers, avg_clv, avg_monthly, churn_rate_pct,
       avg_clv - max(CASE WHEN tenure = 1 THEN avg_clv END) OVER () AS uplift_vs_month1,
       avg_clv / nullif(max(CASE WHEN tenure = 1 THEN avg_clv END) OVER (), 0) AS multiple_vs_month1
FROM g
