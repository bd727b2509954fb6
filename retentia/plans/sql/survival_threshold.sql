-- Churn, value and intervention priority per tenure month.
SELECT tenure, count(*) AS customers, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) AS avg_monthly_charge,
       CAST(sum(MonthlyCharges) AS DOUBLE) / nullif(count(MonthlyCharges), 0) * tenure AS estimated_clv_at_tenure,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS mrr_lost_at_month,
       CASE WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.40 THEN 'CRISIS — Immediate intervention'
            WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.25 THEN 'ELEVATED — Proactive outreach'
            WHEN CAST(count(*) FILTER (WHERE Churn_Binary = 1) AS DOUBLE) / count(*) >= 0.15 THEN 'MODERATE — Monitor and nurture'
            ELSE 'STABLE — Loyalty reinforcement' END AS intervention_priority
FROM clean_accounts WHERE tenure BETWEEN 1 AND 72 GROUP BY tenure
