-- Every single-factor segment profile.
SELECT 'gender' AS dimension, gender AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY gender
UNION ALL
SELECT 'SeniorCitizen' AS dimension, SeniorCitizen AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY SeniorCitizen
UNION ALL
SELECT 'Partner' AS dimension, Partner AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY Partner
UNION ALL
SELECT 'Dependents' AS dimension, Dependents AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY Dependents
UNION ALL
SELECT 'Contract' AS dimension, Contract AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY Contract
UNION ALL
SELECT 'PaymentMethod' AS dimension, PaymentMethod AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY PaymentMethod
UNION ALL
SELECT 'PaperlessBilling' AS dimension, PaperlessBilling AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY PaperlessBilling
UNION ALL
SELECT 'InternetService' AS dimension, InternetService AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY InternetService
UNION ALL
SELECT 'tenure_band' AS dimension, tenure_band AS value, count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn_Binary = 1) / count(*) AS churn_rate_pct,
       CAST(coalesce(sum(MonthlyCharges), 0) AS DECIMAL(20,2)) AS segment_mrr,
       CAST(coalesce(sum(MonthlyCharges) FILTER (WHERE Churn_Binary = 1), 0) AS DECIMAL(20,2)) AS churned_mrr,
       100.0::DOUBLE * count(*) / (SELECT count(*) FROM clean_accounts) AS pct_of_base
FROM clean_accounts GROUP BY tenure_band
