-- Row-normalised churn crosstab for contract, internet service and payment method.
WITH v AS (
    SELECT 'Contract' AS dimension, Contract AS value, Churn FROM clean_accounts WHERE Churn IN ('Yes', 'No')
    UNION ALL SELECT 'InternetService', InternetService, Churn FROM clean_accounts WHERE Churn IN ('Yes', 'No')
    UNION ALL SELECT 'PaymentMethod', PaymentMethod, Churn FROM clean_accounts WHERE Churn IN ('Yes', 'No'))
SELECT dimension, value, 100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'No') / count(*) AS pct_no,
       100.0::DOUBLE * count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS pct_yes
FROM v GROUP BY dimension, value
