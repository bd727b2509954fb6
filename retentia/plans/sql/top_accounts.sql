-- The twenty highest-billing active month-to-month accounts.
SELECT customerID, tenure, tenure_band, SeniorCitizen, Partner, Contract, InternetService, MonthlyCharges,
       TotalCharges AS lifetime_revenue_so_far, CAST(12 * MonthlyCharges AS DECIMAL(12,2)) AS annual_value, PaymentMethod,
       CASE WHEN tenure <= 6 THEN 'NEW — highest churn probability' WHEN tenure <= 12 THEN 'EARLY — elevated churn risk'
            WHEN tenure <= 24 THEN 'DEVELOPING — moderate risk' ELSE 'MATURING — lower risk but high value' END AS lifecycle_stage
FROM clean_accounts
WHERE Churn_Binary = 0 AND Contract = 'Month-to-month'
ORDER BY MonthlyCharges DESC NULLS LAST, customerID ASC
LIMIT 20
