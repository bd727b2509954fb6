-- Accounts per right-closed tenure group.
SELECT CASE WHEN tenure > -1 AND tenure <= 12 THEN '0-12 Months' WHEN tenure > 12 AND tenure <= 24 THEN '13-24 Months'
            WHEN tenure > 24 AND tenure <= 48 THEN '25-48 Months' WHEN tenure > 48 AND tenure <= 72 THEN '49-72 Months' END AS tenure_group,
       CASE WHEN tenure > -1 AND tenure <= 12 THEN 1 WHEN tenure > 12 AND tenure <= 24 THEN 2
            WHEN tenure > 24 AND tenure <= 48 THEN 3 WHEN tenure > 48 AND tenure <= 72 THEN 4 END AS group_order,
       count(*) AS n, count(*) FILTER (WHERE Churn_Binary = 1) AS churned
FROM clean_accounts GROUP BY 1, 2
