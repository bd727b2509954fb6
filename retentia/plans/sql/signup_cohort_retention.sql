-- Each signup month's accounts by months since signup: how many had churned by then.
WITH placed AS (
    SELECT tenure, Churn_Binary = 1 AS gone,
           CASE WHEN tenure BETWEEN 0 AND 72
                THEN CAST(date_trunc('month', CAST(extracted_at AS TIMESTAMP)) - to_months(tenure) AS DATE) END AS signup_month
    FROM clean_accounts
), points AS (
    SELECT signup_month, CAST(unnest(range(max(tenure) + 1)) AS INTEGER) AS months_since_signup
    FROM placed WHERE signup_month IS NOT NULL GROUP BY signup_month
), counted AS (
    SELECT p.signup_month, p.months_since_signup, count(*) AS accounts,
           count(*) FILTER (WHERE a.tenure >= p.months_since_signup) AS observed,
           count(*) FILTER (WHERE a.gone AND a.tenure = p.months_since_signup) AS churned,
           count(*) FILTER (WHERE a.gone AND a.tenure <= p.months_since_signup) AS churned_to_date
    FROM points p JOIN placed a USING (signup_month) GROUP BY ALL
    UNION ALL
    SELECT NULL, NULL, count(*), 0, count(*) FILTER (WHERE gone), count(*) FILTER (WHERE gone)
    FROM placed WHERE signup_month IS NULL HAVING count(*) > 0
)
SELECT *, 100.0 * (accounts - churned_to_date) / accounts AS retention_pct FROM counted
