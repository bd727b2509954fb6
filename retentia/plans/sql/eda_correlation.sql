-- Pearson correlation of every ordered pair of numeric columns.
SELECT 'SeniorCitizen' AS col_a, 'SeniorCitizen' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'SeniorCitizen' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, CAST(tenure AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'SeniorCitizen' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, CAST(MonthlyCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'SeniorCitizen' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, CAST(TotalCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'SeniorCitizen' AS col_a, 'Churn_Binary' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END, CAST(Churn_Binary AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'tenure' AS col_a, 'SeniorCitizen' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) >= 2 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 THEN corr(CAST(tenure AS DOUBLE), CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'tenure' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'tenure' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(tenure AS DOUBLE), CAST(MonthlyCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'tenure' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(tenure AS DOUBLE), CAST(TotalCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'tenure' AS col_a, 'Churn_Binary' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(tenure AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(tenure AS DOUBLE), CAST(Churn_Binary AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'SeniorCitizen' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) >= 2 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 THEN corr(CAST(MonthlyCharges AS DOUBLE), CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(MonthlyCharges AS DOUBLE), CAST(tenure AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(MonthlyCharges AS DOUBLE), CAST(TotalCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'MonthlyCharges' AS col_a, 'Churn_Binary' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(MonthlyCharges AS DOUBLE), CAST(Churn_Binary AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS col_a, 'SeniorCitizen' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) >= 2 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 THEN corr(CAST(TotalCharges AS DOUBLE), CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(TotalCharges AS DOUBLE), CAST(tenure AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(TotalCharges AS DOUBLE), CAST(MonthlyCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'TotalCharges' AS col_a, 'Churn_Binary' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(TotalCharges AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(TotalCharges AS DOUBLE), CAST(Churn_Binary AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS col_a, 'SeniorCitizen' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) >= 2 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 AND stddev_samp(CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) IS NOT NULL) > 0 THEN corr(CAST(Churn_Binary AS DOUBLE), CASE WHEN SeniorCitizen = 'Yes' THEN 1.0 WHEN SeniorCitizen = 'No' THEN 0.0 END) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS col_a, 'tenure' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(tenure AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(tenure AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(Churn_Binary AS DOUBLE), CAST(tenure AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS col_a, 'MonthlyCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(MonthlyCharges AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(MonthlyCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(Churn_Binary AS DOUBLE), CAST(MonthlyCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS col_a, 'TotalCharges' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(TotalCharges AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(TotalCharges AS DOUBLE)) IS NOT NULL) > 0 THEN corr(CAST(Churn_Binary AS DOUBLE), CAST(TotalCharges AS DOUBLE)) END AS DOUBLE) AS corr FROM clean_accounts
UNION ALL
SELECT 'Churn_Binary' AS col_a, 'Churn_Binary' AS col_b, CAST(CASE WHEN count(*) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) >= 2 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 AND stddev_samp(CAST(Churn_Binary AS DOUBLE)) FILTER (WHERE (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL AND (CAST(Churn_Binary AS DOUBLE)) IS NOT NULL) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM clean_accounts
