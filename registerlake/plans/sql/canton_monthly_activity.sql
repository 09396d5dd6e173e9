-- Monthly notices per registry canton (follows register_silver.sql).
SELECT registry_office_canton, CAST(date_trunc('month', shab_date) AS DATE) AS month,
       CAST(count(shab_id) AS BIGINT) AS publications,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS companies,
       CAST(count(CASE WHEN activity_type = 'Formation' THEN shab_id END) AS BIGINT) AS formations,
       CAST(count(CASE WHEN activity_type = 'Dissolution' THEN shab_id END) AS BIGINT) AS dissolutions
FROM notice_classes
WHERE shab_date IS NOT NULL
GROUP BY 1, 2
