-- Companies by year first seen (follows register_silver.sql).
SELECT CAST(year(first_observed_shab_date) AS INTEGER) AS registration_year,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS total_companies,
       CAST(count(DISTINCT CASE WHEN is_active THEN company_uid END) AS BIGINT) AS active_companies,
       CAST(count(DISTINCT CASE WHEN is_deleted THEN company_uid END) AS BIGINT) AS deleted_companies,
       CASE WHEN count(DISTINCT company_uid) > 0
            THEN CAST((20000 * count(DISTINCT CASE WHEN is_active THEN company_uid END)
                       + count(DISTINCT company_uid)) // (2 * count(DISTINCT company_uid)) AS DOUBLE) / 100 END
           AS active_share
FROM companies
GROUP BY 1
