-- Company metrics by the language region of their notices (follows register_silver.sql and regions.sql).
, bridge AS (SELECT DISTINCT company_uid, language_region FROM regions)
SELECT b.language_region,
       CAST(count(DISTINCT c.company_uid) AS BIGINT) AS total_companies,
       CAST(count(DISTINCT CASE WHEN c.is_active THEN c.company_uid END) AS BIGINT) AS active_companies,
       CAST(count(DISTINCT c.address_town) AS BIGINT) AS unique_towns,
       CAST(count(DISTINCT c.address_zip_code) AS BIGINT) AS unique_zip_codes,
       CASE WHEN count(DISTINCT c.address_town) > 0
            THEN CAST((200 * count(DISTINCT c.company_uid) + count(DISTINCT c.address_town))
                      // (2 * count(DISTINCT c.address_town)) AS DOUBLE) / 100 END AS companies_per_town
FROM companies AS c LEFT JOIN bridge AS b ON c.company_uid = b.company_uid
GROUP BY 1
