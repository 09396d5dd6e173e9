-- Companies first seen in 2026 per notice canton (follows register_silver.sql).
SELECT p.registry_office_canton AS canton, CAST(count(DISTINCT c.company_uid) AS BIGINT) AS new_formations
FROM companies AS c LEFT JOIN publications AS p ON c.company_uid = p.company_uid
WHERE year(c.first_observed_shab_date) = 2026 AND c.company_uid IS NOT NULL
GROUP BY 1
