-- Legal forms outside 1..8 and statuses outside the two known ones (follows register_silver.sql).
SELECT 'legal_form_id_accepted' AS check_name, CAST(legal_form_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM companies WHERE legal_form_id IS NOT NULL AND legal_form_id NOT IN (1, 2, 3, 4, 5, 6, 7, 8)
GROUP BY 1, 2
UNION ALL
SELECT 'company_status_accepted', company_status, CAST(count(*) AS BIGINT)
FROM companies WHERE company_status IS NOT NULL AND company_status NOT IN ('EXISTIEREND', 'GELOESCHT')
GROUP BY 1, 2
