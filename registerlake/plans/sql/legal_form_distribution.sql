-- Count and share of active companies per legal form (follows register_silver.sql).
, named AS (
    SELECT CASE legal_form_id WHEN 1 THEN 'Einzelunternehmen' WHEN 2 THEN 'Kollektivgesellschaft'
                WHEN 3 THEN 'Aktiengesellschaft' WHEN 4 THEN 'Kommanditgesellschaft'
                WHEN 5 THEN 'Gesellschaft mit beschränkter Haftung' WHEN 6 THEN 'Genossenschaft'
                WHEN 7 THEN 'Verein' WHEN 8 THEN 'Stiftung' ELSE 'Other' END AS legal_form_name
    FROM companies WHERE is_active
),
counts AS (SELECT legal_form_name, count(*) AS company_count FROM named GROUP BY 1)
SELECT legal_form_name, CAST(company_count AS BIGINT) AS company_count,
       CAST((20000 * company_count + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM counts, (SELECT sum(company_count) AS total FROM counts) AS t
