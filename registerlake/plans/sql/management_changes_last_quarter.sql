-- Management mutations from 2026-07-01 to 2026-09-30 (follows register_silver.sql).
SELECT DATE '2026-07-01' AS quarter_start, DATE '2026-09-30' AS quarter_end,
       CAST(count(*) AS BIGINT) AS management_changes,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS companies
FROM mutation_classes
WHERE mutation_type_id IS NOT NULL AND change_category = 'Management'
  AND shab_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-30'
