-- Mutations whose company key has no company row (follows register_silver.sql).
SELECT m.company_uid, m.shab_id, m.mutation_type_id
FROM mutations AS m
WHERE m.company_uid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies AS c WHERE c.company_uid = m.company_uid)
