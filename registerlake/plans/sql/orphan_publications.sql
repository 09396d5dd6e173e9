-- Publications whose company key has no company row (follows register_silver.sql).
SELECT p.company_uid, p.shab_id, p.shab_date
FROM publications AS p
WHERE p.company_uid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies AS c WHERE c.company_uid = p.company_uid)
