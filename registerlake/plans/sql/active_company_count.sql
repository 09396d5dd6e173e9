-- Number of distinct active companies (follows register_silver.sql).
SELECT CAST(count(DISTINCT company_uid) AS BIGINT) AS active_companies
FROM companies
WHERE is_active AND company_uid IS NOT NULL
