-- Notices of active companies from the last 30 days before 2026-12-31 (follows register_silver.sql).
SELECT n.company_uid, n.shab_id, c.company_name, n.activity_type, n.shab_date, n.registry_office_canton
FROM notice_classes AS n JOIN companies AS c ON n.company_uid = c.company_uid
WHERE c.is_active AND n.recency_bucket = 'Last 30 days'
