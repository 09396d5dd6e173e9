-- Every publication with its activity type and recency bucket for 2026-12-31 (follows register_silver.sql).
SELECT company_uid, shab_id, shab_date, activity_type, recency_bucket FROM notice_classes
