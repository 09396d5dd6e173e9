-- Every mutation with its change category and recency bucket for 2026-12-31 (follows register_silver.sql).
SELECT company_uid, shab_id, mutation_type_id, mutation_type_key, change_category,
       CASE WHEN shab_date >= DATE '2026-12-31' - 30 THEN 'Last 30 days'
            WHEN shab_date >= DATE '2026-12-31' - 90 THEN 'Last 90 days'
            WHEN shab_date >= DATE '2026-12-31' - 365 THEN 'Last year'
            ELSE 'Older' END AS recency_bucket
FROM mutation_classes
