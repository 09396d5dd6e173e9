-- Mutation counts by change category and key for 2026-12-31 (follows register_silver.sql).
SELECT change_category, mutation_type_key,
       CAST(count(mutation_type_id) AS BIGINT) AS total_mutations,
       CAST(count(CASE WHEN shab_date >= DATE '2026-12-31' - 30 THEN mutation_type_id END) AS BIGINT)
           AS recent_mutations,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS unique_companies_with_changes
FROM mutation_classes
GROUP BY 1, 2
