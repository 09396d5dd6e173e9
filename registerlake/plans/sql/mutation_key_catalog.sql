-- Mutation codes in use (follows register_silver.sql).
SELECT mutation_type_id, mutation_type_key,
       CAST(count(*) AS BIGINT) AS mutations,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS companies,
       min(shab_date) AS first_seen, max(shab_date) AS last_seen,
       any_value(change_category) AS change_category
FROM mutation_classes
GROUP BY 1, 2
