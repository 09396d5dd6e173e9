-- Mutations per month and key since 2025-12-31 (follows register_silver.sql).
SELECT CAST(date_trunc('month', shab_date) AS DATE) AS month, mutation_type_key AS change_type,
       CAST(count(*) AS BIGINT) AS change_count
FROM mutations
WHERE shab_date >= DATE '2025-12-31'
GROUP BY 1, 2
