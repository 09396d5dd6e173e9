-- Formation notices in 2026 and 2025 (follows register_silver.sql).
, counts AS (
    SELECT count(CASE WHEN year(shab_date) = 2025 THEN 1 END) AS previous,
           count(CASE WHEN year(shab_date) = 2026 THEN 1 END) AS current
    FROM notice_classes
    WHERE activity_type = 'Formation' AND shab_id IS NOT NULL
)
SELECT 2025 AS publication_year, CAST(previous AS BIGINT) AS company_formations,
       CAST(NULL AS BIGINT) AS change_from_previous FROM counts
UNION ALL
SELECT 2026, CAST(current AS BIGINT), CAST(current - previous AS BIGINT) FROM counts
