-- Notice counts by activity type and recency bucket for 2026-12-31 (follows register_silver.sql).
SELECT activity_type, recency_bucket,
       CAST(count(shab_id) AS BIGINT) AS total_publications,
       CASE WHEN count(DISTINCT company_uid) > 0
            THEN CAST((200 * count(shab_id) + count(DISTINCT company_uid)) // (2 * count(DISTINCT company_uid))
                      AS DOUBLE) / 100 END AS average_publications_per_company,
       CAST(count(DISTINCT registry_office_canton) AS BIGINT) AS unique_cantons
FROM notice_classes
GROUP BY 1, 2
