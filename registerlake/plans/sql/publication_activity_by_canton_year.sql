-- Publication-activity metrics by canton and year for 2026-12-31 (follows register_silver.sql).
SELECT registry_office_canton, CAST(year(shab_date) AS INTEGER) AS publication_year,
       CAST(count(shab_id) AS BIGINT) AS total_publications,
       CAST(count(CASE WHEN shab_date >= DATE '2026-12-31' - 30 THEN shab_id END) AS BIGINT) AS recent_publications,
       CAST(count(CASE WHEN year(shab_date) = 2026 THEN shab_id END) AS BIGINT) AS this_year_publications,
       CAST(count(CASE WHEN year(shab_date) = 2026 AND quarter(shab_date) = 4 THEN shab_id END) AS BIGINT)
           AS this_quarter_publications,
       CASE WHEN count(DISTINCT company_uid) > 0
            THEN CAST((200 * count(shab_id) + count(DISTINCT company_uid)) // (2 * count(DISTINCT company_uid))
                      AS DOUBLE) / 100 END AS average_publications_per_company,
       CAST(count(CASE WHEN activity_type = 'Formation' THEN shab_id END) AS BIGINT) AS company_formations,
       CAST(count(CASE WHEN activity_type = 'Dissolution' THEN shab_id END) AS BIGINT) AS company_dissolutions,
       CAST(count(CASE WHEN activity_type = 'Formation' THEN shab_id END)
            - count(CASE WHEN activity_type = 'Dissolution' THEN shab_id END) AS BIGINT) AS net_company_formation,
       CAST(count(CASE WHEN activity_type = 'Capital Change' THEN shab_id END) AS BIGINT) AS capital_changes,
       CAST(count(CASE WHEN activity_type = 'Address Change' THEN shab_id END) AS BIGINT) AS address_changes,
       CAST(count(CASE WHEN activity_type = 'Management Change' THEN shab_id END) AS BIGINT) AS management_changes,
       CAST(count(DISTINCT registry_office_canton) AS BIGINT) AS unique_cantons
FROM notice_classes
GROUP BY 1, 2
