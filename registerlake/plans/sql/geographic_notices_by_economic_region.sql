-- Notice metrics by economic region (follows register_silver.sql and regions.sql).
SELECT economic_region,
       CAST(count(shab_id) AS BIGINT) AS total_publications,
       CAST(count(DISTINCT registry_office_canton) AS BIGINT) AS unique_cantons,
       CASE WHEN count(DISTINCT registry_office_canton) > 0
            THEN CAST((200 * count(shab_id) + count(DISTINCT registry_office_canton))
                      // (2 * count(DISTINCT registry_office_canton)) AS DOUBLE) / 100 END AS publications_per_canton,
       CAST(count(CASE WHEN language_region = 'German' THEN shab_id END) AS BIGINT) AS german_region_activity,
       CAST(count(CASE WHEN language_region = 'French' THEN shab_id END) AS BIGINT) AS french_region_activity,
       CAST(count(CASE WHEN language_region = 'Italian' THEN shab_id END) AS BIGINT) AS italian_region_activity,
       CAST(count(CASE WHEN economic_region = 'Major Economic Centers' THEN shab_id END) AS BIGINT)
           AS major_centers_activity,
       CAST(count(CASE WHEN economic_region = 'Regional Centers' THEN shab_id END) AS BIGINT)
           AS regional_centers_activity,
       CAST(count(CASE WHEN economic_region = 'Alpine Cantons' THEN shab_id END) AS BIGINT) AS alpine_cantons_activity,
       CASE WHEN count(shab_id) > 0
            THEN CAST((20000 * count(CASE WHEN registry_office_canton IN ('BE', 'GE', 'VD', 'ZH') THEN shab_id END)
                       + count(shab_id)) // (2 * count(shab_id)) AS DOUBLE) / 100 END AS activity_concentration_ratio
FROM regions
GROUP BY 1
