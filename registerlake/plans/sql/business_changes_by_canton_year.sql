-- Business-change metrics by canton and change year for 2026-12-31 (follows register_silver.sql).
SELECT registry_office_canton, CAST(year(shab_date) AS INTEGER) AS change_year,
       CAST(count(mutation_type_id) AS BIGINT) AS total_mutations,
       CAST(count(CASE WHEN shab_date >= DATE '2026-12-31' - 30 THEN mutation_type_id END) AS BIGINT)
           AS recent_mutations,
       CAST(count(CASE WHEN year(shab_date) = 2026 THEN mutation_type_id END) AS BIGINT) AS this_year_mutations,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS unique_companies_with_changes,
       CASE WHEN count(DISTINCT company_uid) > 0
            THEN CAST((200 * count(mutation_type_id) + count(DISTINCT company_uid))
                      // (2 * count(DISTINCT company_uid)) AS DOUBLE) / 100 END AS average_mutations_per_company,
       CAST(count(CASE WHEN change_category = 'Management' THEN mutation_type_id END) AS BIGINT) AS management_changes,
       CAST(count(CASE WHEN change_category = 'Capital' THEN mutation_type_id END) AS BIGINT) AS capital_changes,
       CAST(count(CASE WHEN change_category = 'Address' THEN mutation_type_id END) AS BIGINT) AS address_changes,
       CAST(count(CASE WHEN change_category = 'Purpose' THEN mutation_type_id END) AS BIGINT) AS purpose_changes,
       CAST(count(CASE WHEN change_category = 'Name' THEN mutation_type_id END) AS BIGINT) AS name_changes,
       CAST(count(DISTINCT registry_office_canton) AS BIGINT) AS unique_cantons,
       CASE WHEN count(DISTINCT registry_office_canton) > 0
            THEN CAST((200 * count(mutation_type_id) + count(DISTINCT registry_office_canton))
                      // (2 * count(DISTINCT registry_office_canton)) AS DOUBLE) / 100 END AS mutations_per_canton
FROM mutation_classes
GROUP BY 1, 2
