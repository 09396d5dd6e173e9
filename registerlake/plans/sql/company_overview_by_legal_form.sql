-- Company-overview metrics by legal form for 2026-12-31 (follows register_silver.sql).
SELECT legal_form_id,
       CASE legal_form_id WHEN 1 THEN 'Einzelunternehmen' WHEN 2 THEN 'Kollektivgesellschaft'
            WHEN 3 THEN 'Aktiengesellschaft' WHEN 4 THEN 'Kommanditgesellschaft'
            WHEN 5 THEN 'Gesellschaft mit beschränkter Haftung' WHEN 6 THEN 'Genossenschaft'
            WHEN 7 THEN 'Verein' WHEN 8 THEN 'Stiftung' ELSE 'Other' END AS legal_form_name,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS total_companies,
       CAST(count(DISTINCT CASE WHEN is_active THEN company_uid END) AS BIGINT) AS active_companies,
       CAST(count(DISTINCT CASE WHEN NOT is_active THEN company_uid END) AS BIGINT) AS deleted_companies,
       CASE WHEN count(DISTINCT company_uid) > 0
            THEN CAST((20000 * count(DISTINCT CASE WHEN is_active THEN company_uid END) + count(DISTINCT company_uid))
                      // (2 * count(DISTINCT company_uid)) AS DOUBLE) / 100 END AS active_company_percentage,
       CAST(count(DISTINCT CASE WHEN legal_form_id = 3 THEN company_uid END) AS BIGINT) AS ag_companies,
       CAST(count(DISTINCT CASE WHEN legal_form_id = 5 THEN company_uid END) AS BIGINT) AS gmbh_companies,
       CAST(count(DISTINCT CASE WHEN legal_form_id = 7 THEN company_uid END) AS BIGINT) AS verein_companies,
       CAST(max(DATE '2026-12-31' - first_observed_shab_date) AS INTEGER) AS oldest_company_age_days,
       CAST(count(DISTINCT CASE WHEN year(first_observed_shab_date) = 2026 THEN company_uid END) AS BIGINT)
           AS companies_registered_this_year
FROM companies
GROUP BY 1, 2
