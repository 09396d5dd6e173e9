-- Companies by business category and liability type for 2026-12-31 (follows register_silver.sql).
, typed AS (
    SELECT *,
           CASE WHEN legal_form_id IN (1, 2) THEN 'Partnerships' WHEN legal_form_id IN (3, 4) THEN 'Corporations'
                WHEN legal_form_id = 5 THEN 'Limited Liability' WHEN legal_form_id = 6 THEN 'Cooperatives'
                WHEN legal_form_id IN (7, 8) THEN 'Non-Profit' ELSE 'Other' END AS business_category,
           CASE WHEN legal_form_id IN (3, 5) THEN 'Limited Liability'
                WHEN legal_form_id IN (1, 2, 4) THEN 'Unlimited/Mixed Liability'
                WHEN legal_form_id IN (6, 7, 8) THEN 'Association/Non-Profit' ELSE 'Other' END AS liability_type,
           DATE '2026-12-31' - first_observed_shab_date AS age
    FROM companies
)
SELECT business_category, liability_type,
       CAST(count(DISTINCT company_uid) AS BIGINT) AS total_companies,
       CAST(count(DISTINCT CASE WHEN is_active THEN company_uid END) AS BIGINT) AS active_companies,
       CAST(count(DISTINCT legal_form_id) AS BIGINT) AS legal_form_diversity,
       CASE WHEN count(age) > 0
            THEN sign(sum(age)) * CAST((200 * abs(sum(age)) + count(age)) // (2 * count(age)) AS DOUBLE) / 100 END
           AS average_company_age
FROM typed
GROUP BY 1, 2
