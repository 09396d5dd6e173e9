-- Legal-form mix per notice canton for 2026-12-31, each company once per canton
-- (follows register_silver.sql).
, bridge AS (
    SELECT DISTINCT company_uid, registry_office_canton FROM publications
),
rows_ AS (
    SELECT c.company_uid, c.is_active, c.legal_form_id,
           DATE '2026-12-31' - c.first_observed_shab_date AS age,
           b.registry_office_canton AS canton
    FROM companies AS c LEFT JOIN bridge AS b ON c.company_uid = b.company_uid
),
agg AS (
    SELECT canton,
           count(DISTINCT company_uid) AS total,
           count(DISTINCT CASE WHEN is_active THEN company_uid END) AS active,
           count(DISTINCT CASE WHEN legal_form_id = 3 THEN company_uid END) AS f3,
           count(DISTINCT CASE WHEN legal_form_id = 5 THEN company_uid END) AS f5,
           count(DISTINCT CASE WHEN legal_form_id = 1 THEN company_uid END) AS f1,
           count(DISTINCT CASE WHEN legal_form_id = 7 THEN company_uid END) AS f7,
           count(DISTINCT CASE WHEN legal_form_id = 8 THEN company_uid END) AS f8,
           count(DISTINCT CASE WHEN legal_form_id = 6 THEN company_uid END) AS f6,
           count(DISTINCT CASE WHEN legal_form_id IN (3, 5) THEN company_uid END) AS f35,
           count(DISTINCT CASE WHEN legal_form_id IN (3, 4) THEN company_uid END) AS corp,
           count(DISTINCT CASE WHEN legal_form_id IN (7, 8) THEN company_uid END) AS nonprofit,
           count(DISTINCT CASE WHEN legal_form_id IN (1, 2) THEN company_uid END) AS partner,
           count(DISTINCT legal_form_id) AS diversity,
           sum(age) AS age_sum,
           count(age) AS age_n
    FROM rows_
    GROUP BY canton
)
SELECT canton,
       CAST(total AS BIGINT) AS total_companies, CAST(active AS BIGINT) AS active_companies,
       CAST(f3 AS BIGINT) AS aktiengesellschaft_count, CAST(f5 AS BIGINT) AS gmbh_count,
       CAST(f1 AS BIGINT) AS einzelunternehmen_count, CAST(f7 AS BIGINT) AS verein_count,
       CAST(f8 AS BIGINT) AS stiftung_count, CAST(f6 AS BIGINT) AS genossenschaft_count,
       CASE WHEN total > 0 THEN CAST((20000 * f3 + total) // (2 * total) AS DOUBLE) / 100 END AS ag_percentage,
       CASE WHEN total > 0 THEN CAST((20000 * f5 + total) // (2 * total) AS DOUBLE) / 100 END AS gmbh_percentage,
       CASE WHEN total > 0 THEN CAST((20000 * f35 + total) // (2 * total) AS DOUBLE) / 100 END
           AS limited_liability_percentage,
       CAST(corp AS BIGINT) AS corporations_count, CAST(nonprofit AS BIGINT) AS non_profit_count,
       CAST(partner AS BIGINT) AS partnerships_count,
       CAST((200 * total + 26) // 52 AS DOUBLE) / 100 AS companies_per_canton,
       CAST(diversity AS BIGINT) AS legal_form_diversity,
       CASE WHEN age_n > 0 THEN sign(age_sum) * CAST((200 * abs(age_sum) + age_n) // (2 * age_n) AS DOUBLE) / 100 END
           AS average_company_age
FROM agg
