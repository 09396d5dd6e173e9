-- Companies per 1,000 residents per canton (follows register_silver.sql; reads canton_residents).
, per_canton AS (
    SELECT p.registry_office_canton AS canton, count(DISTINCT c.company_uid) AS total_companies
    FROM companies AS c JOIN publications AS p ON c.company_uid = p.company_uid
    WHERE p.registry_office_canton IS NOT NULL
    GROUP BY 1
),
dens AS (
    SELECT r.canton, CAST(r.residents AS BIGINT) AS residents,
           CAST(coalesce(pc.total_companies, 0) AS BIGINT) AS total_companies,
           CASE WHEN r.residents > 0
                THEN CAST((200000 * coalesce(pc.total_companies, 0) + r.residents) // (2 * r.residents) AS DOUBLE) / 100
           END AS companies_per_1000_residents
    FROM canton_residents AS r LEFT JOIN per_canton AS pc ON r.canton = pc.canton
)
SELECT canton, residents, total_companies, companies_per_1000_residents,
       CAST(rank() OVER (ORDER BY companies_per_1000_residents DESC NULLS LAST) AS INTEGER) AS business_density_rank
FROM dens
