-- Language and economic region of each notice canton (shared by the geographic statements).
, regions AS (
    SELECT *,
           CASE WHEN registry_office_canton IN ('GE', 'JU', 'NE', 'VD', 'VS') THEN 'French'
                WHEN registry_office_canton IN ('TI') THEN 'Italian'
                WHEN registry_office_canton IN ('AG', 'AI', 'AR', 'BE', 'BL', 'BS', 'GL', 'GR', 'LU', 'NW', 'OW',
                                                'SG', 'SH', 'SO', 'SZ', 'TG', 'UR', 'ZG', 'ZH') THEN 'German'
                ELSE 'Other' END AS language_region,
           CASE WHEN registry_office_canton IN ('BS', 'GE', 'ZG', 'ZH') THEN 'Major Economic Centers'
                WHEN registry_office_canton IN ('AG', 'BE', 'SG', 'TI', 'VD') THEN 'Regional Centers'
                WHEN registry_office_canton IN ('BL', 'GR', 'JU', 'LU', 'NE', 'SH', 'SO', 'TG', 'VS')
                    THEN 'Smaller Cantons'
                WHEN registry_office_canton IN ('AI', 'AR', 'GL', 'NW', 'OW', 'SZ', 'UR') THEN 'Alpine Cantons'
                ELSE 'Other' END AS economic_region
    FROM publications
)
