-- Companies, publications and mutations of the delivery log, stated in DuckDB SQL as an
-- independent statement of the Spark jobs (used to test them). Reads the
-- view register_documents(content, loaded_at). The final tie-break uses the
-- MD5 of the delivered text instead of the sorted-key hash; it only decides
-- between versions with equal business date and load time.
WITH docs AS (
    SELECT content, timezone('UTC', loaded_at) AS loaded_at
    FROM register_documents
    WHERE content IS NOT NULL AND json_valid(content) AND json_type(content) = 'OBJECT'
      AND json_exists(content, '$.uid') AND json_exists(content, '$.shabDate')
),
raw AS (
    SELECT loaded_at AS _loaded_at,
           md5(content) AS _tiebreak,
           json_extract_string(content, '$.uid') AS uid,
           json_extract_string(content, '$.name') AS company_name,
           json_extract_string(content, '$.shabDate') AS shab_date_text,
           json_extract_string(content, '$.status') AS company_status,
           json_extract_string(content, '$.deleteDate') AS delete_date_text,
           TRY_CAST(ROUND(TRY_CAST(json_extract_string(content, '$.legalFormId') AS DECIMAL(38, 6))) AS BIGINT)
               AS legal_form_id,
           json_extract(content, '$.shabPub') AS pubs,
           json_extract_string(content, '$.uidFormatted') AS uid_formatted,
           json_extract_string(content, '$.chid') AS chid,
           json_extract_string(content, '$.chidFormatted') AS chid_formatted,
           json_extract_string(content, '$.legalSeat') AS legal_seat,
           json_extract_string(content, '$.purpose') AS company_purpose,
           json_extract_string(content, '$.cantonalExcerptWeb') AS cantonal_excerpt_web_url,
           json_extract_string(content, '$.address.street') AS address_street,
           json_extract_string(content, '$.address.houseNumber') AS address_house_number,
           json_extract_string(content, '$.address.swissZipCode') AS address_zip_code,
           json_extract_string(content, '$.address.town') AS address_town,
           json_extract_string(content, '$.address.country') AS address_country
    FROM docs
),
versions AS (
    SELECT *, TRY_CAST(try_strptime(shab_date_text, '%Y-%m-%d') AS DATE) AS shab_date
    FROM raw
    WHERE company_name IS NOT NULL AND shab_date_text IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY uid ORDER BY shab_date DESC NULLS LAST, _loaded_at DESC,
                                                     _tiebreak DESC) AS rn,
           count(*) OVER (PARTITION BY uid) AS source_duplicate_count,
           min(shab_date) OVER (PARTITION BY uid) AS first_observed_shab_date
    FROM versions
),
companies AS (
    SELECT uid AS company_uid,
           uid_formatted AS company_uid_formatted,
           chid AS company_chid,
           chid_formatted AS company_chid_formatted,
           trim(company_name) AS company_name,
           upper(company_status) AS company_status,
           trim(legal_seat) AS legal_seat,
           trim(company_purpose) AS company_purpose,
           trim(address_street) AS address_street,
           trim(address_house_number) AS address_house_number,
           trim(address_zip_code) AS address_zip_code,
           trim(address_town) AS address_town,
           upper(trim(address_country)) AS address_country,
           cantonal_excerpt_web_url,
           shab_date,
           TRY_CAST(try_strptime(delete_date_text, '%Y-%m-%d') AS DATE) AS delete_date,
           legal_form_id,
           CASE WHEN upper(company_status) = 'EXISTIEREND' THEN TRUE
                WHEN upper(company_status) = 'GELOESCHT' THEN FALSE END AS is_active,
           delete_date_text IS NOT NULL AS is_deleted,
           source_duplicate_count,
           first_observed_shab_date,
           _loaded_at
    FROM ranked
    WHERE rn = 1
),
notice_candidates AS (
    SELECT r.uid AS company_uid, r._loaded_at, r._tiebreak, e.value AS notice
    FROM raw AS r, LATERAL (SELECT unnest(json_extract(r.pubs, '$[*]')) AS value) AS e
    WHERE r.uid IS NOT NULL AND json_type(r.pubs) = 'ARRAY'
),
notices AS (
    SELECT company_uid, _loaded_at, _tiebreak,
           json_extract_string(notice, '$.shabId') AS shab_id_text,
           TRY_CAST(try_strptime(json_extract_string(notice, '$.shabDate'), '%Y-%m-%d') AS DATE) AS shab_date,
           upper(trim(json_extract_string(notice, '$.registryOfficeCanton'))) AS registry_office_canton,
           trim(json_extract_string(notice, '$.message')) AS publication_message,
           json_extract(notice, '$.mutationTypes') AS mutation_types
    FROM notice_candidates
    WHERE json_exists(notice, '$.shabId') AND json_exists(notice, '$.shabDate')
),
publications AS (
    SELECT company_uid,
           TRY_CAST(ROUND(TRY_CAST(shab_id_text AS DECIMAL(38, 6))) AS BIGINT) AS shab_id,
           shab_date, registry_office_canton, publication_message, mutation_types, _loaded_at, _tiebreak
    FROM (
        SELECT *, row_number() OVER (PARTITION BY company_uid, shab_id_text
                                     ORDER BY shab_date DESC NULLS LAST, _loaded_at DESC, _tiebreak DESC) AS rn
        FROM notices
    ) AS t
    WHERE rn = 1
),
mutation_candidates AS (
    SELECT p.company_uid, p.shab_id, p.shab_date, p.registry_office_canton, p._loaded_at, p._tiebreak,
           m.value AS mutation
    FROM publications AS p, LATERAL (SELECT unnest(json_extract(p.mutation_types, '$[*]')) AS value) AS m
    WHERE p.company_uid IS NOT NULL AND json_type(p.mutation_types) = 'ARRAY'
),
mutations AS (
    SELECT company_uid, shab_id,
           TRY_CAST(ROUND(TRY_CAST(id_text AS DECIMAL(38, 6))) AS BIGINT) AS mutation_type_id,
           mutation_type_key, shab_date, registry_office_canton
    FROM (
        SELECT *, json_extract_string(mutation, '$.id') AS id_text,
               trim(json_extract_string(mutation, '$.key')) AS mutation_type_key,
               row_number() OVER (PARTITION BY company_uid, shab_id, json_extract_string(mutation, '$.id')
                                  ORDER BY shab_date DESC NULLS LAST, _loaded_at DESC, _tiebreak DESC,
                                           trim(json_extract_string(mutation, '$.key')) DESC NULLS LAST) AS rn
        FROM mutation_candidates
        WHERE json_extract_string(mutation, '$.id') IS NOT NULL
    ) AS t
    WHERE rn = 1
),
notice_classes AS (
    SELECT *,
           CASE WHEN lower(publication_message) LIKE '%gründung%' OR lower(publication_message) LIKE '%constitution%'
                    THEN 'Formation'
                WHEN lower(publication_message) LIKE '%auflösung%' OR lower(publication_message) LIKE '%dissolution%'
                    THEN 'Dissolution'
                WHEN lower(publication_message) LIKE '%kapital%' OR lower(publication_message) LIKE '%capital%'
                    THEN 'Capital Change'
                WHEN lower(publication_message) LIKE '%adresse%' OR lower(publication_message) LIKE '%address%'
                    THEN 'Address Change'
                WHEN lower(publication_message) LIKE '%verwaltung%'
                     OR lower(publication_message) LIKE '%administration%' THEN 'Management Change'
                WHEN lower(publication_message) LIKE '%zweck%' OR lower(publication_message) LIKE '%purpose%'
                    THEN 'Purpose Change'
                WHEN lower(publication_message) LIKE '%fusion%' OR lower(publication_message) LIKE '%merger%'
                    THEN 'Merger'
                ELSE 'Other' END AS activity_type,
           CASE WHEN shab_date >= DATE '2026-12-31' - 30 THEN 'Last 30 days'
                WHEN shab_date >= DATE '2026-12-31' - 90 THEN 'Last 90 days'
                WHEN shab_date >= DATE '2026-12-31' - 365 THEN 'Last year'
                ELSE 'Older' END AS recency_bucket
    FROM publications
),
mutation_classes AS (
    SELECT *,
           CASE WHEN lower(mutation_type_key) LIKE '%organ%' OR lower(mutation_type_key) LIKE '%verwaltung%'
                    THEN 'Management'
                WHEN lower(mutation_type_key) LIKE '%kapital%' OR lower(mutation_type_key) LIKE '%capital%'
                    THEN 'Capital'
                WHEN lower(mutation_type_key) LIKE '%adresse%' OR lower(mutation_type_key) LIKE '%address%'
                    THEN 'Address'
                WHEN lower(mutation_type_key) LIKE '%zweck%' OR lower(mutation_type_key) LIKE '%purpose%'
                    THEN 'Purpose'
                WHEN lower(mutation_type_key) LIKE '%name%' OR lower(mutation_type_key) LIKE '%firma%' THEN 'Name'
                WHEN lower(mutation_type_key) LIKE '%auflösung%' OR lower(mutation_type_key) LIKE '%dissolution%'
                    THEN 'Dissolution'
                WHEN lower(mutation_type_key) LIKE '%gründung%' OR lower(mutation_type_key) LIKE '%formation%'
                    THEN 'Formation'
                ELSE 'Other' END AS change_category
    FROM mutations
)
