"""Silver tables: legal forms, companies, publications and mutations.

Each deduplication is one aggregation per key (``latest_per_key``) rather
than a window, so skewed keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import (
    clean_text, is_active_flag, is_deleted_flag, json_array, json_present, json_text, json_value, parse_date,
    parse_number,
)
from registerlake.operators.dedup import latest_per_key
from registerlake.operators.relational import join_lookup

LEGAL_FORM_SCHEMA = (
    "legal_form_id bigint, legal_form_name_de string, legal_form_name_en string, "
    "abbreviation string, description string"
)

COMPANY_COLUMNS = [
    "company_uid", "company_uid_formatted", "company_chid", "company_chid_formatted",
    "company_ehraid", "company_name", "legal_form_id", "legal_form_name", "legal_form_name_en",
    "abbreviation", "legal_seat", "legal_seat_id", "register_office_id", "company_status",
    "company_purpose", "address_organisation", "address_care_of", "address_street",
    "address_house_number", "address_po_box", "address_zip_code", "address_town",
    "address_country", "address_addon", "shab_date", "delete_date", "cantonal_excerpt_web_url",
    "rab_id", "is_active", "is_deleted", "source_duplicate_count", "first_observed_shab_date",
    "latest_observed_shab_date", "had_duplicates_in_source", "_loaded_at", "_content_hash",
    "shab_publications_json", "old_names_json", "audit_firms_json", "audit_firm_for_json",
    "branch_offices_json", "main_offices_json", "further_main_offices_json",
    "has_taken_over_json", "was_taken_over_by_json", "translation_json",
]

#: Raw columns that company columns of another name come from.
COMPANY_SOURCES = {
    "company_uid": "uid", "company_uid_formatted": "uid_formatted", "company_chid": "chid",
    "company_chid_formatted": "chid_formatted", "company_ehraid": "ehraid", "shab_date": "_date",
    "is_active": "company_status", "is_deleted": "delete_date",
}

PUBLICATION_COLUMNS = [
    "company_uid", "shab_id", "shab_number", "shab_date", "shab_page", "shab_mutation_status",
    "registry_office_id", "registry_office_canton", "registry_office_journal_date",
    "registry_office_journal_id", "publication_message", "mutation_types_json", "_loaded_at",
    "_content_hash",
]

#: Columns of a publication that its mutations are made from.
MUTATION_SOURCE_COLUMNS = [
    "company_uid", "shab_id", "shab_date", "registry_office_canton", "mutation_types_json", "_loaded_at",
    "_content_hash",
]

MUTATION_COLUMNS = [
    "company_uid", "shab_id", "mutation_type_id", "mutation_type_key", "shab_date",
    "registry_office_canton", "_loaded_at", "_content_hash",
]


def legal_forms(spark: SparkSession) -> DataFrame:
    """The eight legal forms of the register as a small local table."""
    return spark.createDataFrame(K.LEGAL_FORMS, LEGAL_FORM_SCHEMA)


def company_versions(raw: DataFrame) -> DataFrame:
    """Raw rows that can describe a company: a name and a document date."""
    return raw.where(F.col("company_name").isNotNull() & F.col("shab_date").isNotNull())


def build_companies(raw: DataFrame, forms: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest cleaned version of each company with its version statistics.

    Versions rank by document date (latest first, unparsable last), then load
    time, then content hash. Counts and first/last dates cover every version
    of the company, repeats included. A NULL uid forms one group. Only fields
    that ``columns`` (default: all) come from are extracted and shuffled.
    """
    versions = company_versions(raw).withColumn("_date", parse_date("shab_date"))
    # The document and its address are in the typed columns already.
    payload = [c for c in raw.columns if c not in ("uid", "address_json", "full_content_json")] + ["_date"]
    if columns:
        needed = {COMPANY_SOURCES.get(c, c) for c in columns} | {"legal_form_id"}
        payload = [c for c in payload if c in needed]
    latest = latest_per_key(
        versions,
        keys=["uid"],
        order=[F.col("_date"), F.col("_loaded_at"), F.col("_content_hash")],
        stats={
            "source_duplicate_count": F.count(F.lit(1)),
            "first_observed_shab_date": F.min("_date"),
            "latest_observed_shab_date": F.max("_date"),
        },
        payload=payload,
    )
    cleaned = {
        "company_uid": F.col("uid"),
        "company_uid_formatted": F.col("uid_formatted"),
        "company_chid": F.col("chid"),
        "company_chid_formatted": F.col("chid_formatted"),
        "company_ehraid": F.col("ehraid"),
        "company_name": clean_text("company_name"),
        "legal_form_id": F.col("legal_form_id"),
        "legal_seat": clean_text("legal_seat"),
        **{c: F.col(c) for c in ("legal_seat_id", "register_office_id")},
        "company_status": F.upper("company_status"),
        "company_purpose": clean_text("company_purpose"),
        "address_organisation": clean_text("address_organisation"),
        "address_care_of": clean_text("address_care_of"),
        "address_street": clean_text("address_street"),
        "address_house_number": clean_text("address_house_number"),
        "address_po_box": clean_text("address_po_box"),
        "address_zip_code": clean_text("address_zip_code"),
        "address_town": clean_text("address_town"),
        "address_country": clean_text("address_country", upper=True),
        "address_addon": clean_text("address_addon"),
        "shab_date": F.col("_date"),
        "delete_date": parse_date("delete_date"),
        **{c: F.col(c) for c in ("cantonal_excerpt_web_url", "rab_id")},
        "is_active": is_active_flag(F.upper("company_status")),
        "is_deleted": is_deleted_flag("delete_date"),
        **{c: F.col(c) for c in ("source_duplicate_count", "first_observed_shab_date", "latest_observed_shab_date")},
        "had_duplicates_in_source": F.col("source_duplicate_count") > 1,
        **{c: F.col(c) for c in (
            "_loaded_at", "_content_hash", "shab_publications_json", "old_names_json", "audit_firms_json",
            "audit_firm_for_json", "branch_offices_json", "main_offices_json", "further_main_offices_json",
            "has_taken_over_json", "was_taken_over_by_json", "translation_json"
        )},
    }
    shaped = latest.select(*[value.alias(name) for name, value in cleaned.items()
                             if not columns or name in (*columns, "legal_form_id")])
    names = forms.select(
        "legal_form_id",
        F.col("legal_form_name_de").alias("legal_form_name"),
        "legal_form_name_en",
        "abbreviation",
    )
    # The register has eight legal forms, whatever its size.
    joined = join_lookup(shaped, F.broadcast(names), "legal_form_id", defaults={"legal_form_name": K.OTHER})
    return joined.select(*(columns or COMPANY_COLUMNS))


def notice_candidates(raw: DataFrame) -> DataFrame:
    """Every gazette notice of every raw version of a known uid.

    ``shabPub`` must be an array; each element that has an id and a date is a
    candidate, also if they are JSON null. Only the four columns needed are carried into the
    explode, never the whole document.
    """
    src = raw.where(F.col("uid").isNotNull() & F.col("shab_publications_json").isNotNull())
    exploded = src.select(
        F.col("uid").alias("company_uid"), "_loaded_at", "_content_hash",
        F.explode(json_array(F.col("shab_publications_json"))).alias("pub"),
    )
    p = F.col("pub")
    return exploded.where(json_present(p, "$.shabId") & json_present(p, "$.shabDate")).select(
        "company_uid", "_loaded_at", "_content_hash",
        json_text(p, "$.shabId").alias("_shab_id_text"),
        json_text(p, "$.shabDate").alias("_shab_date_text"),
        json_text(p, "$.shabNr").alias("_shab_nr"),
        json_text(p, "$.shabPage").alias("_shab_page"),
        json_text(p, "$.shabMutationStatus").alias("_mutation_status"),
        json_text(p, "$.registryOfficeId").alias("_office_id"),
        json_text(p, "$.registryOfficeCanton").alias("_canton"),
        json_text(p, "$.registryOfficeJournalDate").alias("_journal_date"),
        json_text(p, "$.registryOfficeJournalId").alias("_journal_id"),
        json_text(p, "$.message").alias("_message"),
        json_value(p, "$.mutationTypes").alias("mutation_types_json"),
    )


def notice_state(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Winning notice per (company, notice id as text), typed, with the id text as ``__notice_key``.

    Per (uid, id as text) the notice with the latest notice date (unparsable
    last), then latest load, then greatest content hash wins. Ids ``7`` and
    ``07`` are different texts, so both survive with ``shab_id`` 7. Keeping
    the id text makes the table mergeable with later deliveries. ``columns``
    are those of a publication (default: all); fields that none of them comes
    from are neither extracted nor sorted.
    """
    cands = notice_candidates(raw).withColumn("_date", parse_date("_shab_date_text"))
    # The field of the winner that each column comes from, and its typed value.
    typed = {
        "company_uid": ("company_uid", F.col("company_uid")),
        "shab_id": ("_shab_id_text", parse_number("_shab_id_text")),
        "shab_number": ("_shab_nr", parse_number("_shab_nr")),
        "shab_date": ("_date", F.col("_date")),
        "shab_page": ("_shab_page", parse_number("_shab_page")),
        "shab_mutation_status": ("_mutation_status", parse_number("_mutation_status")),
        "registry_office_id": ("_office_id", parse_number("_office_id")),
        "registry_office_canton": ("_canton", clean_text("_canton", upper=True)),
        "registry_office_journal_date": ("_journal_date", parse_date("_journal_date")),
        "registry_office_journal_id": ("_journal_id", parse_number("_journal_id")),
        "publication_message": ("_message", clean_text("_message")),
        "mutation_types_json": ("mutation_types_json", F.col("mutation_types_json")),
        "_loaded_at": ("_loaded_at", F.col("_loaded_at")),
        "_content_hash": ("_content_hash", F.col("_content_hash")),
    }
    latest = latest_per_key(
        cands,
        keys=["company_uid", "_shab_id_text"],
        order=[F.col("_date"), F.col("_loaded_at"), F.col("_content_hash")],
        payload=columns and [typed[c][0] for c in columns],
    )
    return latest.select(*[typed[c][1].alias(c) for c in columns or typed], F.col("_shab_id_text").alias("__notice_key"))


def build_publications(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per company and notice id, deduplicated across all versions."""
    return notice_state(raw, columns).select(*(columns or PUBLICATION_COLUMNS))


def merge_notice_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold newly delivered notices into stored notice winners.

    The winner of a (company, notice id text) is a maximum over its
    candidates, so the winner over old and new deliveries is the greater of
    the stored winner and the new candidates' winner; no history is read.
    """
    both = old.select(*new.columns).unionByName(new)
    merged = latest_per_key(both, keys=["company_uid", "__notice_key"],
                            order=[F.col("shab_date"), F.col("_loaded_at"), F.col("_content_hash")])
    return merged.select(*new.columns)


COMPANY_STATS = ["source_duplicate_count", "first_observed_shab_date", "latest_observed_shab_date"]


def merge_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold the companies of newly delivered versions into stored companies.

    Version counts add up, first and last dates combine by min and max, and
    the winning version is the greater of the stored winner and the new
    one by (document date, load time, content hash), so the result equals a
    rebuild over all versions without reading the history.
    """
    both = old.select(*new.columns).unionByName(new)
    payload = [c for c in new.columns if c not in COMPANY_STATS + ["company_uid", "had_duplicates_in_source"]]
    merged = latest_per_key(
        both, keys=["company_uid"],
        order=[F.col("shab_date"), F.col("_loaded_at"), F.col("_content_hash")],
        stats={
            "source_duplicate_count": F.sum("source_duplicate_count"),
            "first_observed_shab_date": F.min("first_observed_shab_date"),
            "latest_observed_shab_date": F.max("latest_observed_shab_date"),
        },
        payload=payload,
    )
    merged = merged.withColumn("source_duplicate_count", F.col("source_duplicate_count").cast("bigint")) \
        .withColumn("had_duplicates_in_source", F.col("source_duplicate_count") > 1)
    return merged.select(*new.columns)


def build_mutations(publications: DataFrame) -> DataFrame:
    """One row per publication and mutation type of the winning notice version.

    Per (company, notice id, type id as text) the entry from the latest
    notice date, then load, then hash wins.
    """
    src = publications.where(F.col("company_uid").isNotNull() & F.col("mutation_types_json").isNotNull())
    exploded = src.select(
        "company_uid", "shab_id", "shab_date", "registry_office_canton", "_loaded_at", "_content_hash",
        F.explode(json_array(F.col("mutation_types_json"))).alias("m"),
    )
    cands = exploded.select(
        "company_uid", "shab_id", "shab_date", "registry_office_canton", "_loaded_at", "_content_hash",
        json_text(F.col("m"), "$.id").alias("_id_text"),
        json_text(F.col("m"), "$.key").alias("_key"),
    ).where(F.col("_id_text").isNotNull())
    # The key text is a last tie-break: two notices of one document whose ids
    # become the same number ("7" and "07") may list the same mutation.
    latest = latest_per_key(
        cands,
        keys=["company_uid", "shab_id", "_id_text"],
        order=[F.col("shab_date"), F.col("_loaded_at"), F.col("_content_hash"), F.col("_key")],
    )
    return latest.select(
        "company_uid", "shab_id",
        parse_number("_id_text").alias("mutation_type_id"),
        clean_text("_key").alias("mutation_type_key"),
        "shab_date", "registry_office_canton", "_loaded_at", "_content_hash",
    )
