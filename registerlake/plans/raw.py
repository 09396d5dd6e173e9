"""Raw extraction: every accepted delivery as a typed 39-column row.

The document is parsed once into a variant (``try_parse_json``) and every
field is read from it by path, so unknown keys survive in
``full_content_json`` and nothing is inferred. Repeated deliveries are kept:
they are the input of the version statistics downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerlake.functions import (
    content_hash, json_number, json_present, json_text, json_value, parse_json_strict,
)

# Text fields of the document: JSON key and raw column name.
TEXT_FIELDS = [
    ("uid", "uid"), ("uidFormatted", "uid_formatted"), ("chid", "chid"),
    ("chidFormatted", "chid_formatted"),
]
ADDRESS_FIELDS = [
    ("organisation", "address_organisation"), ("careOf", "address_care_of"),
    ("street", "address_street"), ("houseNumber", "address_house_number"),
    ("poBox", "address_po_box"), ("swissZipCode", "address_zip_code"),
    ("town", "address_town"), ("country", "address_country"), ("addon", "address_addon"),
]
# Sub-documents carried as variants: JSON key and raw column name.
LINK_FIELDS = [
    ("translation", "translation_json"), ("oldNames", "old_names_json"),
    ("auditFirms", "audit_firms_json"), ("auditFirmFor", "audit_firm_for_json"),
    ("branchOffices", "branch_offices_json"), ("mainOffices", "main_offices_json"),
    ("furtherMainOffices", "further_main_offices_json"), ("hasTakenOver", "has_taken_over_json"),
    ("wasTakenOverBy", "was_taken_over_by_json"),
]

RAW_COLUMNS = [
    "_loaded_at", "_content_hash", "uid", "uid_formatted", "chid", "chid_formatted", "ehraid",
    "company_name", "legal_form_id", "legal_seat", "legal_seat_id", "register_office_id",
    "company_status", "company_purpose", "address_json", "address_organisation", "address_care_of",
    "address_street", "address_house_number", "address_po_box", "address_zip_code", "address_town",
    "address_country", "address_addon", "shab_date", "shab_publications_json",
    "cantonal_excerpt_web_url", "delete_date", "rab_id", "translation_json", "old_names_json",
    "audit_firms_json", "audit_firm_for_json", "branch_offices_json", "main_offices_json",
    "further_main_offices_json", "has_taken_over_json", "was_taken_over_by_json",
    "full_content_json",
]


def parse_deliveries(bronze: DataFrame) -> DataFrame:
    """Add ``doc``: the content parsed as a variant (NULL when not valid JSON).

    Duplicate keys inside an object make the text invalid, as do truncated
    text, empty text, HTML error pages and anything after the first value.

    The parse is wrapped in a one-element ``explode``: a generator is an
    optimisation barrier, so the predicates that follow read the parsed
    value instead of Catalyst inlining (and re-running) the parse into each
    of them.
    """
    parsed = F.explode(F.array(parse_json_strict(F.col("content"))))
    return bronze.select("content", "loaded_at", parsed.alias("doc"))


def accepted(doc: Column | str = "doc") -> Column:
    """A delivery is accepted when it is an object with ``uid`` and ``shabDate`` keys.

    A key holding JSON null counts as present; only a JSON object can have
    keys, so the path test also rejects arrays and scalars.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    return json_present(d, "$.uid") & json_present(d, "$.shabDate")


def extract_fields(parsed: DataFrame) -> DataFrame:
    """Project the typed raw columns from the parsed document."""
    d = F.col("doc")
    cols = [
        F.col("loaded_at").alias("_loaded_at"),
        content_hash(d).alias("_content_hash"),
    ]
    cols += [json_text(d, f"$.{k}").alias(n) for k, n in TEXT_FIELDS]
    cols += [
        json_number(d, "$.ehraid").alias("ehraid"),
        json_text(d, "$.name").alias("company_name"),
        json_number(d, "$.legalFormId").alias("legal_form_id"),
        json_text(d, "$.legalSeat").alias("legal_seat"),
        json_number(d, "$.legalSeatId").alias("legal_seat_id"),
        json_number(d, "$.registerOfficeId").alias("register_office_id"),
        json_text(d, "$.status").alias("company_status"),
        json_text(d, "$.purpose").alias("company_purpose"),
        json_value(d, "$.address").alias("address_json"),
    ]
    cols += [json_text(d, f"$.address.{k}").alias(n) for k, n in ADDRESS_FIELDS]
    cols += [
        json_text(d, "$.shabDate").alias("shab_date"),
        json_value(d, "$.shabPub").alias("shab_publications_json"),
        json_text(d, "$.cantonalExcerptWeb").alias("cantonal_excerpt_web_url"),
        json_text(d, "$.deleteDate").alias("delete_date"),
        json_text(d, "$.rabId").alias("rab_id"),
    ]
    cols += [json_value(d, f"$.{k}").alias(n) for k, n in LINK_FIELDS]
    cols += [d.alias("full_content_json")]
    return parsed.select(*cols)


def build_raw_versions(bronze: DataFrame) -> DataFrame:
    """Every accepted delivery as one typed raw row, repeats included."""
    parsed = parse_deliveries(bronze)
    return extract_fields(parsed.where(accepted()))


def rejection_reason(content: Column, doc: Column) -> Column:
    """Why raw extraction refuses a delivery; NULL when it is accepted."""
    is_object = content.rlike(r"^[ \t\r\n]*\{")
    return (
        F.when(content.isNull(), "null_content")
        .when(doc.isNull(), "not_json")
        .when(~is_object, "not_object")
        .when(~json_present(doc, "$.uid"), "missing_uid")
        .when(~json_present(doc, "$.shabDate"), "missing_shab_date")
    )


def rejected_documents(bronze: DataFrame) -> DataFrame:
    """Deliveries refused by raw extraction, each with the first reason that applies.

    Rejected rows plus raw rows equal the delivery count.
    """
    parsed = parse_deliveries(bronze)
    reason = rejection_reason(F.col("content"), F.col("doc"))
    return (
        parsed.select("loaded_at", "content", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
