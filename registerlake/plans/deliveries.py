"""Delivery-log diagnostics: re-deliveries, late versions, history, key drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import clean_text, parse_date
from registerlake.operators.sequence import in_runs, max_of_earlier, next_in_order, previous_in_order
from registerlake.operators.staging import staged
from registerlake.plans.raw import parse_deliveries
from registerlake.plans.silver import company_versions
from registerlake.sources.store import TableStore

#: Name of the stored history table.
HISTORY = "company_history"
#: What tells the versions of the register apart; the last two also order a company's versions.
VERSION_KEY = ["uid", "valid_from", "_content_hash"]
#: Fields whose changes are reported, in the order of the report.
AUDITED_FIELDS = ["company_name", "company_status", "legal_seat", "legal_form_id"]


def redelivered_documents(raw: DataFrame) -> DataFrame:
    """Documents delivered more than once with identical content.

    The hash is over the parsed document with sorted keys, so key order,
    spacing and escaping do not separate deliveries. A NULL uid is a group.
    """
    return (
        raw.groupBy("uid", "_content_hash")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def out_of_order_deliveries(raw: DataFrame) -> DataFrame:
    """Deliveries whose document is older than a version of the same company loaded earlier.

    The rows of one company and load time are reduced to their newest date, and
    a running maximum over these finds the newest date loaded strictly earlier,
    so a company with a huge history is processed in parallel, bulk loads
    included. Rows with a NULL date are never late and never make others late.
    """
    rows = staged(raw.where(F.col("uid").isNotNull()).select(
        "uid", "_loaded_at", parse_date("shab_date").alias("shab_date")), "deliveries")
    loads = in_runs(rows.groupBy("uid", "_loaded_at").agg(F.max("shab_date").alias("newest")), "uid", ["_loaded_at"])
    earlier = max_of_earlier(loads, key="uid", time="_loaded_at", value="newest", bucket=F.col("run"),
                             out="newest_earlier_shab_date")
    late = rows.join(earlier, ["uid", "_loaded_at"]).where(F.col("newest_earlier_shab_date") > F.col("shab_date"))
    return late.select(
        "uid", "_loaded_at", "shab_date", "newest_earlier_shab_date",
        F.datediff("newest_earlier_shab_date", "shab_date").alias("lag_days"),
    )


def history_versions(raw: DataFrame) -> DataFrame:
    """Distinct versions of every company with their cleaned fields.

    Versions equal in uid, load time and hash count once. A NULL uid is a company.
    """
    return (
        company_versions(raw)
        .select(
            "uid", F.col("_loaded_at").alias("valid_from"), "_content_hash",
            clean_text("company_name").alias("company_name"),
            F.upper("company_status").alias("company_status"),
            clean_text("legal_seat").alias("legal_seat"), "legal_form_id",
            parse_date("shab_date").alias("shab_date"),
        )
        .dropDuplicates(VERSION_KEY)
    )


def company_history(versions: DataFrame) -> DataFrame:
    """Load-time history: each version with the time until which it was the latest one.

    A version is valid from its load time until the next version's load time
    (NULL for the current one), so the intervals of a company chain without gaps.
    """
    chained = next_in_order(in_runs(versions, "uid", VERSION_KEY[1:]), key="uid", order=VERSION_KEY[1:],
                            value="valid_from", bucket=F.col("run"), out="valid_to")
    return chained.select(*VERSION_KEY, "valid_to", F.col("valid_to").isNull().alias("is_current"),
                          "company_name", "company_status", "shab_date")


def fold_history(store: TableStore, raw: DataFrame) -> DataFrame:
    """Add the versions of a raw batch to the stored history table and return the table.

    Only the buckets of the batch's companies are read and written. Their
    intervals are chained anew, so a version that arrives late splits the
    interval it falls into, and a batch that is folded in again changes nothing.
    """
    new = staged(history_versions(raw).drop("legal_seat", "legal_form_id"), "versions")
    store.plan_buckets(new.count())
    touched = store.buckets_in(new, "uid") if store.exists(HISTORY) else None
    if touched != []:
        known = store.read(HISTORY, buckets=touched) if touched else None
        versions = new if known is None else known.select(new.columns).union(new).dropDuplicates(VERSION_KEY)
        store.write_buckets(HISTORY, company_history(versions).withColumn("_bucket", store.bucket_of("uid")), only=touched)
    return store.read(HISTORY)


def history_changes(raw: DataFrame) -> DataFrame:
    """Which cleaned fields of each company version differ from the version before.

    ``changed_fields`` is NULL on a company's first version. NULL equals NULL
    and differs from every value.
    """
    versions = in_runs(history_versions(raw).withColumn("fields", F.struct(*AUDITED_FIELDS)), "uid", VERSION_KEY[1:])
    paired = previous_in_order(versions, key="uid", order=VERSION_KEY[1:], value="fields", bucket=F.col("run"), out="before")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), F.lit(name)) for name in AUDITED_FIELDS]))
    pairs = [c for name in AUDITED_FIELDS for c in (F.col(name), F.col(f"before.{name}").alias(f"previous_{name}"))]
    return paired.select(*VERSION_KEY, F.when(F.col("before").isNotNull(), changed).alias("changed_fields"), *pairs)


def _value_type(v: F.Column) -> F.Column:
    """JSON type of a variant value.

    Objects and arrays are recognised by shallow casts, which only split
    the top level, instead of deriving the schema of the whole sub-document.
    """
    return (
        F.when(F.is_variant_null(v), "null")
        .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), "object")
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
        .when(F.schema_of_variant(v) == "STRING", "string")
        .when(F.schema_of_variant(v) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def document_key_profile(bronze: DataFrame) -> DataFrame:
    """Top-level keys of delivered documents by JSON type, to spot schema drift.

    Only deliveries that parse as a JSON object count. Each key and value
    type gets its document count and first and last load time; ``known``
    marks the 27 keys of the published document shape.
    """
    parsed = parse_deliveries(bronze)
    fields = parsed.select(
        "loaded_at",
        F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>")).alias("key_name", "value"),
    )
    typed = fields.select("loaded_at", "key_name", _value_type(F.col("value")).alias("value_type"))
    return (
        typed.groupBy("key_name", "value_type")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("known", F.col("key_name").isin(K.DOCUMENT_KEYS))
    )
