"""Notice and mutation labels used by the marts and the semantic layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from registerlake.functions import activity_type, change_category, recency_bucket


def classify_notices(publications: DataFrame, as_of) -> DataFrame:
    """Every publication with its activity type and recency bucket."""
    return publications.select(
        "company_uid", "shab_id", "shab_date",
        activity_type("publication_message").alias("activity_type"),
        recency_bucket("shab_date", as_of).alias("recency_bucket"),
    )


def classify_mutations(mutations: DataFrame, as_of) -> DataFrame:
    """Every mutation with its change category and recency bucket."""
    return mutations.select(
        "company_uid", "shab_id", "mutation_type_id", "mutation_type_key",
        change_category("mutation_type_key").alias("change_category"),
        recency_bucket("shab_date", as_of).alias("recency_bucket"),
    )
