"""The register's table graph built from one delivery log, lazily.

``RegisterTables`` derives every silver table and mart from the bronze
DataFrame on first use. Nothing is collected; each attribute is a lazy
DataFrame, and the legal-form lookup is an eight-row local relation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.operators.staging import staged
from registerlake.plans import gold, raw, silver


@dataclass
class RegisterTables:
    """All derived tables of one delivery log for one reporting date."""

    spark: SparkSession
    bronze: DataFrame
    as_of: dt.date
    share_raw: bool = True

    @property
    def _silver_input(self) -> DataFrame:
        return self.parsed_raw if self.share_raw else self.raw

    @cached_property
    def raw(self) -> DataFrame:
        return raw.build_raw_versions(self.bronze)

    @cached_property
    def parsed_raw(self) -> DataFrame:
        """Raw rows computed once and kept in the checkpoint folder.

        Companies and publications both read every raw version; without this
        each would parse every document again. The rows are written to the
        session's shared checkpoint folder (not executor memory), so this
        holds at any size and survives the loss of an executor. They are
        compressed, and each table reads only its own columns. The whole
        document and its address are left out: no silver table reads them.
        """
        from registerlake.session import ensure_checkpoint_dir

        try:
            ensure_checkpoint_dir(self.spark)
        except AttributeError:
            # Sessions without a SparkContext (Spark Connect) keep the plan lazy.
            return self.raw
        return staged(self.raw.drop("full_content_json", "address_json"), "raw")

    def keep(self, name: str, table: DataFrame) -> None:
        """Build all tables that come after ``name`` from ``table``, where its rows are stored.

        Descriptions of stored columns are not handed on to columns made from them.
        """
        setattr(self, name, table.select(*[F.col(c).alias(c, metadata={}) for c in table.columns]))

    @cached_property
    def legal_forms(self) -> DataFrame:
        return silver.legal_forms(self.spark)

    @cached_property
    def companies(self) -> DataFrame:
        return silver.build_companies(self._silver_input, self.legal_forms)

    @cached_property
    def publications(self) -> DataFrame:
        return silver.build_publications(self._silver_input)

    @cached_property
    def mutations(self) -> DataFrame:
        if self.share_raw or "publications" in self.__dict__:
            return silver.build_mutations(self.publications)
        # No other table needs the publications, so only what mutations read is made.
        return silver.build_mutations(silver.build_publications(self.raw, silver.MUTATION_SOURCE_COLUMNS))

    @cached_property
    def company_overview(self) -> DataFrame:
        return gold.build_company_overview(self.companies, self.publications, self.as_of)

    @cached_property
    def company_activity(self) -> DataFrame:
        return gold.build_company_activity(self.companies, self.publications, self.mutations, self.as_of)

    @cached_property
    def canton_statistics(self) -> DataFrame:
        return gold.build_canton_statistics(self.companies, self.publications, self.as_of)
