"""Studies of cantons: companies that move, new companies per resident, companies with notices over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import month_start
from registerlake.operators.sequence import next_in_order
from registerlake.sources.store import TableStore

#: Stored monthly summaries of notices, one set per bucket of companies.
SUMMARIES = "notice_summaries"
#: Name of the row that puts all cantons together.
ALL = "All"
#: Sketches of 2**14 registers: a standard error below 1%, and exact for small counts.
SKETCH_SIZE = 14


def migration_flows(publications: DataFrame) -> DataFrame:
    """Moves between cantons per year and direction.

    A company moves when a notice comes from another canton's office than the
    notice before it, by notice date, then id. Notices without date or canton
    are passed over. ``companies`` counts those that moved this way that year,
    however often. Each company's notices are put in order year by year, so one
    with very many notices does not end up in a single task.
    """
    notices = publications.where("shab_date is not null and registry_office_canton is not null").select(
        "company_uid", "shab_date", F.col("shab_id").isNull().alias("no_id"), "shab_id",
        F.col("registry_office_canton").alias("from_canton"),
        F.struct(F.year("shab_date").alias("year"), F.col("registry_office_canton").alias("canton")).alias("notice"))
    order = ["shab_date", "no_id", "shab_id", "from_canton"]
    moves = next_in_order(notices, "company_uid", order, "notice", F.year("shab_date"), "next") \
        .where("next.canton <> from_canton")
    return moves.groupBy("company_uid", F.col("next.year").alias("move_year"), "from_canton",
                         F.col("next.canton").alias("to_canton")).count() \
        .groupBy("move_year", "from_canton", "to_canton").agg(
            F.sum("count").alias("moves"), F.count("company_uid").alias("companies"))


def density_trend(companies: DataFrame, publications: DataFrame, population: DataFrame) -> DataFrame:
    """New companies per 1,000 residents for each canton and year of first registration.

    A company counts in every canton where it has a notice. Years without a
    population figure keep their companies, with a null ratio.
    """
    places = publications.where("registry_office_canton is not null").select(
        "company_uid", F.col("registry_office_canton").alias("canton")).distinct()
    new = companies.select("company_uid", F.year("first_observed_shab_date").alias("registration_year")) \
        .where("registration_year is not null").join(places, "company_uid") \
        .groupBy("canton", "registration_year").agg(F.count(F.lit(1)).alias("new_companies"))
    residents = population.select("canton", F.col("year").alias("registration_year"), "residents")
    return new.join(residents, ["canton", "registration_year"], "left").withColumn(
        "companies_per_1000_residents",
        F.when(F.col("residents") != 0, 1000 * F.col("new_companies") / F.col("residents")))


def refresh_summaries(store: TableStore, touched: Sequence[int] | None = None) -> None:
    """Bring the monthly summaries up to date after a silver refresh.

    A summary holds the notices of one canton and month: their number and a
    sketch of the different companies among them. Nothing can be taken out of a
    sketch, so each bucket of companies has its own, and those of the
    ``touched`` buckets are replaced.
    """
    only = touched if store.exists(SUMMARIES) else None
    notices = store.read("publications", buckets=only).where("company_uid is not null and shab_date is not null")
    store.write_buckets(SUMMARIES, notices.groupBy(
        store.bucket_of("company_uid").alias("_bucket"),
        F.coalesce("registry_office_canton", F.lit(K.UNKNOWN_CANTON)).alias("canton"),
        month_start("shab_date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("publications"), F.hll_sketch_agg("company_uid", F.lit(SKETCH_SIZE)).alias("companies")), only)


def rolling_companies(store: TableStore, as_of: dt.date, months: int = 12) -> DataFrame:
    """Notices and different companies in every run of ``months`` months up to that of ``as_of``.

    Answered from the stored summaries alone, per canton and for ``All``.
    ``companies`` is an estimate with a standard error below 1%.
    """
    def merged(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("publications").alias("publications"),
                                       F.hll_union_agg("companies").alias("companies"))

    cantons = merged(store.read(SUMMARIES), "canton", "month")
    monthly = cantons.unionByName(merged(cantons, F.lit(ALL).alias("canton"), "month"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    periods = monthly.select("*", later.alias("later")).withColumn("last_month", F.expr("add_months(month, later)")) \
        .where(F.col("last_month") <= F.lit(as_of))
    return merged(periods, "canton", "last_month").withColumn("companies", F.hll_sketch_estimate("companies"))
