"""Studies of the company population: double entries, confusable names, lifetimes and monthly stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerlake.functions import is_active_flag, parse_date
from registerlake.operators.components import connected_components
from registerlake.operators.dedup import latest_per_key
from registerlake.operators.staging import staged
from registerlake.plans.search import normalized
from registerlake.plans.silver import company_versions

#: Days of a lifetime that are summed up together before totals are carried on.
SPAN_DAYS = 365


def reduced_id(value: Column) -> Column:
    """An identifier's letters and digits in upper case; null if it has none."""
    return F.nullif(F.upper(F.regexp_replace(value, "[^A-Za-z0-9]", "")), F.lit(""))


def identity_groups(companies: DataFrame) -> DataFrame:
    """Company rows that are one register entry: (company_uid, canonical_uid, group_size).

    Rows are linked by the same register number, UID or company number, over
    any number of steps. Every value is a node of its own that its rows point
    to, so a value that very many rows share adds one link per row, never
    pairs of rows. Rows without a link to another are left out.
    """
    row = F.concat(F.lit("row "), F.coalesce("company_uid", F.lit("")), F.when(F.col("company_uid").isNull(), "null").otherwise(""))
    values = [F.concat(F.lit("number "), F.col("company_ehraid").cast("string")),
              F.concat(F.lit("uid "), reduced_id(F.col("company_uid"))),
              F.concat(F.lit("chid "), reduced_id(F.col("company_chid")))]
    rows = companies.select("company_uid", row.alias("node"), F.array(*values).alias("values"))
    links = rows.select(F.col("node").alias("a"), F.explode("values").alias("b")).where("b is not null")
    grouped = rows.join(connected_components(links), "node").select("company_uid", "component")
    sizes = grouped.groupBy("component").agg(F.count("*").alias("group_size"),
                                             F.min(reduced_id(F.col("company_uid"))).alias("canonical_uid"))
    return grouped.join(sizes.where("group_size > 1"), "component").select("company_uid", "canonical_uid", "group_size")


def company_survival(companies: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of the share of companies still registered, by legal form and lifetime.

    A company that is open on ``as_of`` counts as at risk up to its present
    age. Companies without a start, deleted ones without a valid date and
    negative lifetimes are left out. Sums and products run inside spans of
    lifetimes and are carried from span to span, so no legal form is one task.
    """
    today = F.lit(as_of)
    closed = F.col("delete_date").isNotNull() & (F.col("delete_date") <= today)
    end = F.when(closed, F.col("delete_date")).when(F.col("delete_date").isNotNull() | ~F.col("is_deleted"), today)
    lives = companies.select("legal_form_id", F.date_diff(end, "first_observed_shab_date").alias("duration_days"), closed.alias("closed"))
    keys = ["legal_form_id", "span"]
    counts = (lives.where("duration_days >= 0").groupBy("legal_form_id", "duration_days")
              .agg(F.count("*").alias("companies"), F.count_if("closed").alias("closed"))
              .withColumn("span", F.floor(F.col("duration_days") / SPAN_DAYS)))
    from_here = Window.partitionBy(*keys).orderBy(F.desc("duration_days"))
    later = _carried(counts.groupBy(*keys).agg(F.sum("companies").alias("total")), F.desc("span"))
    at_risk = F.sum("companies").over(from_here) + F.coalesce("carried", F.lit(0))
    risks = _joined(counts, later).withColumn("at_risk", at_risk).where("closed > 0").drop("carried")
    # Only the last row of a form can have no survivor; its logarithm is null and ends the product.
    stays = risks.withColumn("log", F.log1p(-F.col("closed") / F.col("at_risk")))
    before = _carried(stays.groupBy(*keys).agg(F.sum("log").alias("total")), F.asc("span"))
    up_to_here = Window.partitionBy(*keys).orderBy("duration_days")
    product = F.exp(F.coalesce(F.sum("log").over(up_to_here), F.lit(0.0)) + F.coalesce("carried", F.lit(0.0)))
    return _joined(stays, before).select(
        "legal_form_id", "duration_days", "at_risk", "closed",
        F.when(F.col("closed") == F.col("at_risk"), 0.0).otherwise(product).alias("survival"))


def _carried(totals: DataFrame, order: Column) -> DataFrame:
    """(form, place, carried): the sum of the totals of all earlier spans in ``order``."""
    earlier = Window.partitionBy("legal_form_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(F.col("legal_form_id").alias("form"), F.col("span").alias("place"), F.sum("total").over(earlier).alias("carried"))


def _joined(rows: DataFrame, carried: DataFrame) -> DataFrame:
    same = F.col("legal_form_id").eqNullSafe(F.col("form")) & (F.col("span") == F.col("place"))
    return rows.join(carried, same).drop("form", "place")


def monthly_stock(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Active companies per legal form at each month's end: (month_end, legal_form_id, active_companies, entered, departed).

    A company's state at a month's end is its latest document dated up to then,
    whenever it was loaded. Months end with the last full one on ``as_of``. A
    company that changes its form departs from one and enters the other.
    """
    last_end = (as_of + dt.timedelta(1)).replace(day=1) - dt.timedelta(1)
    dated = company_versions(raw).select(
        "uid", "_loaded_at", "_content_hash", "legal_form_id", parse_date("shab_date").alias("date"),
        is_active_flag(F.upper("company_status")).alias("active"))
    months = dated.where(F.col("date") <= F.lit(last_end)).withColumn("month", F.trunc("date", "month").cast("date"))
    # At most one state per company and month is left, so a company's window is as long as the calendar.
    states = latest_per_key(months, ["uid", "month"], [F.col("date"), F.col("_loaded_at"), F.col("_content_hash")],
                            payload=["legal_form_id", "active"])
    membership = states.select("uid", "month", F.when(F.col("active"), F.struct("legal_form_id")).alias("now"))
    moves = membership.withColumn("before", F.lag("now").over(Window.partitionBy("uid").orderBy("month"))) \
        .where(~F.col("now").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("now").alias("form"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
                    F.struct(F.col("before").alias("form"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))
    counts = (moves.select("month", F.explode(sides).alias("side")).where("side.form is not null")
              .groupBy("side.form.legal_form_id", "month")
              .agg(F.sum("side.entered").alias("entered"), F.sum("side.departed").alias("departed")))
    form = Window.partitionBy("legal_form_id").orderBy("month")
    stock = counts.withColumn("active_companies", F.sum(F.col("entered") - F.col("departed")).over(form)) \
        .withColumn("until", F.coalesce(F.add_months(F.lead("month").over(form), -1), F.trunc(F.lit(last_end), "month").cast("date")))
    each = stock.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at"))
    first = F.col("at") == F.col("month")
    return each.select(
        F.last_day("at").alias("month_end"), "legal_form_id", "active_companies",
        F.when(first, F.col("entered")).otherwise(0).alias("entered"),
        F.when(first, F.col("departed")).otherwise(0).alias("departed"),
    ).where("active_companies > 0 or entered > 0 or departed > 0")


def similar_names(companies: DataFrame) -> DataFrame:
    """Pairs of active companies whose names are equal or one character apart.

    Names are compared as composed lower-case letters and digits. Two different
    names are one replacement apart if they agree without the character at one
    place, and one insertion apart if the longer one without a character is the
    shorter one, so names meet by equality and are never compared all with all.
    Names that many companies bear are compared once. Work grows with the square
    of a name's length. Every table here grows with the register, far beyond what
    the size of its files tells, so all joins are merge joins: none is gathered
    in the driver to be broadcast.
    """
    named = staged(companies.where("is_active").select(
        "company_uid", "company_name",
        F.regexp_replace(normalized(F.coalesce("company_name", F.lit(""))), r"[^\p{L}\p{Nd}]", "").alias("name")), "names") \
        .where("company_uid is not null and name <> ''")
    names = named.select("name").distinct()
    # A name without the character at each of its places, and at place 0 the whole name.
    forms = names.select("name", F.posexplode(F.expr(
        "transform(sequence(0, length(name)), i -> xxhash64(if(i = 0, name, concat(left(name, i - 1), substring(name, i + 1)))))"
    )).alias("place", "rest"))
    replaced = "x.place = y.place and x.name < y.name"
    # Equal characters in a row leave the same rest, so only the first of them counts.
    inserted = "x.place > 0 and y.place = 0 and " \
        "(x.place = 1 or substring(x.name, x.place, 1) <> substring(x.name, x.place - 1, 1))"
    # Both sides of each join are one table under two names, so Spark shuffles it once.
    met = forms.alias("x").join(forms.alias("y").hint("merge"), F.expr("x.rest = y.rest")).where(f"{replaced} or {inserted}")
    # The hashes only propose; the edit distance decides.
    near = met.select(F.col("x.name").alias("one"), F.col("y.name").alias("other")).where(F.levenshtein("one", "other", 1) == 1)
    bearers = named.select("name", F.struct("company_uid", "company_name").alias("company"))
    a, b = bearers.alias("a").hint("merge"), bearers.alias("b").hint("merge")
    equal = a.join(b, F.expr("a.name = b.name")).where("a.company.company_uid < b.company.company_uid")
    close = near.join(a, F.expr("one = a.name")).join(b, F.expr("other = b.name"))
    pairs = equal.selectExpr("a.company a", "b.company b", "0 edits").union(close.selectExpr("a.company a", "b.company b", "1 edits"))
    return pairs.select("edits", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).select(
        F.col("a.company_uid").alias("company_uid"), F.col("b.company_uid").alias("similar_uid"),
        F.col("a.company_name").alias("company_name"), F.col("b.company_name").alias("similar_name"), "edits")
