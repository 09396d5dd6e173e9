import datetime as dt

from pyspark.sql import functions as F

from registerlake.functions import (
    activity_type, change_category, economic_region, full_address, language_region, parse_date,
    parse_json_strict, parse_number, recency_bucket, safe_ratio, strict_greatest,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first().r


def test_parse_date_accepts_short_parts_and_rejects_junk(spark):
    assert one(spark, parse_date, "2025-6-1", "string") == dt.date(2025, 6, 1)
    for bad in ["2025-02-30", "2025-13-01", "2025-01-01T00:00", "n/a", "", None, "2025"]:
        assert one(spark, parse_date, bad, "string") is None, bad


def test_parse_number_rounds_half_away_from_zero(spark):
    cases = {"12": 12, " 12 ": 12, "2.5": 3, "-2.5": -3, "07": 7, "abc": None, None: None}
    for text, expected in cases.items():
        assert one(spark, parse_number, text, "string") == expected, text


def test_safe_ratio_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 0), (-201, 200), (None, 4)], "n long, d long")
    got = [r.r for r in df.select(safe_ratio("n", "d").alias("r")).collect()]
    assert got == [1.01, 0.33, 0.67, None, -1.01, None]
    pct = df.select(safe_ratio("n", "d", 100).alias("r")).collect()
    assert pct[1].r == 33.33 and pct[2].r == 66.67


def test_recency_buckets_two_per_bucket(spark):
    as_of = dt.date(2026, 12, 31)
    ages = [-1, 30, 31, 90, 91, 365, 366, None]
    rows = [(None if a is None else as_of - dt.timedelta(days=a),) for a in ages]
    df = spark.createDataFrame(rows, "d date")
    got = [r.b for r in df.select(recency_bucket("d", as_of).alias("b")).collect()]
    assert got == ["Last 30 days", "Last 30 days", "Last 90 days", "Last 90 days", "Last year", "Last year",
                   "Older", "Older"]


def test_activity_type_first_match_and_case_folding(spark):
    cases = {
        "Kapital nach GRÜNDUNG": "Formation",
        "administrateur": "Other",
        "Neue ADRESSE": "Address Change",
        "Fusion mit X": "Merger",
        None: "Other",
        # Decomposed umlaut (u + combining diaeresis) does not match.
        "Gru\u0308ndung": "Other",
    }
    for text, expected in cases.items():
        assert one(spark, activity_type, text, "string") == expected, text


def test_change_category(spark):
    cases = {"aenderungorgane": "Management", "aufloesung": "Other", "kapitalaenderung": "Capital",
             "firmenaenderung": "Other", "namensaenderung": "Name", "KAPITAL": "Capital", None: "Other"}
    for key, expected in cases.items():
        assert one(spark, change_category, key, "string") == expected, key


def test_region_maps_leave_fr_unmapped(spark):
    assert one(spark, language_region, "FR", "string") == "Other"
    assert one(spark, economic_region, "FR", "string") == "Other"
    assert one(spark, language_region, "TI", "string") == "Italian"
    assert one(spark, economic_region, "ZG", "string") == "Major Economic Centers"
    assert one(spark, language_region, None, "string") == "Other"


def test_full_address_and_strict_greatest(spark):
    df = spark.createDataFrame([("Weg", "5"), ("Weg", None), ("Weg", "")], "s string, n string")
    assert [r.a for r in df.select(full_address("s", "n").alias("a")).collect()] == ["Weg 5", None, "Weg "]
    t = spark.createDataFrame([(1, 2), (1, None)], "a int, b int")
    assert [r.g for r in t.select(strict_greatest("a", "b").alias("g")).collect()] == [2, None]


def test_strict_json_rejects_trailing_content(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":1}\n{"b":2}',), ('{"a":1} x',), ("",), ('{"a":1,"a":2}',),
                                ("null",), ("[1]",)], "s string")
    got = [r.j for r in df.select(F.to_json(parse_json_strict("s")).alias("j")).collect()]
    assert got == ['{"a":1}', None, None, None, None, "null", "[1]"]
