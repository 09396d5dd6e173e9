from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import bronze, doc, notice
from registerlake.plans import silver
from registerlake.plans.raw import build_raw_versions

# Made-up deliveries with repeats, ties on date and late older versions.
ROWS = [
    (doc(uid="CHE1", name="A1", shabDate="2024-01-01", shabPub=[notice(1, "2024-01-01")]), "2024-01-02 00:00:00"),
    (doc(uid="CHE1", name="A2", shabDate="2024-03-01", shabPub=[notice(1, "2024-01-01"), notice(2, "2024-03-01")]),
     "2024-03-02 00:00:00"),
    (doc(uid="CHE1", name="A2", shabDate="2024-03-01", shabPub=[notice(1, "2024-01-01"), notice(2, "2024-03-01")]),
     "2024-03-02 01:00:00"),
    (doc(uid="CHE1", name="A0", shabDate="2023-12-01"), "2024-05-01 00:00:00"),
    (doc(uid="CHE2", name="B", shabDate="2024-02-01", shabPub=[notice("07", "2024-02-01"), notice(7, "2024-02-01")]),
     "2024-02-02 00:00:00"),
    (doc(uid=None, name="N", shabDate="2024-02-01"), "2024-02-02 00:00:00"),
]


def snapshot(spark, rows, partitions):
    raw = build_raw_versions(bronze(spark, rows).repartition(partitions))
    out = []
    for df in (silver.build_companies(raw, silver.legal_forms(spark)), silver.build_publications(raw)):
        df = df.drop(*[f.name for f in df.schema.fields if f.dataType.simpleString() == "variant"])
        out.append(sorted((tuple(r) for r in df.collect()), key=repr))
    return out


@settings(max_examples=4, deadline=None)
@given(order=st.permutations(list(range(len(ROWS)))), partitions=st.integers(min_value=1, max_value=5))
def test_row_order_and_partitioning_do_not_matter(spark, order, partitions):
    expected = snapshot(spark, ROWS, 1)
    assert snapshot(spark, [ROWS[i] for i in order], partitions) == expected


def test_companies_unique_per_key(spark):
    raw = build_raw_versions(bronze(spark, ROWS))
    companies = silver.build_companies(raw, silver.legal_forms(spark))
    assert companies.groupBy("company_uid").count().where(F.col("count") > 1).count() == 0
    assert {r.company_uid: r.company_name for r in companies.collect()}["CHE1"] == "A2"
