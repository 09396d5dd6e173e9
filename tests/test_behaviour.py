import datetime as dt

from pyspark.sql import functions as F

from conftest import bronze, doc, notice
from registerlake.plans import deliveries, pipeline
from registerlake.semantic import views as V
from registerlake.sources.store import TableStore

AS_OF = dt.date(2026, 12, 31)


def test_high_water_mark_mode_lets_a_late_older_version_win(spark, scratch):
    # Made-up deliveries: the newer document arrives first, an older one later.
    newer = (doc(uid="CHE1", name="Newer", shabDate="2024-06-01", status="EXISTIEREND"), "2024-06-02 00:00:00")
    older = (doc(uid="CHE1", name="Older", shabDate="2024-01-01", status="EXISTIEREND"), "2024-07-01 00:00:00")
    literal = TableStore(spark, f"{scratch}/literal")
    pipeline.literal_refresh(spark, literal, bronze(spark, [newer]), AS_OF)
    pipeline.literal_refresh(spark, literal, bronze(spark, [newer, older]), AS_OF)
    row = literal.read("companies").first()
    assert row.company_name == "Older"                # the reference's batch-local dedup
    assert row._loaded_at == dt.datetime(2024, 6, 2)  # and the kept old load time
    exact = TableStore(spark, f"{scratch}/exact")
    pipeline.refresh_silver(spark, exact, bronze(spark, [newer]), "1")
    pipeline.refresh_silver(spark, exact, bronze(spark, [older]), "2")
    row = exact.read("companies").first()
    assert row.company_name == "Newer" and row.source_duplicate_count == 2


def test_filter_on_notice_dimension_counts_companies_once(spark):
    # Made-up companies: C1 has notices in ZH and BE, C2 only in ZH.
    companies = spark.createDataFrame([("C1", True, 3, AS_OF), ("C2", True, 5, AS_OF)],
                                      "company_uid string, is_active boolean, legal_form_id bigint, "
                                      "first_observed_shab_date date")
    pubs = spark.createDataFrame([("C1", 1, "ZH"), ("C1", 2, "BE"), ("C2", 3, "ZH")],
                                 "company_uid string, shab_id bigint, registry_office_canton string")
    forms = spark.createDataFrame([(3, "AG", "Stock", "AG", "d"), (5, "G", "LLC", "GmbH", "d")],
                                  "legal_form_id bigint, legal_form_name_de string, legal_form_name_en string, "
                                  "abbreviation string, description string")
    view = V.company_types_by_canton_view({"companies": companies, "publications": pubs, "legal_forms": forms})
    rows = view.query(["total_companies"], where={"registry_office_canton": ["ZH", "BE"]}, as_of=AS_OF).collect()
    assert rows[0].total_companies == 2


def test_key_profile_law(spark, sf001):
    from registerlake import jobs

    t = jobs.register(spark, sf001)
    profile = deliveries.document_key_profile(t.bronze)
    per_key = {r.key_name: r.n for r in profile.groupBy("key_name").agg(F.sum("documents").alias("n")).collect()}
    parsed = t.raw.select("full_content_json")
    uid_rows = parsed.where(F.variant_get("full_content_json", "$.uid", "variant").isNotNull()).count()
    assert per_key["uid"] >= uid_rows
    assert per_key["shabDate"] >= uid_rows
    known = {r.key_name for r in profile.where("known").collect()}
    assert {"uid", "shabDate", "shabPub", "address"} <= known
