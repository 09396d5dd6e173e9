import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import bronze, doc
from registerlake.plans.raw import RAW_COLUMNS, build_raw_versions, rejected_documents
from registerlake.sources.store import TableStore


# All documents below are made up for the tests.
GOOD = doc(uid="CHE000000001", name="Alpha AG", shabDate="2024-01-05", legalFormId="3",
           address={"street": "Weg", "houseNumber": "5", "swissZipCode": "8000"}, extraKey=1)


def test_acceptance_and_reasons(spark):
    rows = [
        (GOOD, "2024-01-06 00:00:00"),
        (GOOD, "2024-01-06 00:00:00"),                                    # exact repeat: kept
        (None, "2024-01-06 00:00:00"),                                    # null_content
        ("", "2024-01-06 00:00:00"),                                      # not_json
        ('{"uid": "CHE1", "shabDate": "2024-01-05"', "2024-01-06 00:00:00"),  # truncated: not_json
        ("<html>error</html>", "2024-01-06 00:00:00"),                    # not_json
        (GOOD + " trailing", "2024-01-06 00:00:00"),                      # not_json
        ("[]", "2024-01-06 00:00:00"),                                    # not_object
        ("null", "2024-01-06 00:00:00"),                                  # not_object
        (doc(name="x", shabDate="2024-01-01"), "2024-01-06 00:00:00"),    # missing_uid
        (doc(uid="CHE2", name="x"), "2024-01-06 00:00:00"),               # missing_shab_date
        (doc(uid=None, name="Null Key", shabDate="2024-01-01"), "2024-01-06 00:00:00"),  # JSON null uid: kept
    ]
    b = bronze(spark, rows)
    raw = build_raw_versions(b)
    assert raw.columns == RAW_COLUMNS
    assert raw.count() == 3
    reasons = sorted(r.reason for r in rejected_documents(b).collect())
    assert reasons == sorted(["null_content", "not_json", "not_json", "not_json", "not_json", "not_object",
                              "not_object", "missing_uid", "missing_shab_date"])
    assert raw.count() + rejected_documents(b).count() == b.count()


def test_typed_fields_and_subdocuments(spark):
    raw = build_raw_versions(bronze(spark, [(GOOD, "2024-01-06 00:00:00")])).first()
    assert raw.legal_form_id == 3
    assert raw.address_zip_code == "8000"
    assert raw.shab_date == "2024-01-05"
    assert raw.shab_publications_json is None
    assert raw.translation_json is None


def test_hash_ignores_key_order_spacing_and_escaping(spark):
    a = '{"uid":"CHE3","shabDate":"2024-01-01","name":"Zürich AG"}'
    b = '{ "name" : "Z\\u00fcrich AG",\n "shabDate":"2024-01-01", "uid":"CHE3" }'
    raw = build_raw_versions(bronze(spark, [(a, "2024-01-02 00:00:00"), (b, "2024-01-03 00:00:00")]))
    hashes = {r._content_hash for r in raw.collect()}
    assert len(hashes) == 1
    import hashlib
    import json
    expected = hashlib.md5(json.dumps(json.loads(a), sort_keys=True, separators=(",", ":"),
                                      ensure_ascii=False).encode()).hexdigest()
    assert hashes == {expected}


def test_raw_on_delivery_log_counts(spark, sf001):
    from registerlake.sources.bronze import scan_bronze

    b = scan_bronze(spark, f"{sf001}/register_documents.parquet")
    raw = build_raw_versions(b)
    assert raw.count() + rejected_documents(b).count() == b.count()
    assert raw.where(F.col("_loaded_at").isNull()).count() == 0


def test_stored_variants_are_one_value_each(spark, scratch):
    # Made-up deliveries whose documents all have the same fields.
    rows = [(doc(uid=f"CHE{i}", name="A", shabDate="2024-01-01", address={"town": "Bern"}), "2024-01-02 00:00:00") for i in range(50)]
    store = TableStore(spark, f"{scratch}/store")
    store.append_batch("raw", build_raw_versions(bronze(spark, rows)), "one", "_loaded_at")
    files = glob.glob(f"{scratch}/store/raw/batches/**/*.parquet", recursive=True)
    parts = {column.path for file in files for column in pq.ParquetFile(file).schema if column.path.startswith("full_content_json")}
    assert parts == {"full_content_json.value", "full_content_json.metadata"}
    assert store.read("raw").selectExpr("variant_get(full_content_json, '$.address.town', 'string') town").distinct().collect() == [("Bern",)]
