"""Plan checks: the flagship jobs stay on built-in expressions and avoid
cartesian products; the legal-form lookup is broadcast."""

from conftest import bronze, doc

from registerlake import jobs
from registerlake.plans import companies


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plans_have_no_python_and_no_cartesian(spark, sf001):
    for name in ["build_canton_statistics", "build_company_overview", "build_company_activity",
                 "sem_company_types_by_canton", "out_of_order_deliveries", "company_history"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in text, (name, bad)


def test_legal_forms_are_broadcast(spark, sf001):
    text = plan_text(jobs.build_companies(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_scan_reads_only_the_two_log_columns(spark, sf001):
    text = plan_text(jobs.build_raw_versions(spark, sf001))
    assert "ReadSchema: struct<content:string,loaded_at:timestamp>" in text


def test_no_table_or_analysis_carries_whole_documents(spark, sf001):
    for name in ["build_companies", "build_publications", "build_mutations", "build_canton_statistics",
                 "active_company_count", "mutation_key_catalog", "business_density"]:
        assert "full_content_json" not in plan_text(getattr(jobs, name)(spark, sf001)), name


def test_mutations_read_only_their_own_notice_fields(spark, scratch):
    _log(spark, scratch)
    for name in ["build_mutations", "classify_mutations"]:
        text = plan_text(getattr(jobs, name)(spark, scratch))
        assert "$.mutationTypes" in text
        for field in ["message", "shabNr", "shabPage", "registryOfficeJournalId"]:
            assert f"$.{field}" not in text, (name, field)


def test_name_check_reads_only_names_and_status(spark, scratch, monkeypatch):
    _log(spark, scratch)
    monkeypatch.setattr(companies, "similar_names", lambda table: table)
    text = plan_text(jobs.similar_company_names(spark, scratch))
    assert "$.name" in text and "$.status" in text
    for field in ["purpose", "address.street", "shabPub", "oldNames"]:
        assert f"$.{field}" not in text, field


def _log(spark, folder):
    bronze(spark, [(doc(uid="CHE1", name="x", status="EXISTIEREND", shabDate="2024-01-02"), "2025-01-01 00:00:00")]) \
        .write.parquet(f"{folder}/register_documents.parquet")
