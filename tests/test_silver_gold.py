import datetime as dt


from conftest import bronze, doc, notice
from registerlake.plans import gold, silver
from registerlake.plans.raw import build_raw_versions

AS_OF = dt.date(2026, 12, 31)


def build(spark, rows):
    raw = build_raw_versions(bronze(spark, rows))
    companies = silver.build_companies(raw, silver.legal_forms(spark))
    pubs = silver.build_publications(raw)
    muts = silver.build_mutations(pubs)
    return raw, companies, pubs, muts


# Every company, notice and mutation below is made up for the tests.
def test_latest_version_wins_and_counts_cover_all_versions(spark):
    rows = [
        (doc(uid="CHE1", name=" Old  Name ", shabDate="2024-01-01", status="existierend"), "2024-01-02 00:00:00"),
        (doc(uid="CHE1", name="New Name", shabDate="2024-06-01", status="GELOESCHT", deleteDate=""),
         "2024-06-02 00:00:00"),
        (doc(uid="CHE1", name="Tie Later Load", shabDate="2024-06-01", status=" existierend"),
         "2024-06-03 00:00:00"),
        (doc(uid="CHE1", name="Bad Date", shabDate="2025-02-30"), "2025-03-01 00:00:00"),
        (doc(uid="CHE2", name=None, shabDate="2024-01-01"), "2024-01-02 00:00:00"),
        (doc(uid="CHE3", name="Form 99", shabDate="2024-01-01", legalFormId=99, status="existierend"),
         "2024-01-02 00:00:00"),
    ]
    _, companies, _, _ = build(spark, rows)
    got = {r.company_uid: r for r in companies.collect()}
    assert set(got) == {"CHE1", "CHE3"}
    c1 = got["CHE1"]
    assert c1.company_name == "Tie Later Load"
    assert c1.source_duplicate_count == 4
    assert c1.first_observed_shab_date == dt.date(2024, 1, 1)
    assert c1.latest_observed_shab_date == dt.date(2024, 6, 1)
    assert c1.had_duplicates_in_source is True
    assert c1.company_status == " EXISTIEREND" and c1.is_active is None
    c3 = got["CHE3"]
    assert c3.legal_form_name == "Other" and c3.legal_form_name_en is None and c3.is_active is True
    assert c3.is_deleted is False


def test_deleted_flag_reads_raw_text(spark):
    rows = [(doc(uid="CHE9", name="Gone", shabDate="2024-01-01", status="GELOESCHT", deleteDate=""),
             "2024-01-02 00:00:00")]
    _, companies, _, _ = build(spark, rows)
    r = companies.first()
    assert r.is_deleted is True and r.delete_date is None and r.is_active is False


def test_notice_ids_as_text_and_winning_mutations(spark):
    v1 = doc(uid="CHE5", name="Beta", shabDate="2024-01-01", shabPub=[
        notice(7, "2024-01-01", mutations=[{"id": 1, "key": "firmenaenderung"}, {"id": 2, "key": "kapital"}]),
        notice("07", "2024-01-01", canton=" be "),
        notice(None, "2024-01-01"),
    ])
    v2 = doc(uid="CHE5", name="Beta", shabDate="2024-02-01", shabPub=[
        notice(7, "2024-01-01", mutations=[{"id": "1", "key": " Firmenaenderung "}]),
    ])
    _, companies, pubs, muts = build(spark, [(v1, "2024-01-02 00:00:00"), (v2, "2024-02-02 00:00:00")])
    p = sorted((r.shab_id or 0, r.registry_office_canton) for r in pubs.collect())
    assert p == [(0, "ZH"), (7, "BE"), (7, "ZH")]  # an id that is JSON null is an id too
    m = [(r.mutation_type_id, r.mutation_type_key) for r in muts.collect()]
    # Per notice id "7" the later load wins, so only its mutation list
    # counts: mutation 2 of the older version is gone.
    assert sorted(m) == [(1, "Firmenaenderung")]


def test_mutations_need_no_other_publication_columns(spark):
    def entry(*notices, uid="CHE1", time="2025-01-02 00:00:00"):
        return doc(uid=uid, name="A", shabDate="2024-01-01", shabPub=list(notices)), time

    def types(*keys):
        return [{"id": i, "key": key} for i, key in enumerate(keys)]

    log = [entry(notice("7", "2024-01-01", mutations=types("a", None)), notice("07", "2024-01-01", mutations=types("b"))),
           entry(notice("7", "2024-01-01", canton=None, message=None, mutations=types("c"))),
           entry(notice("7", None, mutations=types("late")), time="2025-03-01 00:00:00"),
           entry(notice(None, "2024-01-01", mutations=types("no id")), notice(8, "2024-02-30", mutations=None)),
           entry(notice(7, "2024-01-01", mutations=types("x")), uid=None), (None, "2025-01-01 00:00:00"), ("", "2025-01-01 00:00:00")]
    raw = build_raw_versions(bronze(spark, log + log))
    few = silver.build_mutations(silver.build_publications(raw, silver.MUTATION_SOURCE_COLUMNS))
    whole = silver.build_mutations(silver.build_publications(raw))
    assert few.columns == whole.columns
    assert sorted(map(str, few.collect())) == sorted(map(str, whole.collect())) != []


def test_some_company_columns_equal_those_of_the_whole_table(spark):
    log = [(doc(uid=uid, name=name, status=status, legalFormId=3, shabDate=date), "2025-01-02 00:00:00")
           for uid, name, status, date in [
               ("CHE1", " A ", "existierend", "2024-01-01"), ("CHE1", "B", "GELOESCHT", "2024-01-01"), ("CHE1", None, "x", "2025-01-01"),
               (None, "C", None, "2024-01-01"), (None, "D", "EXISTIEREND", "no date"), ("CHE2", "", "EXISTIEREND", None), ("", "E", "", "x")]]
    raw, forms = build_raw_versions(bronze(spark, log + log)), silver.legal_forms(spark)
    whole = silver.build_companies(raw, forms)
    for columns in [["company_uid", "company_name", "is_active"], ["legal_form_name", "shab_date", "source_duplicate_count"], whole.columns]:
        found = silver.build_companies(raw, forms, columns)
        assert found.columns == columns
        assert sorted(map(str, found.collect())) == sorted(map(str, whole.select(*columns).collect())) != []


def test_overview_activity_and_canton_rules(spark):
    rows = [
        (doc(uid="CHE1", name="One", shabDate="2026-12-20", status="EXISTIEREND", legalFormId=3,
             address={"street": "Weg", "houseNumber": None}, shabPub=[
                 notice(1, "2026-12-20", canton="ZH", message="Gründung der Firma",
                        mutations=[{"id": 1, "key": None}]),
                 notice(2, "2026-06-01", canton="BE", message="Kapital erhöht"),
             ]), "2026-12-21 00:00:00"),
        (doc(uid="CHE2", name="Two", shabDate="2020-01-01", status="GELOESCHT", deleteDate="2020-01-01",
             legalFormId=5, shabPub=[]), "2020-01-02 00:00:00"),
    ]
    _, companies, pubs, muts = build(spark, rows)
    ov = {r.company_uid: r for r in gold.build_company_overview(companies, pubs, AS_OF).collect()}
    assert ov["CHE1"].primary_canton == "BE" and ov["CHE1"].unique_cantons_count == 2
    assert ov["CHE1"].total_shab_publications == 2 and ov["CHE1"].full_address is None
    assert ov["CHE2"].total_shab_publications == 0 and ov["CHE2"].primary_canton is None
    assert ov["CHE2"].first_publication_date == dt.date(2020, 1, 1)
    assert ov["CHE2"].days_since_last_publication == (AS_OF - dt.date(2020, 1, 1)).days
    act = {r.shab_id: r for r in gold.build_company_activity(companies, pubs, muts, AS_OF).collect()}
    assert set(act) == {1, 2}
    assert act[1].mutation_count == 1 and act[1].mutation_types == [] and act[1].activity_type == "Formation"
    assert act[2].mutation_count == 0 and act[2].mutation_types is None
    assert act[1].recency_bucket == "Last 30 days" and act[1].publication_month_start == dt.date(2026, 12, 1)
    cs = {r.canton: r for r in gold.build_canton_statistics(companies, pubs, AS_OF).collect()}
    assert set(cs) == {"ZH", "BE", "Unknown"}
    assert cs["ZH"].total_companies == 1 and cs["BE"].total_companies == 1
    assert cs["Unknown"].deleted_companies == 1 and cs["Unknown"].total_publications == 0
    assert cs["Unknown"].last_updated_at is None and cs["Unknown"].active_months == 0
    assert cs["ZH"].publications_last_30_days == 1 and cs["BE"].publications_last_30_days == 0
    assert cs["ZH"].aktiengesellschaft_count == 1 and cs["Unknown"].gmbh_count == 1


def test_canton_statistics_against_pandas(spark, sf001):
    from registerlake import jobs

    t = jobs.register(spark, sf001)
    got = {r.canton: r.asDict() for r in t.canton_statistics.collect()}
    comp = t.companies.select("company_uid", "is_active", "is_deleted", "legal_form_id").toPandas()
    pubs = t.publications.select("company_uid", "shab_id", "registry_office_canton", "shab_date").toPandas()
    pairs = comp.merge(pubs, on="company_uid", how="left")
    pairs["canton"] = pairs["registry_office_canton"].fillna("Unknown")
    for canton, g in pairs.groupby("canton"):
        row = got[canton]
        uids = g.dropna(subset=["company_uid"])
        assert row["total_companies"] == uids["company_uid"].nunique()
        assert row["active_companies"] == uids[uids["is_active"].fillna(False).astype(bool)]["company_uid"].nunique()
        assert row["total_publications"] == g["shab_id"].notna().sum()
        assert row["aktiengesellschaft_count"] == uids[uids["legal_form_id"] == 3]["company_uid"].nunique()
        months = g["shab_date"].dropna().map(lambda d: (d.year, d.month)).nunique()
        assert row["active_months"] == months
    assert set(got) == set(pairs["canton"].unique())
