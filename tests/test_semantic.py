import datetime as dt

import pytest

from registerlake.semantic import views as V

AS_OF = dt.date(2026, 12, 31)


def silver(spark):
    # Made-up companies and notices: in ZH, one company aged 10 days has
    # three notices and one aged 20 days has one; a third has no notice.
    companies = spark.createDataFrame([
        ("C1", "One", 3, True, AS_OF - dt.timedelta(days=10), "Zürich", "8000"),
        ("C2", "Two", 5, False, AS_OF - dt.timedelta(days=20), "Bern", "3000"),
        ("C3", "Three", 7, True, AS_OF - dt.timedelta(days=30), "Bern", "3000"),
    ], "company_uid string, company_name string, legal_form_id bigint, is_active boolean, "
       "first_observed_shab_date date, address_town string, address_zip_code string")
    pubs = spark.createDataFrame([
        ("C1", 1, "ZH", AS_OF, "Gründung"), ("C1", 2, "ZH", AS_OF, "x"), ("C1", 3, "ZH", AS_OF, "x"),
        ("C2", 4, "ZH", AS_OF, "x"), ("C2", 5, "BE", AS_OF, "Kapital"), ("C9", 6, "FR", AS_OF, "x"),
    ], "company_uid string, shab_id bigint, registry_office_canton string, shab_date date, "
       "publication_message string")
    forms = spark.createDataFrame([(i, f"F{i}", f"E{i}", None, "d") for i in range(1, 9)],
                                  "legal_form_id bigint, legal_form_name_de string, legal_form_name_en string, "
                                  "abbreviation string, description string")
    muts = spark.createDataFrame([("C1", 1, 101, "gründung", "ZH", AS_OF)],
                                 "company_uid string, shab_id bigint, mutation_type_id bigint, "
                                 "mutation_type_key string, registry_office_canton string, shab_date date")
    return {"companies": companies, "publications": pubs, "legal_forms": forms, "mutations": muts}


def test_company_metrics_by_notice_canton_count_each_company_once(spark):
    view = V.company_types_by_canton_view(silver(spark))
    rows = {r.registry_office_canton: r for r in view.query(
        ["total_companies", "average_company_age", "aktiengesellschaft_count"],
        by=["registry_office_canton"], as_of=AS_OF).collect()}
    assert rows["ZH"].total_companies == 2
    assert rows["ZH"].average_company_age == 15.0
    assert rows["BE"].total_companies == 1
    assert rows[None].total_companies == 1  # the company without notices


def test_cross_grain_full_join(spark):
    view = V.geographic_analysis_view(silver(spark))
    rows = {r.registry_office_canton: r for r in view.query(
        ["total_companies", "total_publications"], by=["registry_office_canton"], as_of=AS_OF).collect()}
    assert rows["ZH"].total_companies == 2 and rows["ZH"].total_publications == 4
    assert rows["FR"].total_companies == 0 and rows["FR"].total_publications == 1
    assert rows[None].total_companies == 1 and rows[None].total_publications == 0


def test_synonyms_and_ambiguity(spark):
    view = V.business_changes_view(silver(spark))
    out = view.query(["change_count"], by=["canton", "change_type"], as_of=AS_OF).collect()
    assert [(r.registry_office_canton, r.mutation_type_key, r.total_mutations) for r in out] == [
        ("ZH", "gründung", 1)]
    with pytest.raises(ValueError):
        view.resolve("company_uid")
    assert view.resolve("companies.company_uid").table == "companies"


@pytest.mark.parametrize("view, names", [
    (V.publication_activity_view, {
        "notice_year": "publication_year", "q": "publication_quarter", "month": "publication_month",
        "notice_date": "shab_date", "change_type": "activity_type", "freshness": "recency_bucket",
        "total_notices": "total_publications", "last_month_notices": "recent_publications",
        "yearly_activity": "this_year_publications", "startups": "company_formations",
        "liquidations": "company_dissolutions", "business_growth": "net_company_formation"}),
    (V.geographic_analysis_view, {
        "kanton": "registry_office_canton", "plz": "address_zip_code", "plz_count": "unique_zip_codes",
        "city_count": "unique_towns", "companies_per_municipality": "companies_per_town",
        "ticino_activity": "italian_region_activity", "rural_activity": "alpine_cantons_activity",
        "regional_concentration": "activity_concentration_ratio"}),
    (V.company_types_by_canton_view, {
        "type_id": "legal_form_id", "english_name": "legal_form_name_en", "short_form": "abbreviation",
        "mean_business_age": "average_company_age"}),
])
def test_everyday_words_name_members(spark, view, names):
    found = view(silver(spark))
    assert {word: found.resolve(word).name for word in names} == names


def test_members_of_two_tables_with_one_name_stay_apart(spark):
    data = silver(spark)
    # A made-up company whose legal form is in no lookup row.
    data["companies"] = data["companies"].selectExpr(
        "* except (legal_form_id)", "if(company_uid = 'C3', 99L, legal_form_id) legal_form_id")
    view = V.company_types_by_canton_view(data)
    found = view.query(["total_companies", "legal_form_diversity"],
                       by=["companies.legal_form_id", "form_id", "english_name"], as_of=AS_OF)
    assert found.columns[:3] == ["companies_legal_form_id", "legal_forms_legal_form_id", "legal_form_name_en"]
    assert {tuple(r) for r in found.collect()} == {(3, 3, "E3", 1, 1), (5, 5, "E5", 1, 1), (99, None, None, 1, 1)}


def test_filters_and_company_dimension_on_notices(spark):
    view = V.publication_activity_view(silver(spark))
    rows = view.query(["total_publications", "company_formations"], where={"is_active": True},
                      as_of=AS_OF).collect()
    assert rows[0].total_publications == 3 and rows[0].company_formations == 1


def test_filter_on_several_notice_cantons_counts_each_company_once(spark):
    view = V.company_types_by_canton_view(silver(spark))
    # C1 (10 days) has notices in ZH, C2 (20 days) in both cantons.
    row = view.query(["total_companies", "average_company_age"], where={"registry_office_canton": ["ZH", "BE"]},
                     as_of=AS_OF).collect()[0]
    assert row.total_companies == 2 and row.average_company_age == 15.0


def test_average_age_counts_the_company_without_uid(spark, sf001):
    from registerlake import jobs

    rows = {r.business_category: r for r in jobs.sem_company_types_by_category(spark, sf001).collect()}
    assert rows["Partnerships"].average_company_age == 1831.36
