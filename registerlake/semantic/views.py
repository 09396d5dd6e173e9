"""The five metric views of the register, declared over the silver tables.

Each builder takes the silver DataFrames and returns a ``SemanticView``;
nothing is computed until a query runs. Member names and synonyms are the
published vocabulary of the views.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import (
    activity_type, business_category, change_category, days_since, economic_region,
    language_region, liability_type, recency_bucket,
)
from registerlake.semantic.model import Member, Metric, Relationship, SemanticView, SemTable, col

COMPANIES = SemTable("companies", ("company_uid",), ("business_entities", "firms", "organizations"))
PUBLICATIONS = SemTable("publications", ("company_uid", "shab_id"),
                        ("shab_records", "gazette_entries", "business_announcements", "official_notices"))
MUTATIONS = SemTable("mutations", ("company_uid", "shab_id", "mutation_type_id"),
                     ("business_changes", "company_modifications", "corporate_events", "mutations"))
LEGAL_FORMS = SemTable("legal_forms", ("legal_form_id",), ("entity_types", "business_forms", "corporate_structures"))

NOTICE_TO_COMPANY = Relationship("publications", "companies", (("company_uid", "company_uid"),))
MUTATION_TO_COMPANY = Relationship("mutations", "companies", (("company_uid", "company_uid"),))
MUTATION_TO_NOTICE = Relationship("mutations", "publications",
                                  (("company_uid", "company_uid"), ("shab_id", "shab_id")))
COMPANY_TO_FORM = Relationship("companies", "legal_forms", (("legal_form_id", "legal_form_id"),))



def _same_year(date_col: str):
    return lambda as_of: F.year(F.col(date_col)) == F.year(F.lit(as_of))


def _recent(date_col: str, days: int = 30):
    return lambda as_of: F.col(date_col) >= F.date_sub(F.lit(as_of), days)


def _is(column: str, value):
    return lambda as_of: F.col(column) == value


def _in(column: str, values):
    return lambda as_of: F.col(column).isin(list(values))


def _u(table: str, name: str, cond=None, synonyms=()) -> Metric:
    return Metric(table, name, "distinct", col("company_uid"), cond, synonyms=synonyms, column="company_uid")


def _n(table: str, name: str, id_col: str, cond=None, synonyms=()) -> Metric:
    return Metric(table, name, "count", col(id_col), cond, synonyms=synonyms)


def _company_dims(*names: str) -> list[Member]:
    synonyms = {
        "company_uid": ("uid", "business_id", "entity_id", "company_id"),
        "company_name": ("business_name", "firm_name", "entity_name", "organization_name"),
        "legal_form_id": ("entity_type_id", "business_form_id", "legal_entity_id"),
        "legal_form_name": ("entity_type", "business_form", "corporate_structure", "legal_entity_type"),
        "legal_form_name_en": ("entity_type_english", "business_form_english", "legal_entity_type_en"),
        "abbreviation": ("legal_form_abbreviation", "entity_abbreviation", "form_abbrev"),
        "company_status": ("status", "state", "condition", "business_status"),
        "is_active": ("active_status", "operational", "active_flag"),
        "legal_seat": ("domicile", "headquarters", "seat", "legal_domicile"),
        "address_town": ("city", "location", "municipality", "town", "commune"),
        "address_zip_code": ("postal_code", "zip", "plz"),
        "address_country": ("country", "nation", "country_code"),
        "company_purpose": ("business_purpose", "purpose", "activity_description", "business_activity",
                            "company_description"),
    }
    return [Member("companies", n, col(n), synonyms.get(n, ())) for n in names]


def _registration_year() -> Member:
    return Member("companies", "registration_year", lambda a: F.year("first_observed_shab_date"),
                  ("founding_year", "incorporation_year", "establishment_year"))


def _age_fact() -> Member:
    return Member("companies", "days_since_registration",
                  lambda a: days_since("first_observed_shab_date", a),
                  ("company_age_days", "registration_age", "business_age"), kind="fact")


def _canton_dim(table: str) -> Member:
    return Member(table, "registry_office_canton", col("registry_office_canton"),
                  ("canton", "state", "region", "province", "kanton"))


def _region_dims(table: str) -> list[Member]:
    return [
        Member(table, "language_region", lambda a: language_region("registry_office_canton"),
               ("linguistic_region", "language_area", "cultural_region")),
        Member(table, "economic_region", lambda a: economic_region("registry_office_canton"),
               ("business_region", "economic_zone", "commercial_area")),
    ]


def company_overview_view(silver: Mapping[str, DataFrame]) -> SemanticView:
    """Companies only: profile dimensions and company counts."""
    t = "companies"
    members = [
        _age_fact(),
        Member(t, "purpose_length", lambda a: F.length("company_purpose"),
               ("purpose_complexity", "description_length", "purpose_detail"), kind="fact"),
        *_company_dims("company_uid", "company_name", "legal_form_id", "legal_form_name",
                       "legal_form_name_en", "abbreviation", "company_status", "is_active", "legal_seat",
                       "address_town", "company_purpose"),
        _registration_year(),
    ]
    metrics = [
        _u(t, "total_companies", synonyms=("company_count", "business_count", "entity_count", "total_entities")),
        _u(t, "active_companies", _is("is_active", True),
           ("operational_companies", "current_businesses", "active_entities")),
        _u(t, "deleted_companies", _is("is_active", False),
           ("dissolved_companies", "inactive_businesses", "closed_companies")),
        Metric(t, "active_company_percentage", "ratio", parts=("active_companies", "total_companies"),
               factor=100, synonyms=("activity_rate", "operational_rate", "active_percentage")),
        _u(t, "ag_companies", _is("legal_form_id", 3), ("aktiengesellschaft_count", "stock_companies", "ag_count")),
        _u(t, "gmbh_companies", _is("legal_form_id", 5), ("limited_liability_companies", "gmbh_count", "llc_count")),
        _u(t, "verein_companies", _is("legal_form_id", 7), ("associations", "verein_count", "association_count")),
        Metric(t, "oldest_company_age_days", "max", lambda a: days_since("first_observed_shab_date", a),
               synonyms=("maximum_age", "longest_registered", "oldest_business")),
        _u(t, "companies_registered_this_year", _same_year("first_observed_shab_date"),
           ("new_registrations", "current_year_formations", "this_year_companies")),
    ]
    return SemanticView("sem_company_overview", [COMPANIES], [], members, metrics,
                        {"companies": silver["companies"]})


def publication_activity_view(silver: Mapping[str, DataFrame]) -> SemanticView:
    """Notices linked to companies: notice counts by time, canton and activity."""
    p = "publications"
    members = [
        Member(p, "shab_id", col("shab_id"), ("publication_id", "gazette_id", "announcement_id", "notice_id"),
               kind="fact"),
        Member(p, "days_since_publication", lambda a: days_since("shab_date", a),
               ("publication_age", "publication_age_days", "days_ago", "notice_age"), kind="fact"),
        *_company_dims("company_uid", "company_name", "is_active"),
        Member(p, "company_uid", col("company_uid"), ("business_id", "entity_reference")),
        _canton_dim(p),
        Member(p, "publication_year", lambda a: F.year("shab_date"), ("announcement_year", "gazette_year", "notice_year")),
        Member(p, "publication_quarter", lambda a: F.quarter("shab_date"),
               ("announcement_quarter", "quarter", "period", "q")),
        Member(p, "publication_month", lambda a: F.month("shab_date"), ("announcement_month", "month")),
        Member(p, "shab_date", col("shab_date"), ("publication_date", "announcement_date", "gazette_date", "notice_date")),
        Member(p, "activity_type", lambda a: activity_type("publication_message"),
               ("publication_type", "event_type", "business_activity", "change_type", "event_category",
                "activity_category")),
        Member(p, "recency_bucket", lambda a: recency_bucket("shab_date", a),
               ("recency", "time_category", "age_group", "freshness")),
    ]

    def kind(label):
        return lambda a: activity_type("publication_message") == label

    this_quarter = (lambda a: (F.year("shab_date") == F.year(F.lit(a))) &
                    (F.quarter("shab_date") == F.quarter(F.lit(a))))
    metrics = [
        _n(p, "total_publications", "shab_id",
           synonyms=("publication_count", "announcement_count", "gazette_entries", "total_notices")),
        _n(p, "recent_publications", "shab_id", _recent("shab_date"),
           ("recent_announcements", "monthly_publications", "recent_activity", "last_month_notices")),
        _n(p, "this_year_publications", "shab_id", _same_year("shab_date"),
           ("annual_publications", "yearly_activity", "current_year_notices")),
        _n(p, "this_quarter_publications", "shab_id", this_quarter,
           ("quarterly_publications", "current_quarter_activity")),
        _u(p, "publishing_companies"),
        Metric(p, "average_publications_per_company", "ratio",
               parts=("total_publications", "publishing_companies"),
               synonyms=("publication_frequency", "activity_ratio", "average_activity")),
        _n(p, "company_formations", "shab_id", kind("Formation"),
           ("new_businesses", "incorporations", "startups", "new_companies", "formations")),
        _n(p, "company_dissolutions", "shab_id", kind("Dissolution"),
           ("business_closures", "liquidations", "terminations", "company_closures", "dissolutions", "closures")),
        Metric(p, "net_company_formation", "difference", parts=("company_formations", "company_dissolutions"),
               synonyms=("business_growth", "net_incorporations", "net_business_creation", "net_formations")),
        _n(p, "capital_changes", "shab_id", kind("Capital Change"),
           ("capital_modifications", "capital_events", "financial_changes")),
        _n(p, "address_changes", "shab_id", kind("Address Change"),
           ("location_changes", "address_modifications", "relocation_events", "relocations")),
        _n(p, "management_changes", "shab_id", kind("Management Change"),
           ("leadership_changes", "administration_changes", "governance_changes")),
        Metric(p, "unique_cantons", "distinct", col("registry_office_canton"),
               synonyms=("canton_count", "regional_coverage", "geographic_spread")),
    ]
    return SemanticView("sem_publication_activity", [COMPANIES, PUBLICATIONS], [NOTICE_TO_COMPANY],
                        members, metrics, {"companies": silver["companies"], "publications": silver["publications"]})


def business_changes_view(silver: Mapping[str, DataFrame]) -> SemanticView:
    """Mutations linked to companies and notices: change counts by kind and time."""
    m = "mutations"
    members = [
        Member(m, "mutation_type_id", col("mutation_type_id"), ("change_id", "modification_id", "event_id"),
               kind="fact"),
        *_company_dims("company_uid", "company_name", "is_active"),
        Member(m, "company_uid", col("company_uid"), ("business_id", "entity_reference")),
        Member(m, "mutation_type_key", col("mutation_type_key"),
               ("change_type", "modification_type", "event_type", "mutation_key")),
        _canton_dim(m),
        Member(m, "change_year", lambda a: F.year("shab_date"), ("modification_year", "event_year", "mutation_year")),
        Member(m, "change_quarter", lambda a: F.quarter("shab_date"), ("modification_quarter", "event_quarter")),
        Member(m, "change_month", lambda a: F.month("shab_date"), ("modification_month", "event_month")),
        Member(m, "shab_date", col("shab_date"), ("change_date", "modification_date", "event_date", "mutation_date")),
        Member(m, "change_category", lambda a: change_category("mutation_type_key"),
               ("mutation_category", "event_classification")),
        Member(m, "recency_bucket", lambda a: recency_bucket("shab_date", a), ("recency", "time_category", "age_group")),
    ]

    def cat(label):
        return lambda a: change_category("mutation_type_key") == label

    metrics = [
        _n(m, "total_mutations", "mutation_type_id",
           synonyms=("change_count", "modification_count", "total_changes", "mutation_count")),
        _n(m, "recent_mutations", "mutation_type_id", _recent("shab_date"),
           ("recent_changes", "monthly_mutations", "last_month_changes")),
        _n(m, "this_year_mutations", "mutation_type_id", _same_year("shab_date"),
           ("annual_mutations", "yearly_changes", "current_year_mutations")),
        _u(m, "unique_companies_with_changes", synonyms=("companies_with_mutations", "active_changing_companies")),
        Metric(m, "average_mutations_per_company", "ratio",
               parts=("total_mutations", "unique_companies_with_changes"),
               synonyms=("mutation_frequency", "change_ratio", "average_changes")),
        _n(m, "management_changes", "mutation_type_id", cat("Management"),
           ("leadership_changes", "administration_changes", "governance_mutations")),
        _n(m, "capital_changes", "mutation_type_id", cat("Capital"),
           ("capital_modifications", "financial_changes", "capital_mutations")),
        _n(m, "address_changes", "mutation_type_id", cat("Address"),
           ("location_changes", "address_modifications", "relocation_mutations")),
        _n(m, "purpose_changes", "mutation_type_id", cat("Purpose"),
           ("business_purpose_changes", "activity_modifications", "purpose_mutations")),
        _n(m, "name_changes", "mutation_type_id", cat("Name"),
           ("company_name_changes", "rebranding_events", "name_mutations")),
        Metric(m, "unique_cantons", "distinct", col("registry_office_canton"),
               synonyms=("canton_count", "regional_coverage", "geographic_spread")),
        Metric(m, "mutations_per_canton", "ratio", parts=("total_mutations", "unique_cantons"),
               synonyms=("average_mutations_per_canton", "regional_mutation_density")),
    ]
    return SemanticView("sem_business_changes", [COMPANIES, MUTATIONS, PUBLICATIONS],
                        [MUTATION_TO_COMPANY, MUTATION_TO_NOTICE, NOTICE_TO_COMPANY], members, metrics,
                        {"companies": silver["companies"], "mutations": silver["mutations"],
                         "publications": silver["publications"]})


def geographic_analysis_view(silver: Mapping[str, DataFrame]) -> SemanticView:
    """Companies and their notices by place: company and notice metrics together."""
    p = "publications"
    c = "companies"
    members = [
        _age_fact(),
        Member(p, "shab_id", col("shab_id"), ("publication_id", "gazette_id", "announcement_id"), kind="fact"),
        *_company_dims("company_uid", "company_name", "legal_seat", "address_town", "address_zip_code",
                       "address_country", "is_active"),
        _canton_dim(p),
        Member(p, "publication_year", lambda a: F.year("shab_date"), ("announcement_year", "gazette_year")),
        Member(p, "shab_date", col("shab_date"), ("publication_date", "announcement_date", "gazette_date")),
        *_region_dims(p),
    ]

    def region(fn, label):
        return lambda a: fn("registry_office_canton") == label

    metrics = [
        _u(c, "total_companies", synonyms=("company_count", "business_count", "entity_count")),
        _u(c, "active_companies", _is("is_active", True),
           ("operational_companies", "current_businesses", "active_entities")),
        Metric(c, "unique_towns", "distinct", col("address_town"),
               synonyms=("city_count", "municipality_count", "location_count", "town_count")),
        Metric(c, "unique_zip_codes", "distinct", col("address_zip_code"),
               synonyms=("postal_code_count", "zip_count", "plz_count", "zip_code_count")),
        Metric(c, "companies_per_town", "ratio", parts=("total_companies", "unique_towns"),
               synonyms=("business_density_per_town", "companies_per_municipality", "town_density")),
        Metric(p, "unique_cantons", "distinct", col("registry_office_canton"),
               synonyms=("canton_count", "regional_coverage", "state_count")),
        _n(p, "total_publications", "shab_id", synonyms=("publication_count", "announcement_count", "gazette_entries")),
        Metric(p, "publications_per_canton", "ratio", parts=("total_publications", "unique_cantons"),
               synonyms=("activity_per_canton", "regional_activity_density", "canton_publication_density")),
        _n(p, "german_region_activity", "shab_id", region(language_region, "German"),
           ("german_speaking_activity", "deutschschweiz_activity", "german_activity")),
        _n(p, "french_region_activity", "shab_id", region(language_region, "French"),
           ("french_speaking_activity", "suisse_romande_activity", "french_activity")),
        _n(p, "italian_region_activity", "shab_id", region(language_region, "Italian"),
           ("italian_speaking_activity", "ticino_activity", "italian_activity")),
        _n(p, "major_centers_activity", "shab_id", region(economic_region, "Major Economic Centers"),
           ("financial_centers_activity", "major_cities_activity", "major_center_activity")),
        _n(p, "regional_centers_activity", "shab_id", region(economic_region, "Regional Centers"),
           ("medium_cities_activity", "regional_hubs_activity", "regional_center_activity")),
        _n(p, "alpine_cantons_activity", "shab_id", region(economic_region, "Alpine Cantons"),
           ("mountain_regions_activity", "rural_activity", "alpine_activity")),
        _n(p, "concentrated_publications", "shab_id", _in("registry_office_canton", K.CONCENTRATION_CANTONS)),
        Metric(p, "activity_concentration_ratio", "ratio",
               parts=("concentrated_publications", "total_publications"), factor=100,
               synonyms=("top_cantons_concentration", "regional_concentration", "concentration_ratio")),
    ]
    return SemanticView("sem_geographic_analysis", [COMPANIES, PUBLICATIONS], [NOTICE_TO_COMPANY], members,
                        metrics, {"companies": silver["companies"], "publications": silver["publications"]})


def company_types_by_canton_view(silver: Mapping[str, DataFrame]) -> SemanticView:
    """Legal-form mix of companies, by notice canton and derived categories."""
    c = "companies"
    lf = "legal_forms"
    p = "publications"
    members = [
        _age_fact(),
        *_company_dims("company_uid", "company_name", "legal_form_id", "legal_form_name", "legal_form_name_en",
                       "abbreviation", "is_active", "legal_seat", "address_town"),
        Member(c, "business_category", lambda a: business_category("legal_form_id"),
               ("entity_category", "business_type", "legal_category")),
        Member(c, "liability_type", lambda a: liability_type("legal_form_id"),
               ("liability_structure", "risk_profile", "liability_classification")),
        _registration_year(),
        Member(lf, "legal_form_id", col("legal_form_id"), ("form_id", "type_id", "structure_id")),
        Member(lf, "legal_form_name_de", col("legal_form_name_de"),
               ("german_name", "deutsche_bezeichnung", "legal_name_de")),
        Member(lf, "legal_form_name_en", col("legal_form_name_en"),
               ("english_name", "legal_name_en", "english_translation")),
        Member(lf, "abbreviation", col("abbreviation"), ("short_form", "abbrev", "code")),
        _canton_dim(p),
        *_region_dims(p),
    ]

    def cat(label):
        return lambda a: business_category("legal_form_id") == label

    metrics = [
        _u(c, "total_companies", synonyms=("company_count", "business_count", "entity_count")),
        _u(c, "active_companies", _is("is_active", True),
           ("operational_companies", "current_businesses", "active_entities")),
        _u(c, "aktiengesellschaft_count", _is("legal_form_id", 3),
           ("ag_count", "stock_companies", "corporations", "aktiengesellschaften")),
        _u(c, "gmbh_count", _is("legal_form_id", 5), ("limited_liability_companies", "llc_count", "gesellschaften_mbh")),
        _u(c, "einzelunternehmen_count", _is("legal_form_id", 1),
           ("sole_proprietorships", "individual_businesses", "einzelfirmen")),
        _u(c, "verein_count", _is("legal_form_id", 7), ("associations", "non_profit_associations", "vereinigungen")),
        _u(c, "stiftung_count", _is("legal_form_id", 8), ("foundations", "charitable_foundations", "stiftungen")),
        _u(c, "genossenschaft_count", _is("legal_form_id", 6),
           ("cooperatives", "cooperative_societies", "genossenschaften")),
        _u(c, "limited_liability_companies_count", _in("legal_form_id", [3, 5])),
        Metric(c, "ag_percentage", "ratio", parts=("aktiengesellschaft_count", "total_companies"), factor=100,
               synonyms=("stock_company_percentage", "ag_share", "corporation_rate")),
        Metric(c, "gmbh_percentage", "ratio", parts=("gmbh_count", "total_companies"), factor=100,
               synonyms=("limited_liability_percentage", "gmbh_share", "llc_rate")),
        Metric(c, "limited_liability_percentage", "ratio",
               parts=("limited_liability_companies_count", "total_companies"), factor=100,
               synonyms=("limited_companies_percentage", "liability_protection_rate")),
        _u(c, "corporations_count", cat("Corporations"),
           ("corporate_entities", "corporation_count", "kapitalgesellschaften")),
        _u(c, "non_profit_count", cat("Non-Profit"),
           ("non_profit_organizations", "charitable_entities", "gemeinnuetzige_organisationen")),
        _u(c, "partnerships_count", cat("Partnerships"), ("partnership_entities", "personengesellschaften")),
        Metric(c, "companies_per_canton", "per_constant", parts=("total_companies",), constant=len(K.CANTONS),
               synonyms=("business_density_per_canton", "regional_density", "cantonal_concentration")),
        Metric(c, "legal_form_diversity", "distinct", col("legal_form_id"),
               synonyms=("entity_type_variety", "business_form_diversity", "structural_diversity")),
        Metric(c, "average_company_age", "mean", lambda a: days_since("first_observed_shab_date", a),
               synonyms=("mean_business_age", "average_registration_age", "mean_company_age", "average_age_days")),
    ]
    return SemanticView("sem_company_types_by_canton", [COMPANIES, LEGAL_FORMS, PUBLICATIONS],
                        [COMPANY_TO_FORM, NOTICE_TO_COMPANY], members, metrics,
                        {"companies": silver["companies"], "legal_forms": silver["legal_forms"],
                         "publications": silver["publications"]})


VIEW_BUILDERS = {
    "sem_company_overview": company_overview_view,
    "sem_publication_activity": publication_activity_view,
    "sem_business_changes": business_changes_view,
    "sem_geographic_analysis": geographic_analysis_view,
    "sem_company_types_by_canton": company_types_by_canton_view,
}
