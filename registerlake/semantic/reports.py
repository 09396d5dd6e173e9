"""Standard questions answered through the metric views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake.semantic import views as V


def company_overview_by_legal_form(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Company-overview metrics by legal form."""
    view = V.company_overview_view(silver)
    return view.query(
        ["total_companies", "active_companies", "deleted_companies", "active_company_percentage",
         "ag_companies", "gmbh_companies", "verein_companies", "oldest_company_age_days",
         "companies_registered_this_year"],
        by=["legal_form_id", "legal_form_name"], as_of=as_of,
    ).orderBy(F.asc_nulls_last("legal_form_id"))


def publication_activity_by_canton_year(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Publication-activity metrics by registry canton and publication year."""
    view = V.publication_activity_view(silver)
    return view.query(
        ["total_publications", "recent_publications", "this_year_publications", "this_quarter_publications",
         "average_publications_per_company", "company_formations", "company_dissolutions",
         "net_company_formation", "capital_changes", "address_changes", "management_changes",
         "unique_cantons"],
        by=["registry_office_canton", "publication_year"], as_of=as_of,
    ).orderBy(F.asc_nulls_last("registry_office_canton"), F.asc_nulls_last("publication_year"))


def publication_activity_by_type(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Publication counts by activity type and recency bucket."""
    view = V.publication_activity_view(silver)
    return view.query(["total_publications", "average_publications_per_company", "unique_cantons"],
                      by=["activity_type", "recency_bucket"], as_of=as_of) \
        .orderBy("activity_type", "recency_bucket")


def business_changes_by_canton_year(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Business-change metrics by registry canton and change year."""
    view = V.business_changes_view(silver)
    return view.query(
        ["total_mutations", "recent_mutations", "this_year_mutations", "unique_companies_with_changes",
         "average_mutations_per_company", "management_changes", "capital_changes", "address_changes",
         "purpose_changes", "name_changes", "unique_cantons", "mutations_per_canton"],
        by=["registry_office_canton", "change_year"], as_of=as_of,
    ).orderBy(F.asc_nulls_last("registry_office_canton"), F.asc_nulls_last("change_year"))


def business_changes_by_category(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Mutation counts by change category and mutation key."""
    view = V.business_changes_view(silver)
    return view.query(["total_mutations", "recent_mutations", "unique_companies_with_changes"],
                      by=["change_category", "mutation_type_key"], as_of=as_of) \
        .orderBy("change_category", F.asc_nulls_last("mutation_type_key"))


def geographic_companies_by_language_region(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Company metrics by the language region of their notices, each company once per region."""
    view = V.geographic_analysis_view(silver)
    return view.query(["total_companies", "active_companies", "unique_towns", "unique_zip_codes",
                       "companies_per_town"], by=["language_region"], as_of=as_of) \
        .orderBy(F.asc_nulls_last("language_region"))


def geographic_notices_by_economic_region(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Notice metrics by economic region with language and concentration shares."""
    view = V.geographic_analysis_view(silver)
    return view.query(
        ["total_publications", "unique_cantons", "publications_per_canton", "german_region_activity",
         "french_region_activity", "italian_region_activity", "major_centers_activity",
         "regional_centers_activity", "alpine_cantons_activity", "activity_concentration_ratio"],
        by=["economic_region"], as_of=as_of,
    ).orderBy("economic_region")


def company_types_by_canton(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Legal-form mix per registry canton, each company counted once per canton."""
    view = V.company_types_by_canton_view(silver)
    out = view.query(
        ["total_companies", "active_companies", "aktiengesellschaft_count", "gmbh_count",
         "einzelunternehmen_count", "verein_count", "stiftung_count", "genossenschaft_count",
         "ag_percentage", "gmbh_percentage", "limited_liability_percentage", "corporations_count",
         "non_profit_count", "partnerships_count", "companies_per_canton", "legal_form_diversity",
         "average_company_age"],
        by=["registry_office_canton"], as_of=as_of,
    )
    return out.withColumnRenamed("registry_office_canton", "canton").orderBy(F.asc_nulls_last("canton"))


def company_types_by_category(silver: Mapping[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Companies by business category and liability type of their legal form."""
    view = V.company_types_by_canton_view(silver)
    return view.query(["total_companies", "active_companies", "legal_form_diversity", "average_company_age"],
                      by=["business_category", "liability_type"], as_of=as_of) \
        .orderBy("business_category", "liability_type")


def metric_query(silver: Mapping[str, DataFrame], view_name: str, metrics: Sequence[str],
                 by: Sequence[str] = (), where: Mapping[str, object] | None = None,
                 as_of: dt.date | None = None) -> DataFrame:
    """Any metrics of a named view by any of its dimensions, with filters."""
    view = V.VIEW_BUILDERS[view_name](silver)
    return view.query(metrics, by=by, where=where, as_of=as_of)


def view_rows(silver: Mapping[str, DataFrame], view_name: str, table: str, as_of: dt.date) -> DataFrame:
    """The row-level form of one table of a view, registered as a temporary view."""
    view = V.VIEW_BUILDERS[view_name](silver)
    return view.register_views(as_of)[table]
