"""DuckDB statements of selected jobs, independent of Spark, for testing.

Each statement reads the input tables as DuckDB views under their own names
(``register_documents``); the shared silver part is prepended.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


#: Statements that also need the notice regions.
NEEDS_REGIONS = {"geographic_notices_by_economic_region", "geographic_companies_by_language_region"}


def statement(name: str) -> str:
    """The full DuckDB statement computing the named job's result."""
    parts = [_read("register_silver")]
    if name in NEEDS_REGIONS:
        parts.append(_read("regions"))
    parts.append(_read(name))
    return "\n".join(parts)


STATEMENTS = ["canton_statistics", "active_company_count", "companies_by_registration_year", "business_density",
              "formations_by_canton", "company_types_by_canton", "canton_monthly_activity", "mutation_key_catalog",
              "publication_activity_by_type", "classify_notices", "classify_mutations", "recent_activity",
              "legal_form_distribution", "monthly_change_trend", "management_changes_last_quarter",
              "orphan_publications", "business_changes_by_category", "company_overview", "company_activity",
              "publication_activity_by_canton_year", "business_changes_by_canton_year",
              "geographic_notices_by_economic_region", "geographic_companies_by_language_region",
              "company_overview_by_legal_form", "company_types_by_category", "formations_year_over_year",
              "orphan_mutations", "unaccepted_values"]

#: The job each statement describes.
JOB_OF = {"canton_statistics": "build_canton_statistics", "company_types_by_canton": "sem_company_types_by_canton",
          "publication_activity_by_type": "sem_publication_activity_by_type",
          "business_changes_by_category": "sem_business_changes_by_category",
          "company_overview": "build_company_overview", "company_activity": "build_company_activity",
          "publication_activity_by_canton_year": "sem_publication_activity_by_canton_year",
          "business_changes_by_canton_year": "sem_business_changes_by_canton_year",
          "geographic_notices_by_economic_region": "sem_geographic_notices_by_economic_region",
          "geographic_companies_by_language_region": "sem_geographic_companies_by_language_region",
          "company_overview_by_legal_form": "sem_company_overview_by_legal_form",
          "company_types_by_category": "sem_company_types_by_category"}
