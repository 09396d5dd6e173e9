"""Rule-based labels: notice activity, mutation category, regions, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions.scalar import as_date_literal


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def keyword_class(text: Column | str, classes, default: str = K.OTHER) -> Column:
    """First class whose keyword occurs in the text, case-insensitively.

    Case is folded with Unicode lower-casing (so ``GRÜNDUNG`` matches
    ``gründung``); accents are not folded, so decomposed text does not match.
    NULL text falls to the default.
    """
    low = F.lower(_c(text))
    expr = None
    for label, words in classes:
        cond = None
        for w in words:
            hit = low.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def activity_type(message: Column | str) -> Column:
    """Activity class of a gazette notice from its message text."""
    return keyword_class(message, K.ACTIVITY_TYPES)


def change_category(key: Column | str) -> Column:
    """Change category of a mutation from its key."""
    return keyword_class(key, K.CHANGE_CATEGORIES)


def recency_bucket(date: Column | str, as_of) -> Column:
    """Age label of a date relative to ``as_of``; future dates count as newest."""
    d = _c(date)
    ref = as_date_literal(as_of)
    expr = None
    for label, days in K.RECENCY_BUCKETS:
        cond = d >= F.date_sub(ref, days)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(K.RECENCY_OLDER)


def _lookup(col: Column | str, classes, default: str = K.OTHER) -> Column:
    c = _c(col)
    expr = None
    for label, members in classes:
        cond = c.isin(members)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def language_region(canton: Column | str) -> Column:
    """Language area of a canton code; FR, unknown codes and NULL give Other."""
    return _lookup(canton, K.LANGUAGE_REGIONS)


def economic_region(canton: Column | str) -> Column:
    """Economic class of a canton code; FR, unknown codes and NULL give Other."""
    return _lookup(canton, K.ECONOMIC_REGIONS)


def business_category(form_id: Column | str) -> Column:
    """Business category of a legal form id."""
    return _lookup(form_id, K.BUSINESS_CATEGORIES)


def liability_type(form_id: Column | str) -> Column:
    """Liability class of a legal form id."""
    return _lookup(form_id, K.LIABILITY_TYPES)


def is_active_flag(status: Column | str) -> Column:
    """True for the active status, false for the deleted one, else NULL."""
    s = _c(status)
    return F.when(s == K.STATUS_ACTIVE, True).when(s == K.STATUS_DELETED, False)


def is_deleted_flag(raw_delete_date: Column | str) -> Column:
    """A delete date was delivered (even empty or unparsable text)."""
    return _c(raw_delete_date).isNotNull()
