"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "yyyy-M-d"


def as_date_literal(as_of) -> Column:
    """A date parameter as a literal column (``date``, ``datetime`` or ISO text)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def clean_text(col: Column | str, upper: bool = False, trim: bool = True) -> Column:
    """Trim spaces (only the space character) and optionally upper-case.

    Empty strings stay empty; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    if upper:
        c = F.upper(c)
    return c


def full_address(street: Column | str, number: Column | str) -> Column:
    """Street, one space, house number; NULL if either part is NULL."""
    return F.concat(_c(street), F.lit(" "), _c(number))


def text_length(col: Column | str) -> Column:
    """Length in characters."""
    return F.length(_c(col))


def content_hash(doc: Column | str) -> Column:
    """Lowercase hex MD5 of the document serialised with sorted keys and no spaces.

    ``to_json`` of a variant writes object keys in sorted order at every level,
    without whitespace and with non-ASCII characters unescaped, so key order,
    spacing and escaping in the delivered text do not change the hash.
    """
    return F.md5(F.to_json(_c(doc)))


def parse_number(text: Column | str) -> Column:
    """Text to a whole number, rounding half away from zero; NULL if not numeric."""
    return _c(text).try_cast("decimal(38,0)").try_cast("bigint")


def parse_date(text: Column | str) -> Column:
    """Year-month-day text to a date; one-digit month or day allowed.

    The whole text must match, so trailing time text and impossible dates
    (February 30th, month 13) give NULL.
    """
    return F.try_to_date(_c(text), DATE_PATTERN)


def json_text(doc: Column | str, path: str) -> Column:
    """A JSON path of a variant as text; JSON null and missing give NULL."""
    return F.try_variant_get(_c(doc), path, "string")


def json_number(doc: Column | str, path: str) -> Column:
    """A JSON path as a whole number; numeric text counts as its number."""
    return parse_number(json_text(doc, path))


def json_value(doc: Column | str, path: str) -> Column:
    """A JSON path as a variant sub-document; JSON null and missing give NULL."""
    v = F.variant_get(_c(doc), path, "variant")
    return F.when(~F.is_variant_null(v), v)


def json_present(doc: Column | str, path: str) -> Column:
    """True when the path exists, even with a JSON null value."""
    return F.variant_get(_c(doc), path, "variant").isNotNull()


def json_array(doc: Column | str, path: str = "$") -> Column:
    """A JSON path as an array of variants; any non-array value gives NULL."""
    return F.try_variant_get(_c(doc), path, "array<variant>")


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(date), "month")


def days_since(date: Column | str, as_of) -> Column:
    """Days from the date up to ``as_of``."""
    return F.datediff(as_date_literal(as_of), _c(date))


def shift_date(as_of, days: int = 0, years: int = 0) -> Column:
    """``as_of`` minus the given days and years (29 February maps to 28)."""
    c = as_date_literal(as_of)
    if years:
        c = F.add_months(c, -12 * years)
    if days:
        c = F.date_sub(c, days)
    return c


def null_default(col: Column | str, fallback) -> Column:
    """COALESCE to a constant or another column."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(_c(col), fb)


def strict_greatest(a: Column | str, b: Column | str) -> Column:
    """The later of two values, or NULL if either is NULL."""
    return F.when(_c(a).isNotNull() & _c(b).isNotNull(), F.greatest(_c(a), _c(b)))


def safe_ratio(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to two decimals.

    Works on whole numbers only, with integer arithmetic, so ties such as
    201/200 round exactly (1.01) instead of by binary floating point. NULL
    when the divisor is 0 or NULL.
    """
    n = _c(num).cast("bigint")
    d = _c(den).cast("bigint")
    scaled = (F.abs(n) * F.lit(200 * factor) + d).cast("bigint")
    q = _int_div(scaled, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(100.0))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole numbers."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("bigint")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_json_strict(text: Column | str) -> Column:
    """Parse JSON text into a variant; NULL unless the whole text is one JSON value.

    Spark's parser stops after the first value and ignores what follows, so
    ``{"a":1} x`` or two JSON Lines would pass. Wrapping the text in
    brackets turns any trailing content into a syntax error (a missing
    comma), and the wrapper must then hold exactly one element. Empty text
    and duplicate keys give NULL. The parsed wrapper is bound once (through
    a one-element array and a lambda), so the text is parsed only once.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]")))
    single = F.filter(F.array(wrapped), lambda w: F.variant_get(w, "$[1]", "variant").isNull())
    return F.variant_get(F.try_element_at(single, F.lit(1)), "$[0]", "variant")
