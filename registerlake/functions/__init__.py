"""Column-level building blocks: parsing, cleaning, classification, ratios."""

from registerlake.functions.classify import (
    activity_type, business_category, change_category, economic_region, is_active_flag,
    is_deleted_flag, keyword_class, language_region, liability_type, recency_bucket,
)
from registerlake.functions.scalar import (
    as_date_literal, clean_text, content_hash, days_since, full_address, json_array,
    json_number, json_present, json_text, json_value, month_start, null_default,
    parse_date, parse_json_strict, parse_number, safe_ratio, shift_date, strict_greatest, text_length,
)

__all__ = [
    "activity_type", "business_category", "change_category", "economic_region",
    "is_active_flag", "is_deleted_flag", "keyword_class", "language_region", "liability_type",
    "recency_bucket", "as_date_literal", "clean_text", "content_hash", "days_since",
    "full_address", "json_array", "json_number", "json_present", "json_text", "json_value",
    "month_start", "null_default", "parse_date", "parse_json_strict", "parse_number", "safe_ratio", "shift_date",
    "strict_greatest", "text_length",
]
