"""Column expressions: date and number coercion, month keys, flags, percentages."""

from homeledger.functions.dates import DATE_TEXT_PATTERN, coerce_dates, is_date, month_key, month_label, parse_date
from homeledger.functions.flags import (
    FLAG_GROUPS,
    FLAG_NAMES,
    as_flag,
    geo_checks,
    quality_flag_columns,
)
from homeledger.functions.numbers import (
    PLAIN_DECIMAL_PATTERN,
    PLAIN_NUMBER_PATTERN,
    coerce_numeric,
    is_missing,
    is_plain_decimal,
    nan_to_null,
    parse_number,
    parse_whole,
    percent,
    round_half_even,
    rounded_percent,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "FLAG_GROUPS",
    "FLAG_NAMES",
    "PLAIN_DECIMAL_PATTERN",
    "PLAIN_NUMBER_PATTERN",
    "as_flag",
    "coerce_dates",
    "coerce_numeric",
    "geo_checks",
    "is_date",
    "is_missing",
    "is_plain_decimal",
    "month_key",
    "month_label",
    "nan_to_null",
    "parse_date",
    "parse_number",
    "parse_whole",
    "percent",
    "quality_flag_columns",
    "round_half_even",
    "rounded_percent",
]
