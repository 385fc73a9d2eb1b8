"""Column expressions shared by the operators. All are built-in Spark expressions."""

from rxledger.functions.aggregates import (
    first_by_line,
    first_non_null_by_line,
    mean_double,
    money_sum,
    sum0,
    total_gst,
)
from rxledger.functions.dates import month_start, parse_iso_date, parse_month_year, utc_date, utc_hour
from rxledger.functions.text import (
    blank_if_missing,
    gstin_well_formed,
    is_yes,
    is_yes_or_y,
    match_text,
    match_any,
    name_key,
    party_id,
)

__all__ = [
    "blank_if_missing", "first_by_line", "first_non_null_by_line", "gstin_well_formed", "is_yes",
    "is_yes_or_y", "match_any", "match_text", "mean_double", "money_sum", "month_start", "name_key",
    "parse_iso_date", "parse_month_year", "party_id", "sum0", "total_gst", "utc_date", "utc_hour",
]
