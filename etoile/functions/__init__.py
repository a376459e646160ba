"""Scalar column functions: cleaning of raw text and derived report attributes."""

from etoile.functions.bands import MONTH_NAMES, age_band, month_order
from etoile.functions.cleaning import (
    MISSING_TOKENS,
    clean_text,
    month_name,
    month_number,
    normalize_category,
    parse_date,
    parse_decimal,
    present,
    round_to_int,
    strip_text,
    truncate_to_int,
)

__all__ = [
    "MISSING_TOKENS", "MONTH_NAMES", "age_band", "clean_text", "month_name", "month_number",
    "month_order", "normalize_category", "parse_date", "parse_decimal", "present",
    "round_to_int", "strip_text", "truncate_to_int",
]
