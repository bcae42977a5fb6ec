"""Column expressions shared by the reports (all JVM-side, inside whole-stage codegen)."""

from bizlens.functions.rounding import ratio_half_up, round_half_up, round_half_even, pct_half_up
from bizlens.functions.exprs import (
    case_when,
    clip,
    cut,
    days_before,
    days_between,
    fill_missing,
    flag,
    format_label,
    month_key,
    normalize_case,
    normalized_status,
    safe_ratio,
    title_case,
    whole_months,
    year_of,
)

__all__ = [
    "ratio_half_up",
    "round_half_up",
    "round_half_even",
    "pct_half_up",
    "case_when",
    "clip",
    "cut",
    "days_before",
    "days_between",
    "fill_missing",
    "flag",
    "format_label",
    "month_key",
    "normalize_case",
    "normalized_status",
    "safe_ratio",
    "title_case",
    "whole_months",
    "year_of",
]
