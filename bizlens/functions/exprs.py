"""Scalar column expressions used across the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_when(branches: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching branch wins; without a default, no match gives NULL."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def safe_ratio(num, den, on_zero=None) -> Column:
    """``num / den``; NULL (or ``on_zero``) when the denominator is 0 or NULL."""
    q = F.try_divide(_col(num), _col(den))
    if on_zero is None:
        return q
    return F.when(_col(den) == 0, F.lit(on_zero)).otherwise(q)


def fill_missing(x, fallback) -> Column:
    """``COALESCE(x, fallback)``."""
    return F.coalesce(_col(x), fallback if isinstance(fallback, Column) else F.lit(fallback))


def clip(x, lo, hi) -> Column:
    """Clamp to ``[lo, hi]``; a missing value stays missing."""
    c = _col(x)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def flag(pred: Column) -> Column:
    """Boolean to 0/1; a NULL predicate gives 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def cut(x, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; outside gives NULL."""
    c = _col(x)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_key(d) -> Column:
    """Calendar month as ``yyyy-MM`` text, which sorts chronologically."""
    return F.date_format(_col(d), "yyyy-MM")


def year_of(d) -> Column:
    """Calendar year."""
    return F.year(_col(d))


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def days_before(as_of, n: int) -> Column:
    """The date ``n`` days before ``as_of`` (a date string, date or column)."""
    base = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else _col(as_of)
    return F.date_sub(base, n)


def whole_months(start, end) -> Column:
    """Completed calendar months from ``start`` to ``end``.

    A month completes on the same day number, so 31 January to 28 February
    is 0 months.
    """
    s, e = _col(start), _col(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return raw - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)


def normalized_status(c) -> Column:
    """Status text trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def title_case(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    The text is split after every non-letter, so ``non-stick`` becomes
    ``Non-Stick`` (plain ``initcap`` would give ``Non-stick``).
    """
    pieces = F.split(_col(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_case(c, mode: str = "title") -> Column:
    """Title case or upper case."""
    if mode == "upper":
        return F.upper(_col(c))
    return title_case(c)


def format_label(x, pattern: str) -> Column:
    """Format a value into text with a ``printf`` pattern, e.g. ``'TKT-%d'``."""
    return F.format_string(pattern, _col(x))
