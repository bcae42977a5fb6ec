"""Rounding that matches the two conventions the reports use.

SQL reports round halves away from zero on exact values. Dividing two
decimals in Spark keeps only a bounded number of fractional digits, so a
quotient that lies just below a half could be rounded up twice. The ratio
helpers therefore work on scaled integers with an exact remainder.

The pandas-style reports round the double result half to even after
scaling, as NumPy does: ``rint(x * 10^d) / 10^d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x, d: int) -> Column:
    """Round a decimal half away from zero (SQL ``ROUND``)."""
    return F.round(_col(x), d)


def round_half_even(x, d: int) -> Column:
    """Round a double the NumPy way: scale, round half to even, unscale."""
    scale = float(10**d)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio_half_up(num, den, d: int, scale: int = 0) -> Column:
    """Exact ``num / den`` rounded to ``d`` decimals, halves away from zero.

    ``num`` and ``den`` are exact numbers with at most ``scale`` fractional
    digits (integers, or decimals such as money). Returns ``decimal(38, d)``,
    NULL when ``den`` is 0 or NULL.
    """
    factor = F.lit(10**scale).cast(_INT)
    n = (_col(num) * factor).cast(_INT)
    q_den = (_col(den) * factor).cast(_INT)
    a = F.abs(n) * F.lit(10**d).cast(_INT)
    b = F.abs(q_den)
    rem = a % b
    whole = ((a - rem) / b).cast(_INT)
    up = F.when(rem * F.lit(2).cast(_INT) >= b, F.lit(1)).otherwise(F.lit(0)).cast(_INT)
    magnitude = (whole + up).cast(_INT)
    signed = F.when(F.signum(n) * F.signum(q_den) < 0, -magnitude).otherwise(magnitude)
    out = (signed / F.lit(10**d).cast(_INT)).cast(f"decimal(38,{d})")
    return F.when((q_den.isNull()) | (q_den == 0), F.lit(None).cast(f"decimal(38,{d})")).otherwise(out)


def pct_half_up(num, den, d: int = 1, scale: int = 0) -> Column:
    """``100 * num / den`` rounded half away from zero to ``d`` decimals, as a double."""
    return ratio_half_up(_col(num) * F.lit(100), den, d, scale).cast("double")
