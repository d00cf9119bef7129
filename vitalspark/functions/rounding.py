"""Exact half-away-from-zero rounding of ratios.

Decimal division in Spark keeps only a few fractional digits, so rounding its
result again can round twice. These helpers do the rounding with integer
arithmetic on decimals instead, which is exact for any count or amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, exactly."""
    return ((a - (a % b)) / b).cast(_INT)


def round_ratio(num: Column, den: Column, digits: int, scale: int = 0, result_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places.

    ``scale`` is the number of fractional digits of the inputs (2 for money), so
    both can be turned into integers exactly. Null when ``den`` is 0 or null.
    """
    f = 10**scale
    n = (num * F.lit(f)).cast(_INT)
    d = (den * F.lit(f)).cast(_INT)
    unit = 10**digits
    q = _int_div(F.abs(n) * F.lit(2 * unit) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    value = (signed / F.lit(unit)).cast(f"decimal(38,{digits})")
    out = F.when(d != 0, value)
    return out.cast(result_type) if result_type else out
