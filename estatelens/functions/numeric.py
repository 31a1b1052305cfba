"""Exact rounding and null-safe ratios.

Doubles round differently across engines (1.005 may land on either side),
so counts are rounded with integer arithmetic: for non-negative integers,
``(2 * num + den) div (2 * den)`` is exactly ``num / den`` rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of two long columns (``den`` > 0).

    The double quotient is corrected by one step either way, so the result is
    exact for any long inputs whose quotient a double resolves to within 1.
    """
    q = F.floor(num / den).cast("long")
    return F.when(q * den > num, q - 1).when((q + 1) * den <= num, q + 1).otherwise(q)


def round_ratio(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, for non-negative
    integers; null when ``den`` is zero or null. A whole number (long) for
    ``scale = 0``, else a decimal with ``scale`` digits."""
    n = _col(num).cast("long") * F.lit(10**scale)
    d = _col(den).cast("long")
    whole = F.when(d > 0, int_div(F.lit(2) * n + d, F.lit(2) * d))
    if scale == 0:
        return whole
    return (whole.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")


def percent(part: Column | str, whole: Column | str) -> Column:
    """Whole-number percentage ``100 * part / whole``, rounded half up."""
    return round_ratio(F.lit(100) * _col(part).cast("long"), whole).cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when either is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
