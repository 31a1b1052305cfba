"""Aggregate expressions shared by the reports.

Means are exact (decimal sums for money and area), medians are exact lower
medians via ``percentile_disc``. Every expression here supports partial
aggregation, so Spark combines rows map-side before the shuffle and a hot
group (the hub holds most listings) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.operators.derive import price_per_m2


# Type of exact sums: doubles (such as a listing's price per m²) are taken
# to 12 decimal places, integers and money decimals are kept exactly.
EXACT_SUM = "decimal(38,12)"


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-null values as a decimal. The sum is exact, so it does
    not depend on row order or on how rows are split into partitions (a sum
    of doubles can differ in its last bit between two runs)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT_SUM))


def mean(c: str | Column) -> Column:
    """Mean of the non-null values as a double; null when none.

    The sum is exact (:func:`exact_sum`; Spark's ``avg`` of a decimal would
    also round the mean to the input scale plus four digits); only the final
    division is done in double precision."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(exact_sum(col).cast("double"), F.count(col).cast("double"))


def lower_median(c: str) -> Column:
    """Smallest value with at least half of the non-null values at or below
    it; null when there is none. Exact; its partial state holds one counter
    per distinct value, so use it for small domains (rooms, balconies,
    days)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def mean_price_per_m2() -> Column:
    """Mean over listings of each listing's own price ÷ area."""
    return mean(price_per_m2())


def removed_count(exposure: str = "exposure_days") -> Column:
    return F.count(F.col(exposure)).cast("long")


def mean_exposure(exposure: str = "exposure_days") -> Column:
    """Mean days to removal over removed listings (nulls are open ones)."""
    return mean(exposure)


def count_rows() -> Column:
    return F.count(F.lit(1)).cast("long")
