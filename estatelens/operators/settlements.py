"""Settlements of the periphery: volume, removals, prices, areas, speed.

The settlement table has one row per cleaned settlement name (spellings of
one place merge). Everything after it — shortlist, ranks, extremes — runs on
at most a few hundred aggregated rows. The shortlist has a proven size bound
(``n`` rows), which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import percent, safe_ratio
from estatelens.operators.aggregates import (
    count_rows,
    exact_sum,
    mean,
    mean_exposure,
    mean_price_per_m2,
    removed_count,
)
from estatelens.operators.derive import filter_region, price_per_m2
from estatelens.operators.ranking import extremes, metric_spread

SETTLEMENT_METRICS = {"price_per_m2": "avg_price_per_m2", "area_m2": "avg_area_m2"}

SHORTLIST_METRICS = {
    "price_per_m2": "avg_price_per_m2",
    "area_m2": "avg_area_m2",
    "exposure_days": "avg_exposure_days",
}


def settlement_measures(listings: DataFrame, region: str = "periphery") -> DataFrame:
    """One row per settlement of ``region``: listings, removed listings and
    share, mean price per m², mean area and mean days to removal."""
    stl = (
        filter_region(listings, region)
        .groupBy("settlement")
        .agg(
            count_rows().alias("n"),
            removed_count().alias("removed"),
            mean_price_per_m2().alias("avg_price_per_m2"),
            mean("area_m2").alias("avg_area_m2"),
            mean_exposure().alias("avg_exposure_days"),
        )
    )
    return stl.withColumn("removed_share", safe_ratio("removed", "n")).withColumn(
        "removed_pct", percent("removed", "n")
    )


def settlement_volume(stl: DataFrame) -> DataFrame:
    return stl.select("settlement", "n")


def settlement_removal_rate(stl: DataFrame) -> DataFrame:
    return stl.select("settlement", "n", "removed", "removed_share", "removed_pct")


def settlement_price_area(stl: DataFrame) -> DataFrame:
    return stl.select("settlement", "avg_price_per_m2", "avg_area_m2")


def settlement_exposure(stl: DataFrame) -> DataFrame:
    return stl.select("settlement", "removed", "avg_exposure_days")


def top_settlements(stl: DataFrame, n: int = 10, min_listings: int = 1, keep_measures: bool = False) -> DataFrame:
    """The ``n`` settlements with most listings (at least ``min_listings``);
    ties at the cut go to the name first in binary order."""
    top = (
        stl.where(F.col("n") >= min_listings)
        .orderBy(F.desc("n"), F.asc("settlement"))
        .limit(n)
    )
    ranked = top.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("settlement")))
    )
    if keep_measures:
        return ranked
    return ranked.select("pos", "settlement", "n")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_removal_rate(shortlist: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` shortlisted settlements with the highest unrounded removed
    share; ties go to the name first in binary order."""
    order = [F.desc("removed_share"), F.asc("settlement")]
    return _top(shortlist, order, k).select(
        "pos", "settlement", "n", "removed", "removed_pct", "avg_exposure_days"
    )


def settlement_extremes(shortlist: DataFrame, k: int = 2) -> DataFrame:
    """Dearest and cheapest per m², largest and smallest by mean area."""
    return extremes(shortlist, "settlement", SETTLEMENT_METRICS, k).select(
        "metric", "end", "pos", "settlement", "value"
    )


def settlement_speed(shortlist: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` fastest (smallest mean days to removal) and slowest."""
    ext = extremes(shortlist, "settlement", {"exposure_days": "avg_exposure_days"}, k, ends=("slow", "fast"))
    return ext.select("end", "pos", "settlement", F.col("value").alias("avg_exposure_days"))


def settlement_ranks(shortlist: DataFrame) -> DataFrame:
    """Ranks over the shortlist by volume (high first), removed share (high
    first) and mean days to removal (low first, nulls last); ties share the
    lowest rank. ``rank_sum`` adds the three."""
    everything = Window.partitionBy()
    ranked = shortlist.select(
        "settlement",
        F.rank().over(everything.orderBy(F.desc("n"))).alias("volume_rank"),
        F.rank().over(everything.orderBy(F.desc_nulls_last("removed_share"))).alias("removal_rank"),
        F.rank().over(everything.orderBy(F.asc_nulls_last("avg_exposure_days"))).alias("speed_rank"),
    )
    return ranked.withColumn("rank_sum", F.col("volume_rank") + F.col("removal_rank") + F.col("speed_rank"))


def attractive_settlements(ranks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` settlements best on volume, removed share and speed together
    (smallest rank sum; ties go to the name first in binary order)."""
    return _top(ranks, [F.asc("rank_sum"), F.asc("settlement")], k).select("pos", "settlement", "rank_sum")


def shortlisted_listings(listings: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Listings of the shortlisted settlements: a left semi join against the
    shortlist, which is broadcast because its size is bounded by ``n``."""
    names = F.broadcast(shortlist.select("settlement"))
    return listings.join(names, "settlement", "left_semi")


def settlement_metric_spread(shortlist: DataFrame) -> DataFrame:
    """Min, max, range and max ÷ min of the settlement means across the
    shortlist."""
    return metric_spread(shortlist, SHORTLIST_METRICS)


def settlement_kind_profile(listings: DataFrame, region: str = "periphery") -> DataFrame:
    """Per settlement kind (a null kind is its own row): distinct
    settlements, listings, removed share, mean price per m² and mean days to
    removal. Two-level aggregate: first per (kind, settlement), which shrinks
    the data to one row per place, then per kind, so counting distinct
    settlements needs no extra expansion of the rows."""
    per_place = (
        filter_region(listings, region)
        .groupBy("settlement_kind", "settlement")
        .agg(
            count_rows().alias("n"),
            removed_count().alias("removed"),
            exact_sum(price_per_m2()).alias("ppm_sum"),
            F.count(price_per_m2()).alias("ppm_n"),
            exact_sum("exposure_days").alias("exp_sum"),
        )
    )
    per_kind = per_place.groupBy("settlement_kind").agg(
        F.count("settlement").alias("settlements"),
        F.sum("n").cast("long").alias("n"),
        F.sum("removed").cast("long").alias("removed"),
        F.sum("ppm_sum").alias("ppm_sum"),
        F.sum("ppm_n").alias("ppm_n"),
        F.sum("exp_sum").alias("exp_sum"),
    )
    return per_kind.select(
        "settlement_kind",
        "settlements",
        "n",
        "removed",
        safe_ratio("removed", "n").alias("removed_share"),
        safe_ratio("ppm_sum", "ppm_n").alias("avg_price_per_m2"),
        safe_ratio("exp_sum", "removed").alias("avg_exposure_days"),
    )
