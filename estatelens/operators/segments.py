"""Time on market: segments of region group × exposure bucket.

A segment table has at most ``2 × (len(edges) + 2)`` rows, so everything
after the first aggregate (shares, gaps, extremes) runs on a handful of rows;
the single-partition windows used for shares are applied only there, never
to raw listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.aggregates import (
    count_rows,
    lower_median,
    mean,
    mean_exposure,
    mean_price_per_m2,
    removed_count,
)
from estatelens.operators.derive import DEFAULT_EDGES, filter_removed, with_exposure_bucket

SEGMENT_KEYS = ["region_group", "bucket_order", "bucket"]

def _everything() -> Window:
    """A window over all rows; used only on small aggregated tables."""
    return Window.partitionBy()


def segment_measures(listings: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """All per-segment measures in one aggregate (one scan, one exchange)."""
    df = with_exposure_bucket(listings.where(F.col("region_group").isNotNull()), edges)
    return df.groupBy(*SEGMENT_KEYS).agg(
        count_rows().alias("n"),
        mean("price").alias("avg_price"),
        mean("area_m2").alias("avg_area_m2"),
        mean_price_per_m2().alias("avg_price_per_m2"),
        lower_median("rooms").cast("int").alias("median_rooms"),
        mean("rooms").alias("avg_rooms"),
        lower_median("balconies").cast("int").alias("median_balconies"),
        mean("balconies").alias("avg_balconies"),
    )


def segment_profile(listings: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """Count and mean price, area and price per m² per segment."""
    return segment_measures(listings, edges).select(
        *SEGMENT_KEYS, "n", "avg_price", "avg_area_m2", "avg_price_per_m2"
    )


def segment_layout(listings: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """Typical (lower median) and mean rooms and balconies per segment.
    A null balcony count means not given and is never read as zero."""
    return segment_measures(listings, edges).select(
        "region_group", "bucket_order", "median_rooms", "avg_rooms", "median_balconies", "avg_balconies"
    )


def segment_share(seg: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``share``: each segment's n over all segments' n (open listings
    included), or over the segments sharing the ``within`` columns."""
    return seg.withColumn("share", safe_ratio(F.col("n"), F.sum("n").over(Window.partitionBy(*within))))


def segment_shares(seg: DataFrame) -> DataFrame:
    """Both shares: over all listings and within the region group."""
    return (
        seg.select("region_group", "bucket_order", "n")
        .withColumn("share_total", safe_ratio(F.col("n"), F.sum("n").over(_everything())))
        .withColumn(
            "share_in_region",
            safe_ratio(F.col("n"), F.sum("n").over(Window.partitionBy("region_group"))),
        )
    )


def fast_slow_gap(seg: DataFrame, fast_order: int = 1, slow_order: int = len(DEFAULT_EDGES) + 1) -> DataFrame:
    """Per region group, slow bucket minus fast bucket for each mean; signed,
    null when either bucket is empty or either value is null."""
    def gap(col: str):
        slow = F.max(F.when(F.col("bucket_order") == slow_order, F.col(col)))
        fast = F.max(F.when(F.col("bucket_order") == fast_order, F.col(col)))
        return (slow - fast).cast("double")

    return seg.groupBy("region_group").agg(
        gap("avg_price").alias("price_gap"),
        gap("avg_price_per_m2").alias("price_per_m2_gap"),
        gap("avg_area_m2").alias("area_gap"),
        gap("avg_rooms").alias("rooms_gap"),
        gap("avg_balconies").alias("balconies_gap"),
    )


def extreme_segments(seg: DataFrame, closed_orders: int = len(DEFAULT_EDGES) + 1) -> DataFrame:
    """Each region group's fastest and slowest non-empty closed segment.
    With only one closed segment, it appears under both ends."""
    shared = segment_share(seg)
    closed = shared.where(F.col("bucket_order") <= closed_orders)
    by_group = Window.partitionBy("region_group")
    ends = closed.withColumn("first_order", F.min("bucket_order").over(by_group)).withColumn(
        "last_order", F.max("bucket_order").over(by_group)
    )
    ends = ends.withColumn(
        "ends",
        F.filter(
            F.array(
                F.when(F.col("bucket_order") == F.col("first_order"), F.lit("fastest")),
                F.when(F.col("bucket_order") == F.col("last_order"), F.lit("slowest")),
            ),
            lambda e: e.isNotNull(),
        ),
    )
    return ends.select(
        "region_group",
        F.explode("ends").alias("end"),
        "bucket",
        "n",
        "share",
        "avg_price",
        "avg_area_m2",
        "avg_price_per_m2",
    )


def region_summary(listings: DataFrame) -> DataFrame:
    """Listing count, removed count, means and lower medians per region group,
    open listings included."""
    return (
        listings.where(F.col("region_group").isNotNull())
        .groupBy("region_group")
        .agg(
            count_rows().alias("n"),
            removed_count().alias("removed"),
            mean("price").alias("avg_price"),
            mean("area_m2").alias("avg_area_m2"),
            mean_price_per_m2().alias("avg_price_per_m2"),
            lower_median("rooms").cast("int").alias("median_rooms"),
            lower_median("balconies").cast("int").alias("median_balconies"),
            mean("rooms").alias("avg_rooms"),
            mean("balconies").alias("avg_balconies"),
        )
    )


def region_ratio(summary: DataFrame, hub: str = "hub", periphery: str = "periphery") -> DataFrame:
    """Exactly one row: hub value ÷ periphery value for count and means."""
    def ratio(col: str):
        top = F.max(F.when(F.col("region_group") == hub, F.col(col)))
        bottom = F.max(F.when(F.col("region_group") == periphery, F.col(col)))
        return safe_ratio(top, bottom)

    return summary.agg(
        ratio("n").alias("count_ratio"),
        ratio("avg_price").alias("price_ratio"),
        ratio("avg_price_per_m2").alias("price_per_m2_ratio"),
        ratio("avg_area_m2").alias("area_ratio"),
    )


def layout_demand(listings: DataFrame) -> DataFrame:
    """Removed listings per region group, rooms and balconies (a null balcony
    count is its own group), ranked within the region group."""
    removed = filter_removed(listings).where(F.col("region_group").isNotNull())
    counts = removed.groupBy("region_group", "rooms", "balconies").agg(count_rows().alias("removed"))
    in_group = Window.partitionBy("region_group")
    return counts.select(
        "region_group",
        "rooms",
        "balconies",
        "removed",
        safe_ratio(F.col("removed"), F.sum("removed").over(in_group)).alias("share"),
        F.rank().over(in_group.orderBy(F.desc("removed"))).alias("demand_rank"),
    )


def room_segment_profile(listings: DataFrame) -> DataFrame:
    """Listings per region group and room count with share of the group,
    unit price, area and days to removal."""
    counts = (
        listings.where(F.col("region_group").isNotNull())
        .groupBy("region_group", "rooms")
        .agg(
            count_rows().alias("n"),
            mean_price_per_m2().alias("avg_price_per_m2"),
            mean("area_m2").alias("avg_area_m2"),
            removed_count().alias("removed"),
            mean_exposure().alias("avg_exposure_days"),
            lower_median("exposure_days").cast("int").alias("median_exposure_days"),
        )
    )
    return counts.select(
        "region_group",
        "rooms",
        "n",
        safe_ratio(F.col("n"), F.sum("n").over(Window.partitionBy("region_group"))).alias("share"),
        "avg_price_per_m2",
        "avg_area_m2",
        "removed",
        "avg_exposure_days",
        "median_exposure_days",
    )
