"""The three task tables and the conclusions table.

Each report is one logical plan over the listings table: a scan, per-row
projections, one partially-aggregated shuffle, and a few window or top-k
steps over at most a few dozen aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators import seasonality, segments, settlements
from estatelens.operators.derive import DEFAULT_EDGES, PUBLISHED_YEARS, REMOVED_YEARS, window_years

TIME_ON_MARKET_COLUMNS = [
    "region_group", "bucket_order", "bucket", "n", "share", "avg_price", "avg_area_m2",
    "avg_price_per_m2", "median_rooms", "median_balconies",
]


def time_on_market_report(listings: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """Task 1: listings per region group and exposure bucket, with the share
    of all listings, mean price, area and price per m², and the typical
    (lower median) rooms and balconies."""
    seg = segments.segment_measures(listings, edges)
    return segments.segment_share(seg).select(*TIME_ON_MARKET_COLUMNS)


def seasonality_report(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] | None = REMOVED_YEARS,
) -> DataFrame:
    """Task 2: per calendar month, publications and removals (each inside its
    own year window), per-year averages, ranks, and mean price per m² and
    area of the month's publications. One conditional aggregate over the
    unpivoted events, so the listings are scanned once."""
    removed = removed or published
    monthly = seasonality.monthly_event_measures(listings, published, removed)
    everything = Window.partitionBy()
    return monthly.select(
        "month",
        "published",
        "removed",
        (F.col("published") / F.lit(float(window_years(published)))).alias("published_per_year"),
        (F.col("removed") / F.lit(float(window_years(removed)))).alias("removed_per_year"),
        F.rank().over(everything.orderBy(F.desc("published"))).alias("published_rank"),
        F.rank().over(everything.orderBy(F.desc("removed"))).alias("removed_rank"),
        "avg_price_per_m2",
        "avg_area_m2",
    )


def settlement_report(listings: DataFrame, n: int = 10, min_listings: int = 1) -> DataFrame:
    """Task 3: the ``n`` periphery settlements with most listings, with the
    removed count and share, mean price per m², area and days to removal."""
    stl = settlements.settlement_measures(listings)
    top = settlements.top_settlements(stl, n, min_listings, keep_measures=True)
    return top.select(
        "settlement",
        "n",
        "removed",
        "removed_pct",
        "avg_price_per_m2",
        "avg_area_m2",
        "avg_exposure_days",
    )


def _metrics(*columns: str) -> Column:
    """Columns as an array of (metric, value)."""
    return F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in columns])


def market_entry_summary(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] | None = REMOVED_YEARS,
    k_months: int = 3,
    n_settlements: int = 10,
    k_settlements: int = 5,
) -> DataFrame:
    """Conclusions as ``(topic, choice, metric, value)`` rows: the fastest
    segment per region group with its rooms, area and price, hub-to-periphery
    ratios, how far monthly means of price and area lie apart, months to enter the
    market (peaks shared by publications and removals), and the most
    attractive settlements."""
    seg = segments.segment_measures(listings)
    fastest = (
        segments.extreme_segments(seg)
        .where(F.col("end") == "fastest")
        .select("region_group", "bucket", "share")
        .join(seg.select("region_group", "bucket", "median_rooms", "avg_area_m2", "avg_price"), ["region_group", "bucket"])
        .select(
            F.lit("fastest_segment").alias("topic"),
            F.concat_ws(" ", "region_group", "bucket").alias("choice"),
            F.explode(_metrics("share", "median_rooms", "avg_area_m2", "avg_price")).alias("m"),
        )
        .select("topic", "choice", "m.metric", "m.value")
    )
    ratio = segments.region_ratio(segments.region_summary(listings))
    ratios = ratio.select(
        F.lit("hub_vs_periphery").alias("topic"),
        F.lit("hub").alias("choice"),
        F.explode(_metrics("count_ratio", "price_ratio", "price_per_m2_ratio", "area_ratio")).alias("m"),
    ).select("topic", "choice", "m.metric", "m.value")
    counts = seasonality.monthly_counts(listings, published, removed or published)
    months = seasonality.shared_peak_months(counts, k_months).select(
        F.lit("entry_month").alias("topic"),
        F.col("month").cast("string").alias("choice"),
        F.lit("month").alias("metric"),
        F.col("month").cast("double").alias("value"),
    )
    stl = settlements.settlement_measures(listings)
    shortlist = settlements.top_settlements(stl, n_settlements, keep_measures=True)
    best = settlements.attractive_settlements(settlements.settlement_ranks(shortlist), k_settlements).select(
        F.lit("attractive_settlement").alias("topic"),
        F.col("settlement").alias("choice"),
        F.lit("rank_sum").alias("metric"),
        F.col("rank_sum").cast("double").alias("value"),
    )
    monthly = seasonality.monthly_price_area(listings, published)
    season = seasonality.month_metric_spread(monthly).select(
        F.lit("season_matters").alias("topic"), F.col("metric").alias("choice"), F.explode(_metrics("spread", "ratio")).alias("m")
    ).select("topic", "choice", "m.metric", "m.value")
    return fastest.unionByName(ratios).unionByName(months).unionByName(season).unionByName(best)

