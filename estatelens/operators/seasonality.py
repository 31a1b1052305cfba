"""Seasonality: publications, removals, prices and areas by calendar month.

Monthly tables have at most 12 rows (or one per month of the span), so
ranks and top-k after the first aggregate run on tiny inputs. The raw side
is always one scan with a partially-aggregated exchange keyed by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import round_ratio, safe_ratio, season_label
from estatelens.operators.aggregates import count_rows, exact_sum, mean
from estatelens.operators.derive import (
    EVENT_PUBLISHED,
    EVENT_REMOVED,
    PUBLISHED_YEARS,
    REMOVED_YEARS,
    filter_years,
    listing_events,
    price_per_m2,
    removal_date,
    window_years,
    year_window,
)
from estatelens.operators.ranking import extremes, metric_spread, top_k_per_group

def _everything() -> Window:
    """A window over all rows; used only on small aggregated tables."""
    return Window.partitionBy()


def monthly_publications(listings: DataFrame, years: tuple[int, int] = PUBLISHED_YEARS) -> DataFrame:
    """Publications per calendar month, pooled over the years of the window."""
    return (
        listings.where(year_window("published_date", years))
        .groupBy(F.month("published_date").alias("month"))
        .agg(count_rows().alias("published"))
    )


def monthly_removals(listings: DataFrame, years: tuple[int, int] = REMOVED_YEARS) -> DataFrame:
    """Removals per calendar month of removal, whatever the publication year."""
    removed = listings.select(removal_date().alias("removed_date")).where(
        year_window("removed_date", years)
    )
    return removed.groupBy(F.month("removed_date").alias("month")).agg(count_rows().alias("removed"))


def monthly_counts(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] = REMOVED_YEARS,
) -> DataFrame:
    """Both monthly series side by side from one scan: a month present in
    either series gets a row, and the missing side counts 0."""
    ev = filter_years(listing_events(listings, with_measures=False), published, removed)
    return ev.groupBy("month").agg(
        F.count_if(F.col("event") == EVENT_PUBLISHED).alias("published"),
        F.count_if(F.col("event") == EVENT_REMOVED).alias("removed"),
    )


def monthly_event_measures(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] = REMOVED_YEARS,
) -> DataFrame:
    """Counts of both series plus the mean price per m² and area of each
    month's counted publications, in one conditional aggregate."""
    ev = filter_years(listing_events(listings), published, removed)
    is_pub = F.col("event") == EVENT_PUBLISHED
    return ev.groupBy("month").agg(
        F.count_if(is_pub).alias("published"),
        F.count_if(F.col("event") == EVENT_REMOVED).alias("removed"),
        mean(F.when(is_pub, F.col("price_per_m2"))).alias("avg_price_per_m2"),
        mean(F.when(is_pub, F.col("area_m2"))).alias("avg_area_m2"),
    )


def align_months(published: DataFrame, removed: DataFrame) -> DataFrame:
    """Join two separately computed monthly series; a missing count is 0.

    Both inputs have at most 12 rows. When both series come from the same
    listings, :func:`monthly_counts` gives the same table from one scan."""
    joined = published.join(removed, "month", "full")
    return joined.select(
        "month",
        F.coalesce("published", F.lit(0)).cast("long").alias("published"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
    ).withColumn("diff", F.col("published") - F.col("removed"))


def month_ranks(counts: DataFrame) -> DataFrame:
    """Rank months by publications and by removals (ties share the lowest
    rank, the next rank skips)."""
    return counts.select(
        "month",
        "published",
        "removed",
        F.rank().over(_everything().orderBy(F.desc("published"))).alias("published_rank"),
        F.rank().over(_everything().orderBy(F.desc("removed"))).alias("removed_rank"),
    )


def _event_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a side-by-side monthly table to (event, month, n), dropping
    months where a series has no events."""
    return (
        counts.select(
            "month",
            F.explode(
                F.array(
                    F.struct(F.lit(EVENT_PUBLISHED).alias("event"), F.col("published").alias("n")),
                    F.struct(F.lit(EVENT_REMOVED).alias("event"), F.col("removed").alias("n")),
                )
            ).alias("e"),
        )
        .select(F.col("e.event").alias("event"), "month", F.col("e.n").alias("n"))
        .where(F.col("n") > 0)
    )


def peak_months(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest months per event kind; ties go to the smaller month."""
    return top_k_per_group(
        _event_counts(counts), ["event"], [F.desc("n"), F.asc("month")], k
    ).select("event", "pos", "month", "n")


def shared_peak_months(counts: DataFrame, k: int = 3) -> DataFrame:
    """Months among the top ``k`` of both series (a semi join via intersect)."""
    peaks = peak_months(counts, k)
    pub = peaks.where(F.col("event") == EVENT_PUBLISHED).select("month")
    rem = peaks.where(F.col("event") == EVENT_REMOVED).select("month")
    return pub.intersect(rem)


def exclusive_peak_months(counts: DataFrame, k: int = 3) -> DataFrame:
    """Months among the top ``k`` of exactly one series, tagged by series."""
    peaks = peak_months(counts, k)
    pub = peaks.where(F.col("event") == EVENT_PUBLISHED).select("month")
    rem = peaks.where(F.col("event") == EVENT_REMOVED).select("month")
    return (
        pub.subtract(rem).select(F.lit(EVENT_PUBLISHED).alias("event"), "month")
        .unionByName(rem.subtract(pub).select(F.lit(EVENT_REMOVED).alias("event"), "month"))
    )


def monthly_yearly_average(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] | None = REMOVED_YEARS,
) -> DataFrame:
    """Counts per event and month divided by that event's window length."""
    removed = removed or published
    ev = filter_years(listing_events(listings, with_measures=False), published, removed)
    counts = ev.groupBy("event", "month").agg(count_rows().alias("n"))
    years = F.when(F.col("event") == EVENT_PUBLISHED, window_years(published)).otherwise(
        window_years(removed)
    )
    return counts.select(
        "event",
        "month",
        "n",
        (F.col("n") / years.cast("double")).alias("per_year"),
        round_ratio("n", years).alias("per_year_rounded"),
    )


def monthly_price_area(listings: DataFrame, years: tuple[int, int] = PUBLISHED_YEARS) -> DataFrame:
    """Listings, mean price per m² and mean area by month of publication."""
    return (
        listings.where(year_window("published_date", years))
        .groupBy(F.month("published_date").alias("month"))
        .agg(
            count_rows().alias("n"),
            mean(price_per_m2()).alias("avg_price_per_m2"),
            mean("area_m2").alias("avg_area_m2"),
        )
    )


def season_profile(
    listings: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] | None = REMOVED_YEARS,
) -> DataFrame:
    """Events, mean price per m² and area per event kind and season, taken
    over the events themselves (not over monthly means)."""
    ev = filter_years(listing_events(listings), published, removed or published)
    return ev.groupBy("event", season_label("month").alias("season")).agg(
        count_rows().alias("n"),
        mean("price_per_m2").alias("avg_price_per_m2"),
        mean("area_m2").alias("avg_area_m2"),
    )


def like_for_like_season_prices(listings: DataFrame, years: tuple[int, int] = PUBLISHED_YEARS) -> DataFrame:
    """Price per m² per month of publication relative to the average: ``raw``
    over all listings, ``like_for_like`` over each listing's peers, which are the
    listings of the same settlement, room count and year.

    A mean over peers is the same for all listings of one settlement, room count,
    year and month, so these are combined first and no listing meets its peers."""
    priced = listings.where(year_window("published_date", years)).where("settlement is not null")
    priced = priced.withColumn("unit_price", price_per_m2()).where("unit_price is not null")
    peers = ["settlement", "rooms", F.year("published_date").alias("year")]
    cells = priced.groupBy(*peers, F.month("published_date").alias("month")).agg(
        count_rows().alias("n"), exact_sum("unit_price").alias("total")
    )
    of_peers = Window.partitionBy("settlement", "rooms", "year")
    peer_mean = safe_ratio(F.sum("total").over(of_peers), F.sum("n").over(of_peers))
    months = cells.withColumn("relative", F.col("total").cast("double") / peer_mean).groupBy("month").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), exact_sum("relative").alias("relative")
    )
    everywhere = _everything()
    overall = safe_ratio(F.sum("total").over(everywhere), F.sum("n").over(everywhere))
    return months.select(
        "month", "n", safe_ratio("relative", "n").alias("like_for_like"), (safe_ratio("total", "n") / overall).alias("raw")
    )


MONTH_METRICS = {"price_per_m2": "avg_price_per_m2", "area_m2": "avg_area_m2"}


def month_extremes(monthly: DataFrame, k: int = 3) -> DataFrame:
    """Highest and lowest ``k`` months by mean price per m² and by mean area."""
    return extremes(monthly, "month", MONTH_METRICS, k).select("metric", "end", "pos", "month", "value")


def month_metric_spread(monthly: DataFrame) -> DataFrame:
    """Min, max, range and max ÷ min of the monthly means."""
    return metric_spread(monthly, MONTH_METRICS)


def monthly_trend(listings: DataFrame, median_accuracy: int = 10_000) -> DataFrame:
    """Publications, removals and the lower median price per m² of the
    month's publications, per calendar year and month over the whole span."""
    from estatelens.operators.ranking import exact_lower_median

    from estatelens.session import materialize

    # Counts and the median's passes all read one narrow written copy of the
    # events instead of rebuilding the listings for each pass.
    ev = materialize(
        listing_events(listings)
        .select(F.year("event_date").alias("year"), "month", "event", "price_per_m2")
    )
    counts = ev.groupBy("year", "month").agg(
        F.count_if(F.col("event") == EVENT_PUBLISHED).alias("published"),
        F.count_if(F.col("event") == EVENT_REMOVED).alias("removed"),
    )
    pubs = ev.where(F.col("event") == EVENT_PUBLISHED)
    medians = exact_lower_median(
        pubs, ["year", "month"], "price_per_m2", median_accuracy, write_input=False
    ).withColumnRenamed("lower_median", "median_price_per_m2")
    return counts.join(medians, ["year", "month"], "left").select(
        "year", "month", "published", "removed", "median_price_per_m2"
    )


def open_stock_by_month(
    listings: DataFrame,
    first_month_end: dt.date = dt.date(2014, 11, 30),
    last_month_end: dt.date = dt.date(2019, 4, 30),
    groups: tuple[str, ...] = ("hub", "periphery"),
) -> DataFrame:
    """Open listings at each month end, per region group, zeros included.

    Each listing contributes +1 at the end of its publication month and -1
    at the end of its removal month; the stock is the running sum of those
    deltas. The deltas are pre-aggregated to one row per group and month end
    (a few hundred rows) before any window runs, and changes before the
    first month end are folded into it, so no listing is paired with a
    calendar row.
    """
    start, end = F.lit(first_month_end), F.lit(last_month_end)
    keyed = listings.where(F.col("region_group").isNotNull()).select(
        "region_group",
        F.explode(
            F.array(
                F.struct(F.last_day("published_date").alias("month_end"), F.lit(1).alias("delta")),
                F.struct(F.last_day(removal_date()).alias("month_end"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    )
    deltas = (
        keyed.where(F.col("d.month_end").isNotNull() & (F.col("d.month_end") <= end))
        .select(
            "region_group",
            F.greatest(F.col("d.month_end"), start).alias("month_end"),
            F.col("d.delta").alias("delta"),
        )
        .groupBy("region_group", "month_end")
        .agg(F.sum("delta").cast("long").alias("delta"))
    )
    spark = listings.sparkSession
    months = F.sequence(
        F.lit(first_month_end.replace(day=1)), F.lit(last_month_end.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(g) for g in groups])).alias("region_group"))
        .select("region_group", F.explode(months).alias("month_start"))
        .select("region_group", F.last_day("month_start").alias("month_end"))
    )
    running = Window.partitionBy("region_group").orderBy("month_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(deltas, ["region_group", "month_end"], "left")
        .select(
            "month_end",
            "region_group",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("open_listings"),
        )
    )

