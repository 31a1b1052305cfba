"""Per-listing derived columns and filters.

All of these are projections or filters: they add no shuffle and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import calendar_part, month_label, safe_ratio, season_label

# Inclusive upper edges of the closed exposure buckets, in days.
DEFAULT_EDGES = (30, 90, 180)

OPEN_BUCKET = "open"

# Year windows of the seasonal counts: publications and removals each have
# their own inclusive window and are divided by that window's length.
PUBLISHED_YEARS = (2015, 2018)
REMOVED_YEARS = (2016, 2018)

EVENT_PUBLISHED = "published"
EVENT_REMOVED = "removed"


def with_region_group(df: DataFrame, place_col: str = "place_id", hub_place_id: int = 1) -> DataFrame:
    """Label each row ``hub`` (the main city) or ``periphery`` (any other
    known place); null when the place is unknown."""
    place = F.col(place_col)
    return df.withColumn(
        "region_group",
        F.when(place == hub_place_id, "hub").when(place.isNotNull(), "periphery"),
    )


def price_per_m2(price: str = "price", area: str = "area_m2") -> Column:
    """A listing's own price per m², null unless both values are present."""
    return safe_ratio(price, area)


def with_price_per_m2(df: DataFrame) -> DataFrame:
    return df.withColumn("price_per_m2", price_per_m2())


def removal_date(published: str = "published_date", exposure: str = "exposure_days") -> Column:
    """Publication date plus exposure days; null while the listing is open."""
    return F.date_add(F.col(published), F.col(exposure).cast("int"))


def date_order(date: str | Column, listing: str | Column = "listing_id") -> Column:
    """Order of listings by a date, then by id, as one exact number: a fixed-width
    key lets ``min_by`` and ``max_by`` run as hash aggregates."""
    day = F.datediff(date, F.lit("0001-01-01").cast("date")).cast("decimal(38,0)")
    number = F.col(listing) if isinstance(listing, str) else listing
    return (day * F.expr("cast(18446744073709551616 as decimal(20,0))") + number).cast("decimal(38,0)")


def with_removal(df: DataFrame) -> DataFrame:
    """Add ``removed_date`` and ``is_removed``."""
    return df.withColumn("removed_date", removal_date()).withColumn(
        "is_removed", F.col("exposure_days").isNotNull()
    )


def with_exposure_days(df: DataFrame, removed_col: str = "removed_date") -> DataFrame:
    """Inverse of :func:`with_removal`, for feeds that store a removal date."""
    return df.withColumn("exposure_days", F.datediff(F.col(removed_col), F.col("published_date")))


def bucket_labels(edges: tuple[int, ...] = DEFAULT_EDGES) -> list[str]:
    """Bucket labels for the given edges, fastest first, then ``open``."""
    labels, low = [], 0
    for edge in edges:
        labels.append(f"{low}-{edge}")
        low = edge + 1
    labels.append(f"{low}+")
    labels.append(OPEN_BUCKET)
    return labels


def exposure_bucket_order(exposure: str = "exposure_days", edges: tuple[int, ...] = DEFAULT_EDGES) -> Column:
    """Bucket order 1 (fastest) to ``len(edges) + 1`` (slowest closed), and
    ``len(edges) + 2`` for open listings."""
    e = F.col(exposure)
    expr = F.when(e.isNull(), len(edges) + 2)
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(e <= edge, i)
    return expr.otherwise(len(edges) + 1)


def with_exposure_bucket(df: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """Add ``bucket_order`` and its label ``bucket``."""
    labels = F.array(*[F.lit(label) for label in bucket_labels(edges)])
    return df.withColumn("bucket_order", exposure_bucket_order(edges=edges)).withColumn(
        "bucket", F.element_at(labels, F.col("bucket_order"))
    )


def with_calendar(df: DataFrame, date_col: str = "published_date") -> DataFrame:
    """Add year, month and season of a date column."""
    return (
        df.withColumn("year", calendar_part(date_col, "year"))
        .withColumn("month", calendar_part(date_col, "month"))
        .withColumn("season", season_label("month"))
    )


def with_month_names(df: DataFrame, month_col: str = "month") -> DataFrame:
    return df.withColumn("month_en", month_label(month_col, "en")).withColumn(
        "month_ru", month_label(month_col, "ru")
    )


def listing_features(listings: DataFrame, edges: tuple[int, ...] = DEFAULT_EDGES) -> DataFrame:
    """The derived columns every report uses, one row per listing."""
    df = with_price_per_m2(listings)
    df = with_removal(df)
    df = with_exposure_bucket(df, edges)
    return with_calendar(df)


def listing_events(listings: DataFrame, keep: tuple[str, ...] = (), with_measures: bool = True) -> DataFrame:
    """One row per publication and per removal of each listing.

    Each event carries the listing's price per m² and area as doubles
    (unless ``with_measures`` is off, for counts that need dates only).
    Implemented as a two-way ``explode`` (a generator with no shuffle)
    followed by dropping removals of open listings.
    """
    events = F.array(
        F.struct(F.lit(EVENT_PUBLISHED).alias("event"), F.col("published_date").alias("event_date")),
        F.struct(F.lit(EVENT_REMOVED).alias("event"), removal_date().alias("event_date")),
    )
    measures = ["price_per_m2", "area_m2"] if with_measures else []
    measure_cols = (
        [price_per_m2().alias("price_per_m2"), F.col("area_m2").cast("double").alias("area_m2")]
        if with_measures
        else []
    )
    return (
        listings.select("listing_id", F.explode(events).alias("e"), *measure_cols, *keep)
        .where(F.col("e.event_date").isNotNull())
        .select(
            "listing_id",
            F.col("e.event").alias("event"),
            F.col("e.event_date").alias("event_date"),
            F.month("e.event_date").alias("month"),
            *measures,
            *keep,
        )
    )


def year_window(date_col: str | Column, years: tuple[int, int]) -> Column:
    """Inclusive calendar-year range as a date range, which Parquet scans can
    use for row-group pruning (``year(d) BETWEEN`` cannot)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    first, last = years
    return d.between(F.lit(dt.date(first, 1, 1)), F.lit(dt.date(last, 12, 31)))


def filter_years(
    events: DataFrame,
    published: tuple[int, int] = PUBLISHED_YEARS,
    removed: tuple[int, int] | None = REMOVED_YEARS,
) -> DataFrame:
    """Keep events inside their own kind's year window. The removal window
    defaults to the publication window when ``removed`` is None. Removals are
    never filtered by publication year: an older listing may close inside
    the window."""
    removed = removed or published
    keep = ((F.col("event") == EVENT_PUBLISHED) & year_window("event_date", published)) | (
        (F.col("event") == EVENT_REMOVED) & year_window("event_date", removed)
    )
    return events.where(keep)


def filter_region(df: DataFrame, group: str) -> DataFrame:
    return df.where(F.col("region_group") == group)


def filter_settlement_type(df: DataFrame, kinds: tuple[str, ...] = ("город",)) -> DataFrame:
    """Keep listings whose settlement kind is one of ``kinds`` (towns by
    default); listings of places with unknown kind are left out."""
    return df.where(F.col("settlement_kind").isin(*kinds))


def filter_removed(df: DataFrame) -> DataFrame:
    """Keep closed listings (removal is read as a sign of a sale)."""
    return df.where(F.col("exposure_days").isNotNull())


def window_years(years: tuple[int, int]) -> int:
    return years[1] - years[0] + 1
