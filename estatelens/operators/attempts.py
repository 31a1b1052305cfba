"""Attempts to sell a flat: successive adverts joined into one time on market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.aggregates import count_rows
from estatelens.operators.derive import removal_date

#: Stands for the removal of a listing that is still open.
NEVER = "9999-12-31"


def sale_attempts(listings: DataFrame, pause: int = 30) -> DataFrame:
    """One row per flat and attempt. An attempt starts with a flat's first
    listing and wherever all earlier ones were removed more than ``pause`` days
    before; adverts may overlap, so the latest removal so far decides.

    Listings published on one day always share an attempt, because none of them
    is removed before that day. They are combined first, which leaves at most one
    row per flat and calendar day to put in order.
    """
    never = F.lit(NEVER).cast("date")
    days = listings.groupBy("flat_id", "published_date").agg(
        count_rows().alias("listings"),
        F.max(F.coalesce(removal_date(), never)).alias("removed"),
        F.min_by("price", "listing_id").alias("first_price"),
        F.max_by("price", "listing_id").alias("last_price"),
    )
    by_day = Window.partitionBy("flat_id").orderBy("published_date")
    removed_before = F.max("removed").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = removed_before.isNull() | (F.datediff("published_date", removed_before) > pause)
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("attempt", F.sum("starts").over(by_day).cast("int"))
    attempts = numbered.groupBy("flat_id", "attempt").agg(
        F.sum("listings").alias("listings"),
        F.min("published_date").alias("first_published"),
        F.max("removed").alias("removed"),
        F.min_by("first_price", "published_date").alias("first_price"),
        F.max_by("last_price", "published_date").alias("last_price"),
    )
    closed = F.when(F.col("removed") < never, F.col("removed"))
    return attempts.select(
        "flat_id", "attempt", "listings", "first_published", closed.alias("removed_date"),
        F.datediff(closed, "first_published").alias("days_on_market"), "first_price", "last_price",
    )
