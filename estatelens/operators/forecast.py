"""Forecast of monthly publications and removals from their growth and seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.aggregates import count_rows
from estatelens.operators.derive import EVENT_PUBLISHED, EVENT_REMOVED, listing_events

#: Years that the seasons and the growth are taken from.
YEARS = 3


def activity_forecast(listings: DataFrame, exported: dt.date) -> DataFrame:
    """Expected events per month for the year after ``exported``, and for the year
    before it as a check, forecast from what was known when that year began.

    The year is expected to add as many events as the year before it added. Each
    month gets its mean share of the last ``YEARS`` years, which evens out chance.
    Years without events are left out, and without two years there is no growth.
    Everything after the monthly counts runs on a few dozen rows.
    """
    events = listing_events(listings, with_measures=False)
    counts = events.groupBy("event", F.trunc("event_date", "month").alias("month")).agg(count_rows().alias("n"))
    spark = listings.sparkSession
    start = F.lit(exported.replace(day=1))
    months = spark.range(24).select(
        F.add_months(start, (F.col("id") - 12).cast("int")).alias("month"),
        F.add_months(start, F.when(F.col("id") < 12, -12).otherwise(0)).alias("known_until"),
        F.explode(F.array(F.lit(EVENT_PUBLISHED), F.lit(EVENT_REMOVED))).alias("event"),
    )
    back = months.select("*", F.explode(F.sequence(F.lit(1), F.lit(YEARS))).alias("years"))
    back = back.withColumn("earlier", F.add_months("month", -12 * F.col("years")))
    past = back.join(counts.select("event", F.col("month").alias("earlier"), "n"), ["event", "earlier"], "left").fillna(0, ["n"])
    of_year = F.sum("n").over(Window.partitionBy("event", "known_until", "years"))
    year = lambda k: F.max(F.when(F.col("years") == k, F.col("total")))
    shares = past.withColumn("total", of_year).groupBy("event", "month", "known_until").agg(
        F.avg(safe_ratio("n", "total")).alias("share"), year(1).alias("last"), year(2).alias("before")
    )
    year_ahead = F.greatest(F.lit(0), F.when(F.col("before") > 0, 2 * F.col("last") - F.col("before")).otherwise(F.col("last")))
    actual = F.when(F.col("month") < start, F.coalesce("n", F.lit(0).cast("long")))
    return shares.join(counts, ["event", "month"], "left").select(
        "event", "month", F.coalesce(year_ahead * F.col("share"), F.lit(0.0)).alias("forecast"), actual.alias("actual")
    )
