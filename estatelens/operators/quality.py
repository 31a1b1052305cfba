"""Data quality: what cleaning rejects, repairs or collapses, and checks on
flats, place names and implausible unit prices.

Counting reports are one global aggregate (a single row of ``count_if``
columns, partially aggregated in every task) unpivoted to one row per
reason, so every reason appears even when nothing meets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import clean_place_name, safe_ratio
from estatelens.operators.derive import price_per_m2
from estatelens.session import materialize

ADVERT_REASONS = ("repeated_row", "null_published", "negative_exposure", "bad_price", "bad_area", "no_place")

FLAT_CHECKS = ("zero_area", "floor_above_total", "ceiling_over_10m", "parts_exceed_total", "no_place", "rooms_over_7")


def checked_adverts(adverts: DataFrame, flats: DataFrame) -> DataFrame:
    """One row per advert_id with what the checks need: its number of raw
    copies, the checked columns, and its flat's area and place. Copies are
    exact, so ``any_value`` loses nothing; the aggregate is partial, so hot copy
    groups collapse before the shuffle, and descriptions are not read."""
    columns = ["flat_id", "published_at", "exposure_days", "last_price"]
    per_advert = adverts.groupBy("advert_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in columns]
    )
    flat_part = flats.select(
        "flat_id", F.col("total_area").alias("flat_total_area"), F.col("place_id").alias("flat_place_id")
    )
    return per_advert.join(flat_part, "flat_id", "left")


def _reason_flags() -> dict[str, Column]:
    return {
        "null_published": F.col("published_at").isNull(),
        "negative_exposure": F.col("exposure_days") < 0,
        "bad_price": F.col("last_price").isNull() | (F.col("last_price") <= 0),
        "bad_area": F.col("flat_total_area").isNull() | (F.col("flat_total_area") <= 0),
        "no_place": F.col("flat_place_id").isNull(),
    }


def advert_issues(adverts: DataFrame, checked: DataFrame) -> DataFrame:
    """Quarantine rows: one per distinct advert and reason it meets, with the
    advert's raw columns; ``rows`` is the number of raw rows concerned (the
    extra copies for ``repeated_row``, otherwise 1).

    ``checked`` is the written result of :func:`checked_adverts`. The whole rows
    are fetched for adverts with a fault only. They are written before repeats
    are removed: so the join can be split where one advert has very many copies,
    and the copies collapse within each part."""
    issue = lambda name, rows: F.struct(F.lit(name).alias("reason"), rows.cast("long").alias("rows"))
    tagged = F.filter(
        F.array(
            F.when(F.col("copies") > 1, issue("repeated_row", F.col("copies") - 1)),
            *[F.when(cond, issue(name, F.lit(1))) for name, cond in _reason_flags().items()],
        ),
        lambda r: r.isNotNull(),
    )
    faults = checked.select(F.col("advert_id").alias("faulty_id"), tagged.alias("issues")).where(F.size("issues") > 0)
    faulty = materialize(adverts.join(faults, F.col("advert_id").eqNullSafe(F.col("faulty_id"))))
    return faulty.dropDuplicates(["advert_id"]).select(F.explode("issues").alias("issue"), *adverts.columns).select(
        "issue.reason", "issue.rows", *adverts.columns
    )


def listing_quality_report(checked: DataFrame) -> DataFrame:
    """All six reasons with their row count and share of distinct adverts,
    from the result of :func:`checked_adverts`."""
    flags = _reason_flags()
    totals = checked.agg(
        F.count(F.lit(1)).alias("distinct_adverts"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_row"),
        *[F.count_if(cond).alias(name) for name, cond in flags.items()],
    )
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows")) for r in ADVERT_REASONS])
    return totals.select("distinct_adverts", F.explode(rows).alias("r")).select(
        "r.reason", "r.rows", safe_ratio("r.rows", "distinct_adverts").alias("share")
    )


def flat_quality_checks(flats: DataFrame) -> DataFrame:
    """Six checks over all flats, each with its count and share of flats."""
    checks = {
        "zero_area": F.col("total_area") <= 0,
        "floor_above_total": F.col("floor") > F.col("floors_total"),
        "ceiling_over_10m": F.col("ceiling_height") > 10,
        "parts_exceed_total": (F.col("living_area") + F.col("kitchen_area")) > F.col("total_area"),
        "no_place": F.col("place_id").isNull(),
        "rooms_over_7": F.col("rooms") > 7,
    }
    totals = flats.agg(F.count(F.lit(1)).alias("all_flats"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("flats")) for n in FLAT_CHECKS])
    return totals.select("all_flats", F.explode(rows).alias("c")).select(
        "c.check", "c.flats", safe_ratio("c.flats", "all_flats").alias("share")
    )


def clean_place_names(places: DataFrame) -> DataFrame:
    """Each raw place with its cleaned name, the smallest place id sharing
    that name (the canonical id) and the number of ids sharing it."""
    named = places.select("place_id", clean_place_name("place_name").alias("clean_name"))
    same = Window.partitionBy("clean_name")
    return named.select(
        "place_id",
        "clean_name",
        F.min("place_id").over(same).alias("canonical_place_id"),
        F.count(F.lit(1)).over(same).alias("variants"),
    )


def price_per_m2_outliers(listings: DataFrame, fence: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Flag listings whose price per m² is implausible for their settlement.

    Fences are Tukey's far-out fences on the log of price per m², per
    settlement: outside ``[q1 - fence * iqr, q3 + fence * iqr]`` of the log
    values. Logs make a hundredfold-too-small price stand out however wide
    the settlement's range is. Quartiles come from ``percentile_approx``
    (bounded memory per group, partial aggregation), and the fences, one
    row per settlement of the fixed place table, are broadcast, so a settlement
    with most of the listings stays spread over all tasks. Listings with no
    settlement form one group of their own. Returns every listing that has a
    price per m², with its settlement's median and fences.
    """
    priced = listings.select(
        "listing_id",
        "settlement",
        F.coalesce("settlement", F.lit("")).alias("group_key"),
        price_per_m2().alias("price_per_m2"),
    ).where(F.col("price_per_m2") > 0)
    logs = priced.withColumn("log_ppm", F.log(F.col("price_per_m2")))
    stats = logs.groupBy("group_key").agg(
        F.percentile_approx("log_ppm", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.count(F.lit(1)).alias("group_listings"),
    )
    stats = stats.select(
        "group_key",
        "group_listings",
        F.exp(F.col("q")[1]).alias("settlement_median"),
        (F.col("q")[0] - fence * (F.col("q")[2] - F.col("q")[0])).alias("log_low"),
        (F.col("q")[2] + fence * (F.col("q")[2] - F.col("q")[0])).alias("log_high"),
    )
    flagged = logs.join(F.broadcast(stats), "group_key", "inner")
    return flagged.select(
        "listing_id",
        "settlement",
        "price_per_m2",
        "settlement_median",
        F.exp("log_low").alias("low_fence"),
        F.exp("log_high").alias("high_fence"),
        ((F.col("log_ppm") < F.col("log_low")) | (F.col("log_ppm") > F.col("log_high"))).alias("is_outlier"),
    )
