"""Approximate aggregates with bounded memory per group.

Both use mergeable sketches, so Spark aggregates them partially in every
task and merges one sketch per group and task after the shuffle: memory
does not grow with the number of rows in a group, which keeps the hub (most
listings) as cheap as a small village.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.aggregates import count_rows
from estatelens.operators.derive import price_per_m2

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_price_per_m2_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of price per m² per settlement.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the exact rank; the default keeps that at 0.01 % of
    the settlement's listings."""
    priced = listings.select("settlement", price_per_m2().alias("price_per_m2")).where(
        F.col("settlement").isNotNull() & F.col("price_per_m2").isNotNull()
    )
    per = priced.groupBy("settlement").agg(
        count_rows().alias("n"),
        F.percentile_approx("price_per_m2", list(QUANTILES), accuracy).alias("q"),
    )
    return per.select(
        "settlement",
        "n",
        *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)],
    )


def approx_distinct_flats(listings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct flats and distinct agencies per settlement and publication
    year, estimated with HyperLogLog sketches (``hll_sketch_agg``).

    With ``lg_config_k = 12`` the relative standard error is about 1.6 %;
    small counts stay exact because the sketch keeps an exact list of hashed
    coupons until it fills. Null agencies are not counted."""
    keyed = listings.where(F.col("settlement").isNotNull()).withColumn("year", F.year("published_date"))
    return keyed.groupBy("settlement", "year").agg(
        count_rows().alias("listings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("flat_id", lg_config_k)).alias("flats"),
        F.hll_sketch_estimate(F.hll_sketch_agg("agency_id", lg_config_k)).alias("agencies"),
    )
