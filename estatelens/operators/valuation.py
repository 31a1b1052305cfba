"""Asking prices learned from removed listings, to value the open ones.

The logarithm of the price per m² is explained by the flat's own features and
by the level of its settlement. Features are compared within settlements, so
that a dear settlement with small flats doesn't make small flats look dear.
What they leave unexplained gives each settlement's level; few listings move
it little from the level of the region group.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.derive import price_per_m2
from estatelens.session import materialize

FEATURES = ["log_area", "log_area_squared", "rooms", "first_floor", "last_floor", "year"]
#: A settlement's own level weighs as much as that of its region group once it has so many listings.
EVEN_AT = 5
#: A listing so far from its group's typical level (as a logarithm) has a mistyped price and counts at this distance.
FARTHEST = 1.5


def with_features(listings: DataFrame) -> DataFrame:
    log_area = F.ln(F.col("area_m2").cast("double"))
    flag = lambda cond: F.coalesce(cond, F.lit(False)).cast("double")
    return listings.withColumns({
        "log_area": log_area, "log_area_squared": log_area * log_area,
        "rooms": F.coalesce(F.col("rooms").cast("double"), F.lit(1.0)),
        "first_floor": flag(F.col("floor") == 1), "last_floor": flag(F.col("floor") == F.col("floors_total")),
        "year": F.datediff("published_date", F.lit("2015-01-01").cast("date")) / 365.25,
        "level": F.ln(price_per_m2()),
    })


def feature_prices(learned: DataFrame) -> list[float]:
    """What each feature adds to the level, from differences within settlements."""
    columns = [*FEATURES, "level"]
    means = learned.groupBy("settlement").agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    # One row per settlement of the fixed table of places.
    within = learned.join(F.broadcast(means), "settlement").select(
        *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in FEATURES],
        F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.col("level") - F.col("mean_level"))).alias("level"),
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(within)
    model = LinearRegression(featuresCol="features", labelCol="level", fitIntercept=False, regParam=1e-6, solver="normal")
    return [float(c) for c in model.fit(rows).coefficients]


def value_open_listings(listings: DataFrame) -> DataFrame:
    """An estimated price for every open listing, and how far its own price lies
    from it in percent.

    ``listings`` has the columns ``floor`` and ``floors_total`` besides those of
    the listings table. Only removed listings with a price are learned from.
    A settlement without any takes the level of its region group, and a region
    group without any that of all listings. With nothing to learn from, the
    estimates are null. Listings without region group or area take no part.
    """
    known = with_features(listings.where("region_group is not null and area_m2 is not null"))
    learned = materialize(
        known.where("exposure_days is not null and price is not null").select("region_group", "settlement", "level", *FEATURES)
    )
    weights = feature_prices(learned) if learned.take(1) else [0.0] * len(FEATURES)
    explained = sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(0.0))
    left = learned.select("region_group", "settlement", (F.col("level") - explained).alias("rest"))
    middle = F.percentile_approx("rest", 0.5, 10_000)
    regions = left.groupBy("region_group").agg(middle.alias("region_level"))
    overall = left.agg(middle.alias("overall_level"))
    places = left.groupBy("region_group", "settlement").agg(middle.alias("own_level"), F.count("*").alias("n"))
    share = F.col("n") / (F.col("n") + EVEN_AT)
    base = F.coalesce("region_level", overall.scalar())
    level = F.coalesce(share * F.col("own_level") + (1 - share) * base, base)
    estimate = F.exp(level + explained) * F.col("area_m2").cast("double")
    return (
        known.where("exposure_days is null")
        .join(F.broadcast(regions), "region_group", "left")
        .join(F.broadcast(places), ["region_group", "settlement"], "left")
        .select("listing_id", "price", estimate.alias("estimated_price"))
        .withColumn("gap_pct", 100 * safe_ratio(F.col("price").cast("double") - F.col("estimated_price"), F.col("estimated_price")))
    )
