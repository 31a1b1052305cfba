"""Comparable flats: what the flats most like an open listing were last offered for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.derive import date_order, removal_date

LIKE = ["settlement", "rooms"]


def last_removals(listings: DataFrame) -> DataFrame:
    """Each flat's last removed listing with a price: the latest removal date,
    ties to the larger listing id.

    Only the columns wanted are shuffled, and of a flat advertised very often at
    most one row from each task. The flat comes last among the keys, so rows of one
    settlement lie together and compress well."""
    removed = listings.where("exposure_days is not null and price is not null")
    rows = removed.select("flat_id", *LIKE, "area_m2", removal_date().alias("removed_date"), F.col("listing_id").alias("comparable_id"), "price")
    latest = "row_number() over (partition by settlement, rooms, area_m2, flat_id order by removed_date desc, comparable_id desc)"
    return rows.withColumn("latest", F.expr(latest)).where("latest = 1").drop("latest")


def comparable_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For every open listing, the ``k`` flats of the same settlement and room
    count with the smallest difference in area among those already removed;
    ties to the later removal, then to the larger listing id.

    Listings and removed flats are never paired. Of the flats with exactly one
    area, only the best ``k + 1`` can be wanted (one of them may be the listing's
    own flat), so each settlement, room count and area becomes one row. The
    nearest areas are then looked up among these rows: ``k + 1`` up and down
    suffice, as each holds a flat. The lists are joined back to the listings.
    Areas have two decimals, which bounds the rows that one task orders.
    Listings without settlement or area take no part.
    """
    known = listings.where("settlement is not null and area_m2 is not null")
    flat = F.struct("area_m2", "removed_date", "comparable_id", "flat_id", "price")
    best = (
        last_removals(known)
        .withColumn("place", F.expr("row_number() over (partition by settlement, rooms, area_m2 order by removed_date desc, comparable_id desc)"))
        .where(F.col("place") <= k + 1)
        .groupBy(*LIKE, "area_m2").agg(F.collect_list(flat).alias("flats"), F.lit(False).alias("asked"))
    )
    opened = known.where("exposure_days is null")
    asked = opened.select(*LIKE, "area_m2").distinct().withColumn("flats", F.lit(None)).withColumn("asked", F.lit(True))
    areas = best.unionByName(asked).groupBy(*LIKE, "area_m2").agg(
        F.first("flats", ignorenulls=True).alias("flats"), F.max("asked").alias("asked")
    )
    by_area = "ignore nulls over (partition by settlement, rooms order by area_m2)"
    steps = [F.expr(f"{way}(flats, {n}) {by_area}") for way in ("lag", "lead") for n in range(1, k + 2)]
    area = F.col("area_m2")
    near = F.filter(F.array("flats", *steps), lambda rows: rows.isNotNull())
    # By difference in area, then from the latest removal and the largest id on.
    ranked = F.transform(F.flatten(near), lambda f: F.struct(
        F.abs(f["area_m2"] - area).alias("apart"), (-date_order(f["removed_date"], f["comparable_id"])).alias("since"), f.alias("flat"),
    ))
    lists = areas.withColumn("near", F.transform(F.slice(F.array_sort(ranked), 1, k + 1), lambda x: x["flat"])).where("asked").select(*LIKE, "area_m2", "near")
    others = F.slice(F.filter("near", lambda x: ~x["flat_id"].eqNullSafe(F.col("flat_id"))), 1, k)
    return (
        opened.select("listing_id", "flat_id", *LIKE, "area_m2")
        .join(lists, [*LIKE, "area_m2"])
        .select("listing_id", F.posexplode(others).alias("at", "found"))
        .select("listing_id", (F.col("at") + 1).alias("pos"), *[f"found.{c}" for c in ("comparable_id", "area_m2", "price", "removed_date")])
    )
