"""Does lowering the asking price help? Listings just cut against like ones that weren't."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.aggregates import count_rows
from estatelens.operators.feed import first_price_cuts

LIKE = ["region_group", "rooms"]


def price_cut_effect(changes: DataFrame, listings: DataFrame, since: dt.date, exported: dt.date, days: int = 30) -> DataFrame:
    """Share of listings removed within ``days`` of their first price cut, next to
    that of their peers: listings of the same region group and room count that were
    open at the same age and not cut by then.

    A listing is a peer from age 0 up to the day before its removal, its own cut, or
    the last age that was observed for ``days`` more. So it adds one where that
    stretch starts and takes one away behind its end; running sums over the ages
    count the peers of every age without pairing any listings.
    """
    cuts = first_price_cuts(changes).select(F.col("advert_id").alias("listing_id"), F.to_date("first_cut_at").alias("cut_date"))
    rows = listings.where("region_group is not null and rooms is not null").where(F.col("published_date") >= F.lit(since))
    rows = rows.join(cuts, "listing_id", "left").withColumn("age", F.datediff("cut_date", "published_date"))
    # The last age at which the listing was open and its next days were observed.
    last = F.least(F.col("exposure_days") - 1, F.datediff(F.lit(exported), "published_date") - days - 1)
    rows = rows.withColumn("last", last).select(*LIKE, "exposure_days", "age", "last")
    until = F.least("last", F.col("age") - 1)
    soon = F.when(F.col("exposure_days") > days, F.col("exposure_days") - days).when(F.col("exposure_days") >= 0, 0)  # from this age on, the removal is near
    step = lambda age, peers, removed: F.struct(age.cast("int").alias("age"), F.lit(peers).alias("peers"), F.lit(removed).alias("removed"))
    steps = F.concat(
        F.array(step(F.lit(0), 1, 0), step(until + 1, -1, 0)),
        F.when(soon <= until, F.array(step(soon, 0, 1), step(until + 1, 0, -1))).otherwise(F.array().cast("array<struct<age:int,peers:int,removed:int>>")),
    )
    changes_by_age = rows.where(until >= 0).select(*LIKE, F.explode(steps).alias("step")).groupBy(*LIKE, "step.age").agg(
        F.sum("step.peers").alias("peers"), F.sum("step.removed").alias("peers_removed"), F.lit(0).cast("long").alias("cuts"), F.lit(0).cast("long").alias("removed")
    )
    cut = rows.where("age >= 0 and age <= last").groupBy(*LIKE, "age").agg(
        F.lit(0).cast("long").alias("peers"), F.lit(0).cast("long").alias("peers_removed"), count_rows().alias("cuts"),
        F.count_if(F.col("exposure_days") <= F.col("age") + days).alias("removed"),
    )
    ages = changes_by_age.unionByName(cut).groupBy(*LIKE, "age").agg(*[F.sum(c).alias(c) for c in ("peers", "peers_removed", "cuts", "removed")])
    up_to = Window.partitionBy(*LIKE).orderBy("age")
    counted = ages.select(
        *LIKE, "cuts", "removed", F.sum("peers").over(up_to).alias("peers"), F.sum("peers_removed").over(up_to).alias("peers_removed")
    ).where("cuts > 0 and peers > 0")
    expected = F.col("cuts") * safe_ratio("peers_removed", "peers")
    return counted.groupBy(*LIKE).agg(F.sum("cuts").alias("cuts"), F.sum("removed").alias("removed"), F.sum(expected.cast("decimal(38,12)")).alias("expected")).select(
        *LIKE, "cuts", safe_ratio("removed", "cuts").alias("removed_share"), safe_ratio("expected", "cuts").alias("peer_removed_share")
    )
