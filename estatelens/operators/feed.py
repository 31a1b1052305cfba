"""The advert change feed: price revisions and removals.

Feed rules: a ``change_id`` delivered again is an exact copy and counts
once; ``change_type`` is compared trimmed and case-insensitively. Per-advert
results use ``min_by``/``max_by`` on ``(changed_at, change_id)`` so the
outcome does not depend on arrival order, and all of them aggregate
partially before the shuffle on ``advert_id``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.aggregates import count_rows

PRICE = "price"
REMOVED = "removed"
OTHER = "other"

RECONCILIATION_CHECKS = ("unknown_advert", "removed_but_open", "removal_day_mismatch", "price_mismatch")


def change_kind(change_type: str = "change_type") -> Column:
    return F.lower(F.trim(F.col(change_type)))


def distinct_events(changes: DataFrame) -> DataFrame:
    """Each ``change_id`` once, with the normalised ``kind`` (``price``,
    ``removed`` or ``other``). The dedupe is a partial aggregate, so repeated
    deliveries collapse map-side. The kind is coded as a small integer
    before the dedupe, so every carried column has a fixed width and Spark
    dedupes with a hash aggregate instead of sorting the feed."""
    kind = change_kind()
    code = F.when(kind == PRICE, F.lit(1)).when(kind == REMOVED, F.lit(2)).otherwise(F.lit(0))
    coded = changes.select(
        "change_id", "advert_id", "changed_at", "received_at", "new_price", code.alias("kind_code")
    ).dropDuplicates(["change_id"])
    named = F.when(F.col("kind_code") == 1, F.lit(PRICE)).when(F.col("kind_code") == 2, F.lit(REMOVED))
    return coded.select("*", named.otherwise(F.lit(OTHER)).alias("kind")).drop("kind_code")


# Offsets that make both parts of the order key non-negative: microseconds
# between the years 1 and 9999 lie within 3 * 10**17 of 1970, and a long
# change id within 2**63 of zero. Null parts become 0 and sort first.
_TIME_OFFSET = Decimal(3 * 10**17)
_ID_OFFSET = Decimal(2**63 + 1)
_ID_SPAN = Decimal(2**64 + 2)


def event_order() -> Column:
    """Order of events within an advert: by ``changed_at``, then
    ``change_id``, nulls first in both, as one exact ``decimal(38,0)``.

    A single fixed-width key lets the per-advert ``min_by``/``max_by`` run as
    hash aggregates; a struct key would make Spark sort the feed instead."""
    dec = "decimal(38,0)"
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', changed_at)")
    time_part = F.coalesce(micros.cast(dec) + F.lit(_TIME_OFFSET).cast(dec), F.lit(0).cast(dec))
    id_part = F.coalesce(F.col("change_id").cast(dec) + F.lit(_ID_OFFSET).cast(dec), F.lit(0).cast(dec))
    return (time_part * F.lit(_ID_SPAN).cast(dec) + id_part).cast(dec)


def price_revision_summary(changes: DataFrame) -> DataFrame:
    """Per advert with price revisions: count, first and last revised price
    (ties to the smaller change id for first, larger for last), min, max and
    relative change in percent."""
    prices = distinct_events(changes).where(F.col("kind") == PRICE)
    per_advert = prices.groupBy("advert_id").agg(
        count_rows().alias("revisions"),
        F.min_by("new_price", event_order()).alias("first_price"),
        F.max_by("new_price", event_order()).alias("last_price"),
        F.min("new_price").alias("min_price"),
        F.max("new_price").alias("max_price"),
    )
    return per_advert.withColumn(
        "change_pct",
        F.try_divide(F.lit(100.0) * (F.col("last_price") - F.col("first_price")), F.col("first_price")),
    )


def earliest_removals(changes: DataFrame) -> DataFrame:
    """Per advert with a removal event: the earliest removal moment."""
    return (
        distinct_events(changes)
        .where(F.col("kind") == REMOVED)
        .groupBy("advert_id")
        .agg(F.min("changed_at").alias("removed_at"))
    )


def first_price_cuts(changes: DataFrame) -> DataFrame:
    """Per advert with a price cut: ``first_cut_at``, the moment of its
    earliest price event priced below the advert's preceding price event
    (events ordered by ``changed_at``, then ``change_id``).

    An advert's price events are cut into day chunks, which are contiguous
    in that order. ``lag`` runs inside each (advert, day) chunk, so one task
    orders at most one advert-day of events however much of the feed one
    advert holds. Each chunk reduces to its first and last price, first
    moment and earliest inner cut; a second ``lag`` over an advert's chunks,
    ordered by day, finds cuts across chunk borders. That window sees at
    most one row per calendar day of the feed for each advert.
    """
    prices = distinct_events(changes).where(F.col("kind") == PRICE).withColumn("day", F.to_date("changed_at"))
    in_chunk = Window.partitionBy("advert_id", "day").orderBy("changed_at", "change_id")
    marked = prices.withColumn("previous_price", F.lag("new_price").over(in_chunk))
    chunks = marked.groupBy("advert_id", "day").agg(
        F.min_by("new_price", event_order()).alias("first_price"),
        F.max_by("new_price", event_order()).alias("last_price"),
        F.min("changed_at").alias("first_at"),
        F.min(F.when(F.col("new_price") < F.col("previous_price"), F.col("changed_at"))).alias("inner_cut_at"),
    )
    by_day = Window.partitionBy("advert_id").orderBy("day")
    border_cut = F.when(F.col("first_price") < F.lag("last_price").over(by_day), F.col("first_at"))
    chunk_cut = F.least(F.col("inner_cut_at"), border_cut)
    return (
        chunks.select("advert_id", chunk_cut.alias("cut_at"))
        .groupBy("advert_id")
        .agg(F.min("cut_at").alias("first_cut_at"))
        .where(F.col("first_cut_at").isNotNull())
    )


def advert_price_history(changes: DataFrame) -> DataFrame:
    """Every price event with the period its price applied: until the advert's
    next price or removal event, in order of ``changed_at`` and ``change_id``.

    As in :func:`first_price_cuts`, one task orders at most one day of an
    advert. The last event of a day ends with the first one of the advert's next
    day that has any, which is looked up among one row per advert and day.
    """
    events = distinct_events(changes).where(F.col("kind") != OTHER).withColumn("day", F.to_date("changed_at"))
    in_chunk = Window.partitionBy("advert_id", "day").orderBy("changed_at", "change_id")
    opening = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.struct("changed_at", "kind")
    marked = events.select(
        "change_id", "advert_id", "day", "kind", "new_price", "changed_at",
        F.lead(event).over(in_chunk).alias("next"), F.first(event).over(opening).alias("opening"),
    )
    by_day = Window.partitionBy("advert_id").orderBy("day")
    closing = marked.where(F.col("next").isNull()).withColumn("next", F.lead("opening").over(by_day))
    periods = marked.where(F.col("next").isNotNull()).unionByName(closing).where(F.col("kind") == PRICE)
    return periods.select(
        "change_id", "advert_id", F.col("new_price").alias("price"), F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"), F.col("next.kind").alias("ended_by"),
    )


def price_cut_before_removal(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of adverts removed in the feed that had a price cut at or before
    their earliest removal, per region group.

    A cut is a price event below the same advert's preceding price event.
    See :func:`first_price_cuts` for how an advert's history is split so
    that a very active advert is not ordered in one task.
    """
    first_cut = first_price_cuts(changes)
    removals = earliest_removals(changes)
    per_advert = removals.join(first_cut, "advert_id", "left")
    regions = listings.where(F.col("region_group").isNotNull()).select(
        F.col("listing_id").alias("advert_id"), "region_group"
    )
    joined = per_advert.join(regions, "advert_id", "inner")
    summary = joined.groupBy("region_group").agg(
        count_rows().alias("removed"),
        F.count_if(F.col("first_cut_at") <= F.col("removed_at")).alias("with_cut"),
    )
    return summary.withColumn("cut_share", safe_ratio("with_cut", "removed"))


def exposure_from_feed(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Days on market recomputed from the feed's earliest removal, next to the
    snapshot's exposure, for listings with a removal event."""
    removals = earliest_removals(changes).withColumnRenamed("advert_id", "listing_id")
    joined = listings.select("listing_id", "published_date", "exposure_days").join(removals, "listing_id", "inner")
    feed_days = F.datediff(F.to_date("removed_at"), F.col("published_date"))
    return joined.select(
        "listing_id",
        "exposure_days",
        feed_days.alias("exposure_feed"),
        F.coalesce(F.col("exposure_days") == feed_days, F.lit(False)).alias("agrees"),
    )


def feed_snapshot_reconciliation(changes: DataFrame, adverts: DataFrame) -> DataFrame:
    """Number of distinct adverts failing each of four feed-versus-snapshot
    checks; all four rows always appear.

    - ``unknown_advert``: feed advert ids absent from the snapshot;
    - ``removed_but_open``: a removal event but no exposure in the snapshot;
    - ``removal_day_mismatch``: the earliest removal event's date differs
      from publication date plus exposure days (both known);
    - ``price_mismatch``: the latest price event's new price differs from a
      non-null snapshot price.
    """
    events = distinct_events(changes)
    is_price = F.col("kind") == PRICE
    per_advert = events.groupBy("advert_id").agg(
        F.min(F.when(F.col("kind") == REMOVED, F.col("changed_at"))).alias("removed_at"),
        F.count_if(is_price).alias("price_events"),
        F.max_by(F.when(is_price, F.col("new_price")), F.when(is_price, event_order())).alias("latest_price"),
    )
    snapshot = adverts.dropDuplicates(["advert_id"]).select(
        "advert_id", "published_at", "exposure_days", "last_price", F.lit(True).alias("known")
    )
    joined = per_advert.join(snapshot, "advert_id", "left")
    expected_day = F.date_add(F.to_date("published_at"), F.col("exposure_days").cast("int"))
    checks = {
        "unknown_advert": F.col("known").isNull(),
        "removed_but_open": F.col("known") & F.col("removed_at").isNotNull() & F.col("exposure_days").isNull(),
        "removal_day_mismatch": F.col("removed_at").isNotNull()
        & F.col("published_at").isNotNull()
        & F.col("exposure_days").isNotNull()
        & (F.to_date("removed_at") != expected_day),
        "price_mismatch": (F.col("price_events") > 0)
        & F.col("last_price").isNotNull()
        & ~F.col("latest_price").eqNullSafe(F.col("last_price")),
    }
    totals = joined.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("adverts")) for n in RECONCILIATION_CHECKS])
    return totals.select(F.explode(rows).alias("c")).select("c.check", "c.adverts")


def late_feed_events(changes: DataFrame) -> DataFrame:
    """Distribution of arrival delay in whole days (rounded down), with each
    value's share of all distinct events and the cumulative share."""
    events = distinct_events(changes)
    days = F.expr("timestampdiff(DAY, changed_at, received_at)").cast("int")
    counts = events.groupBy(days.alias("days_late")).agg(count_rows().alias("events"))
    everything = Window.partitionBy()
    upto = Window.orderBy("days_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("events").over(everything)
    return counts.select(
        "days_late",
        "events",
        safe_ratio(F.col("events"), total).alias("share"),
        safe_ratio(F.sum("events").over(upto), total).alias("cum_share"),
    )
