"""Bring a written listings table up to date from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.feed import PRICE, REMOVED, change_kind, event_order
from estatelens.sources.listings import LISTING_COLUMNS, positive_decimal

#: What the feed says of an advert: its latest price, that event's place in the order, and its earliest removal.
FEED_STATE = {"feed_price": "double", "feed_price_key": "decimal(38,0)", "feed_removed_at": "timestamp_ntz"}
#: A refreshed table also keeps what the export said, so that a later run can start from it.
EXPORTED = {"exported_price": "price", "exported_exposure_days": "exposure_days"}


def merged_states(states: DataFrame) -> DataFrame:
    """One row per advert from any number of them. Only latest and earliest
    values count, so rows may repeat and come in any order."""
    return states.groupBy("advert_id").agg(
        F.max_by("feed_price", "feed_price_key").alias("feed_price"),
        F.max("feed_price_key").alias("feed_price_key"),
        F.min("feed_removed_at").alias("feed_removed_at"),
    )


def feed_states(changes: DataFrame) -> DataFrame:
    """Each advert's state in the feed; repeated deliveries change nothing."""
    kind = change_kind()
    is_price = kind == PRICE
    return merged_states(changes.select(
        "advert_id", F.when(is_price, F.col("new_price")).alias("feed_price"),
        F.when(is_price, event_order()).alias("feed_price_key"), F.when(kind == REMOVED, F.col("changed_at")).alias("feed_removed_at"),
    ))


def with_export(listings: DataFrame) -> DataFrame:
    """The listings with the columns a refreshed table has; they are there already if it was refreshed before."""
    if "exported_price" in listings.columns:
        return listings
    exported = {name: F.col(column) for name, column in EXPORTED.items()}
    return listings.withColumns(exported | {name: F.lit(None).cast(kind) for name, kind in FEED_STATE.items()})


def refreshed_listings(listings: DataFrame, states: DataFrame) -> DataFrame:
    """``listings`` with the price and the days to removal that the feed gives.

    A feed price counts if it is above 0, a removal if it doesn't precede the
    publication; otherwise the exported values stay. Each row keeps the feed's state,
    so the result depends on all events seen so far, not on the run that brought them."""
    new = states.select(F.col("advert_id").alias("listing_id"), *[F.col(c).alias(f"new_{c}") for c in FEED_STATE])
    rows = with_export(listings).join(new, "listing_id", "left")
    newer = F.col("new_feed_price_key") > F.coalesce("feed_price_key", F.lit(-1))
    rows = rows.withColumns({
        "feed_price": F.when(newer, F.col("new_feed_price")).otherwise(F.col("feed_price")),
        "feed_price_key": F.greatest("feed_price_key", "new_feed_price_key"),
        "feed_removed_at": F.least("feed_removed_at", "new_feed_removed_at"),
    })
    days = F.datediff(F.to_date("feed_removed_at"), "published_date")
    return rows.withColumns({
        "price": F.coalesce(positive_decimal("feed_price", 14, 2), "exported_price"),
        "exposure_days": F.coalesce(F.when(days >= 0, days), "exported_exposure_days"),
    }).select(*LISTING_COLUMNS, *EXPORTED, *FEED_STATE)


def waiting_states(listings: DataFrame, states: DataFrame) -> DataFrame:
    """States of adverts that have no listing yet."""
    return states.join(listings.select(F.col("listing_id").alias("advert_id")), "advert_id", "left_anti")
