"""From raw adverts to the cleaned listings table that every report reads.

Cleaning rules:

- an advert delivered several times (exact copies, same ``advert_id``)
  becomes one listing, ``listing_id = advert_id``;
- adverts with no publication moment or a negative exposure are rejected
  and quarantined with their reason;
- a price or area that is null, zero or negative becomes null (the listing
  is kept, it just has no value for that measure);
- the settlement is the cleaned place name, its kind the place's kind, and
  the region group ``hub`` for the main city and ``periphery`` for any other
  known place.

Scale notes. Repeated deliveries collapse with ``dropDuplicates`` on
``advert_id``, which Spark plans as a partial (map-side) aggregate before the
shuffle, so even a very hot group of copies reaches the exchange as one row
per input partition. The flats join is a sort-merge join on ``flat_id``
(adaptive execution splits skewed partitions); places and their kinds are
fixed reference tables that are joined one after the other, so that Catalyst
sees the small size of each and broadcasts it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions import clean_place_name
from estatelens.operators.derive import with_region_group

HUB_PLACE_ID = 1

LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("flat_id", T.LongType()),
    T.StructField("settlement", T.StringType()),
    T.StructField("settlement_kind", T.StringType()),
    T.StructField("region_group", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("exposure_days", T.IntegerType()),
    T.StructField("price", T.DecimalType(14, 2)),
    T.StructField("area_m2", T.DecimalType(8, 2)),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("balconies", T.IntegerType()),
])

LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

REJECT_NULL_PUBLISHED = "null_published"
REJECT_NEGATIVE_EXPOSURE = "negative_exposure"
OVERSIZED_PRICE = "oversized_price"
OVERSIZED_AREA = "oversized_area"


def positive_decimal(c, precision: int, scale: int):
    """A measure as decimal, null when missing, zero, negative or too large."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > 0, col.try_cast(T.DecimalType(precision, scale)))


def distinct_adverts(adverts: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in ``advert_id`` are copies."""
    return adverts.dropDuplicates(["advert_id"])


def is_accepted(published_at: str = "published_at", exposure_days: str = "exposure_days"):
    """The listing filter: a publication moment and a non-negative exposure."""
    return F.col(published_at).isNotNull() & (
        F.col(exposure_days).isNull() | (F.col(exposure_days) >= 0)
    )


def published_between(first: dt.date | None = None, last: dt.date | None = None) -> Column:
    """Publication dates ``first`` to ``last`` (inclusive, either open) as a
    range on the raw ``published_at`` moment, which Parquet scans can prune
    row groups with; a filter on the derived calendar date cannot be pushed."""
    def midnight(day: dt.date) -> Column:
        # A wall-clock literal: the same instant whatever the session time zone.
        return F.lit(day.isoformat()).cast("timestamp_ntz")

    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("published_at") >= midnight(first))
    if last is not None:
        cond = cond & (F.col("published_at") < midnight(last + dt.timedelta(days=1)))
    return cond


def accepted_adverts(
    adverts: DataFrame,
    advert_columns: tuple[str, ...] = (),
    published: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Distinct, accepted adverts with typed listing columns.

    ``advert_columns`` carries further raw advert columns (such as
    ``agency_id``) for jobs that need them. ``published`` optionally keeps
    only listings published in a date range; the range is applied to the raw
    rows before repeated deliveries collapse (copies share their publication
    moment), so it reaches the scan.
    """
    if published is not None:
        adverts = adverts.where(published_between(*published))
    a = distinct_adverts(adverts).where(is_accepted())
    return a.select(
        F.col("advert_id").alias("listing_id"),
        "flat_id",
        F.to_date("published_at").alias("published_date"),
        F.col("exposure_days").cast("int").alias("exposure_days"),
        positive_decimal("last_price", 14, 2).alias("price"),
        *advert_columns,
    )


def place_directory(places: DataFrame, hub_place_id: int = HUB_PLACE_ID) -> DataFrame:
    """One row per place id: cleaned settlement name, kind id and region group."""
    return with_region_group(places, hub_place_id=hub_place_id).select(
        "place_id", "kind_id", clean_place_name("place_name").alias("settlement"), "region_group"
    )


def clean_listings(
    adverts: DataFrame,
    flats: DataFrame,
    places: DataFrame,
    place_kinds: DataFrame,
    hub_place_id: int = HUB_PLACE_ID,
    flat_columns: tuple[str, ...] = (),
    advert_columns: tuple[str, ...] = (),
    published: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """The listings table: one row per distinct accepted advert.

    Columns are those of :data:`LISTING_SCHEMA`, followed by any requested
    extra flat or advert columns. Unused columns are pruned by Catalyst, so
    callers may select a subset without paying for the rest. ``published``
    restricts to a publication date range at the scan (see
    :func:`accepted_adverts`).
    """
    listings = accepted_adverts(adverts, advert_columns, published)
    flat_part = flats.select(
        "flat_id",
        "place_id",
        positive_decimal("total_area", 8, 2).alias("area_m2"),
        "rooms",
        "balconies",
        *flat_columns,
    )
    joined = (
        listings.join(flat_part, "flat_id", "left")
        .join(place_directory(places, hub_place_id), "place_id", "left")
        .join(place_kinds.select("kind_id", F.col("kind_name").alias("settlement_kind")), "kind_id", "left")
    )
    extras = [c for c in (*advert_columns, *flat_columns) if c not in LISTING_COLUMNS]
    return joined.select(*LISTING_COLUMNS, *extras)


def load_listings(
    spark: SparkSession,
    data_dir: str,
    hub_place_id: int = HUB_PLACE_ID,
    flat_columns: tuple[str, ...] = (),
    advert_columns: tuple[str, ...] = (),
    published: tuple[dt.date | None, dt.date | None] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the raw exports under ``data_dir`` (``<name>.<fmt>``, read with
    the declared schemas and any reader ``options``) and return clean
    listings."""
    from estatelens.sources.raw import RawTables

    raw = RawTables.load(spark, data_dir, fmt, options)
    return clean_listings(
        raw.adverts, raw.flats, raw.places, raw.place_kinds, hub_place_id,
        flat_columns=flat_columns, advert_columns=advert_columns, published=published,
    )


def listing_dates(
    adverts: DataFrame,
    advert_columns: tuple[str, ...] = (),
    published: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    """Listing rows without the flats join, for jobs that need only advert
    columns (dates, exposure, price). The flats join is a left join on a
    unique key, so skipping it keeps exactly the same rows."""
    return accepted_adverts(adverts, advert_columns, published)


def rejected_adverts(adverts: DataFrame) -> DataFrame:
    """Quarantine: distinct adverts the listings table leaves out, or whose price
    it leaves out because the column can't hold it, one row per advert and
    reason, with the advert's raw columns. The filter comes before the removal
    of repeats, so only adverts with a fault are shuffled."""
    oversized = F.coalesce((F.col("last_price") > 0) & positive_decimal("last_price", 14, 2).isNull(), F.lit(False))
    reasons = F.filter(
        F.array(
            F.when(F.col("published_at").isNull(), F.lit(REJECT_NULL_PUBLISHED)),
            F.when(F.col("exposure_days") < 0, F.lit(REJECT_NEGATIVE_EXPOSURE)),
            F.when(oversized, F.lit(OVERSIZED_PRICE)),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        distinct_adverts(adverts.where(~is_accepted() | oversized))
        .select(F.explode(reasons).alias("reason"), *adverts.columns)
    )


def oversized_flats(flats: DataFrame) -> DataFrame:
    """Quarantine: flats whose area the listings table leaves out because its
    column can't hold it, with their raw columns."""
    oversized = (F.col("total_area") > 0) & positive_decimal("total_area", 8, 2).isNull()
    return flats.where(oversized).select(F.lit(OVERSIZED_AREA).alias("reason"), *flats.columns)
