"""One job per published query.

Every job takes a ``SparkSession`` and the folder holding the raw exports
(``adverts``, ``flats``, ``places``, ``place_kinds``, ``advert_changes`` as
``<name>.parquet``) and returns a ``DataFrame``; nothing is collected. Jobs
that must write (the listings table, quarantines, dashboard files, stream
state) write under ``out_root``, which defaults to a new folder inside the
session's shared checkpoint folder.

Jobs that need only advert columns skip the flats join: it is a left join on
the flats' unique key, so the listing rows are the same either way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import (
    attempts,
    comparables,
    demand,
    derive,
    feed,
    forecast,
    models,
    price_cuts,
    price_index,
    profiles,
    quality,
    refresh,
    seasonality,
    segments,
    settlements,
    sketches,
    valuation,
    wording,
)
from estatelens.plans import reports
from estatelens.session import materialize, run_dir, shared_dir
from estatelens.sources.listings import (
    LISTING_COLUMNS,
    listing_dates,
    load_listings,
    oversized_flats,
    rejected_adverts,
)
from estatelens.sources.raw import RawTables
from estatelens.sources.sinks import publish_table, published_versions, read_published


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.load(spark, data_dir)


def _listings(
    spark: SparkSession,
    data_dir: str,
    flat_columns: tuple[str, ...] = (),
    advert_columns: tuple[str, ...] = (),
    published: tuple[dt.date | None, dt.date | None] | None = None,
) -> DataFrame:
    return load_listings(
        spark, data_dir, flat_columns=flat_columns, advert_columns=advert_columns, published=published
    )


def _dates(
    spark: SparkSession, data_dir: str, published: tuple[dt.date | None, dt.date | None] | None = None
) -> DataFrame:
    return listing_dates(_raw(spark, data_dir).adverts, published=published)


def _published_in(years: tuple[int, int]) -> tuple[dt.date, dt.date]:
    """Publication dates of a year window."""
    return dt.date(years[0], 1, 1), dt.date(years[1], 12, 31)


def _events_up_to(*windows: tuple[int, int]) -> tuple[None, dt.date]:
    """Publication dates that can give an event inside the year windows: a
    removal never precedes its publication, so only the latest window end
    bounds them; removals may come from listings published long before."""
    return None, dt.date(max(w[1] for w in windows), 12, 31)


PUBLICATIONS = _published_in(derive.PUBLISHED_YEARS)
EVENTS = _events_up_to(derive.PUBLISHED_YEARS, derive.REMOVED_YEARS)
REMOVALS = _events_up_to(derive.REMOVED_YEARS)


#: The change feed knows adverts from this day on.
FEED_START = dt.date(2017, 7, 1)


def _shortlist(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    stl = settlements.settlement_measures(_listings(spark, data_dir))
    return settlements.top_settlements(stl, n, keep_measures=True)


# Ingest and quality --------------------------------------------------------


def ingest_listings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean the raw exports into the listings table, quarantine the rejected
    adverts and the flats with an impossible area with their reason, publish
    all, and return the listings read back from the written table."""
    out_root = out_root or run_dir(spark, "ingest")
    raw = _raw(spark, data_dir)
    publish_table(rejected_adverts(raw.adverts), out_root, "listing_rejects")
    publish_table(oversized_flats(raw.flats), out_root, "flat_rejects")
    listings = _listings(spark, data_dir).sortWithinPartitions("published_date")
    written, _ = publish_table(listings, out_root, "listings")
    return written.select(*LISTING_COLUMNS)


def listing_quality_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Raw advert rows that cleaning rejects, repairs or collapses, by
    reason; the flagged adverts are written to a quarantine table first."""
    out_root = out_root or run_dir(spark, "quality")
    raw = _raw(spark, data_dir)
    checked = materialize(quality.checked_adverts(raw.adverts, raw.flats))
    publish_table(quality.advert_issues(raw.adverts, checked), out_root, "advert_issues")
    return quality.listing_quality_report(checked)


def flat_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flat_quality_checks(_raw(spark, data_dir).flats)


def price_per_m2_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_per_m2_outliers(_listings(spark, data_dir))


def clean_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_place_names(_raw(spark, data_dir).places)


# Reports -------------------------------------------------------------------


def time_on_market_report(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    """``listings`` is the table that :func:`ingest_listings` wrote; without it
    the raw exports are read."""
    return reports.time_on_market_report(_listings(spark, data_dir) if listings is None else listings)


def seasonality_report(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    """``listings`` as for :func:`time_on_market_report`."""
    return reports.seasonality_report(_listings(spark, data_dir, published=EVENTS) if listings is None else listings)


def settlement_report(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    """``listings`` is the table that :func:`ingest_listings` wrote; without it
    the raw exports are read."""
    return reports.settlement_report(_listings(spark, data_dir) if listings is None else listings)


def market_entry_summary(spark: SparkSession, data_dir: str, listings: DataFrame | None = None) -> DataFrame:
    """Several aggregates over the same listings: they are built once, unless
    the written table is given as for :func:`time_on_market_report`."""
    return reports.market_entry_summary(materialize(_listings(spark, data_dir)) if listings is None else listings)


def export_dashboard_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the three task tables for a dashboard and report the row
    count read back from each written table, which must equal the number of
    rows sent to it. By default every run publishes to the same folder. The views
    ``dashboard_<table>`` of the session's catalog always show the newest complete
    version; dashboards read these, not the folder with all versions."""
    out_root = out_root or f"{shared_dir(spark)}/estatelens/dashboard"
    listings = materialize(_listings(spark, data_dir))
    tables = [
        ("time_on_market", reports.time_on_market_report(listings)),
        ("seasonality", reports.seasonality_report(listings)),
        ("settlements", reports.settlement_report(listings)),
    ]
    written = []
    for name, df in tables:
        _, rows = publish_table(df, out_root, name, view=f"dashboard_{name}")
        written.append((name, rows))
    return spark.createDataFrame(written, "table_name string, rows bigint")


# Per-listing derived tables -------------------------------------------------


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = derive.listing_features(_listings(spark, data_dir))
    return feats.select(
        "listing_id", "region_group", "price_per_m2", "removed_date", "is_removed",
        "bucket", "bucket_order", "year", "month", "season",
    )


def listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.listing_events(_listings(spark, data_dir))


def listing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = derive.with_month_names(derive.with_calendar(_dates(spark, data_dir)))
    return cal.select("listing_id", "year", "month", "month_en", "month_ru", "season")


# Task 1: time on market ---------------------------------------------------


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profile(_listings(spark, data_dir))


def segment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_layout(_listings(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segments.segment_profile(_listings(spark, data_dir))
    return segments.segment_shares(seg)


def fast_slow_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.fast_slow_gap(segments.segment_measures(_listings(spark, data_dir)))


def extreme_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.extreme_segments(segments.segment_measures(_listings(spark, data_dir)))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.region_summary(_listings(spark, data_dir))


def region_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.region_ratio(segments.region_summary(_listings(spark, data_dir)))


def layout_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.layout_demand(_listings(spark, data_dir))


def town_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    towns = derive.filter_settlement_type(_listings(spark, data_dir), ("город",))
    return reports.time_on_market_report(towns)


def room_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.room_segment_profile(_listings(spark, data_dir))


# Task 2: seasonality --------------------------------------------------------


def monthly_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_publications(_dates(spark, data_dir, PUBLICATIONS))


def monthly_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_removals(_dates(spark, data_dir, REMOVALS))


def monthly_yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_yearly_average(_dates(spark, data_dir, EVENTS))


def monthly_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_price_area(_listings(spark, data_dir, published=PUBLICATIONS))


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.season_profile(_listings(spark, data_dir, published=EVENTS))


def _month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_counts(_dates(spark, data_dir, EVENTS))


def align_months(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _month_counts(spark, data_dir)
    return counts.withColumn("diff", F.col("published") - F.col("removed"))


def month_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.month_ranks(_month_counts(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.peak_months(_month_counts(spark, data_dir))


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = seasonality.monthly_price_area(_listings(spark, data_dir, published=PUBLICATIONS))
    return seasonality.month_extremes(monthly)


def shared_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.shared_peak_months(_month_counts(spark, data_dir))


def exclusive_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.exclusive_peak_months(_month_counts(spark, data_dir))


def month_metric_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = seasonality.monthly_price_area(_listings(spark, data_dir, published=PUBLICATIONS))
    return seasonality.month_metric_spread(monthly)


def like_for_like_season_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.like_for_like_season_prices(_listings(spark, data_dir, published=PUBLICATIONS))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.monthly_trend(_listings(spark, data_dir))


def open_stock_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.open_stock_by_month(_listings(spark, data_dir))


# Task 3: settlements --------------------------------------------------------


def settlement_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_volume(settlements.settlement_measures(_listings(spark, data_dir)))


def settlement_removal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_removal_rate(settlements.settlement_measures(_listings(spark, data_dir)))


def settlement_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_price_area(settlements.settlement_measures(_listings(spark, data_dir)))


def settlement_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_exposure(settlements.settlement_measures(_listings(spark, data_dir)))


def top_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.top_settlements(settlements.settlement_measures(_listings(spark, data_dir)))


def top_removal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.top_removal_rate(_shortlist(spark, data_dir))


def settlement_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_extremes(_shortlist(spark, data_dir))


def settlement_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_speed(_shortlist(spark, data_dir))


def settlement_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_ranks(_shortlist(spark, data_dir))


def attractive_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.attractive_settlements(settlements.settlement_ranks(_shortlist(spark, data_dir)))


def shortlisted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings are read twice (to rank settlements, then to pick their
    listings), so they are built once."""
    listings = materialize(_listings(spark, data_dir))
    shortlist = settlements.top_settlements(settlements.settlement_measures(listings), keep_measures=True)
    picked = settlements.shortlisted_listings(listings, shortlist)
    return picked.select(
        "listing_id", "settlement", "published_date", "exposure_days", "price", "area_m2", "rooms", "balconies"
    )


def settlement_metric_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_metric_spread(_shortlist(spark, data_dir))


def settlement_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlements.settlement_kind_profile(_listings(spark, data_dir))


# Change feed ------------------------------------------------------------------


def price_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.price_revision_summary(_raw(spark, data_dir).advert_changes)


def price_cut_before_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return feed.price_cut_before_removal(raw.advert_changes, _listings(spark, data_dir))


def exposure_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return feed.exposure_from_feed(raw.advert_changes, _dates(spark, data_dir))


def feed_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return feed.feed_snapshot_reconciliation(raw.advert_changes, raw.adverts)


def advert_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.advert_price_history(_raw(spark, data_dir).advert_changes)


def refresh_listings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the change feed to the listings table under ``out_root`` (written
    first if there is none) and publish the result as its new version.

    What the feed says of adverts without a listing is set aside in the table
    ``feed_waiting``, which every later run applies again. It is published
    first, so a run that stops in between loses nothing."""
    out_root = out_root or run_dir(spark, "refresh")
    if not published_versions(spark, out_root, "listings", newest=True):
        ingest_listings(spark, data_dir, out_root)
    listings = read_published(spark, out_root, "listings")
    states = refresh.feed_states(_raw(spark, data_dir).advert_changes)
    if published_versions(spark, out_root, "feed_waiting", newest=True):
        states = refresh.merged_states(states.unionByName(read_published(spark, out_root, "feed_waiting")))
    states = materialize(states)
    publish_table(refresh.waiting_states(listings, states), out_root, "feed_waiting")
    written, _ = publish_table(refresh.refreshed_listings(listings, states), out_root, "listings")
    return written.select(*LISTING_COLUMNS)


def late_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_feed_events(_raw(spark, data_dir).advert_changes)


def advert_state_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the advert-state stream over the feed to completion and return the
    state table it maintains."""
    from estatelens.streaming import feed_state

    out_root = out_root or run_dir(spark, "advert_state")
    return feed_state.run_advert_state(spark, _feed_path(data_dir), out_root)


def removal_events_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the removal-count stream over the feed to completion and return the
    monthly counts it maintains."""
    from estatelens.streaming import feed_state

    out_root = out_root or run_dir(spark, "removal_counts")
    return feed_state.run_removal_counts(spark, _feed_path(data_dir), out_root)


def _feed_path(data_dir: str) -> str:
    from estatelens.sources.raw import table_path

    return table_path(data_dir, "advert_changes")


# Further profiles -----------------------------------------------------------------


def relisted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.relisted_flats(_dates(spark, data_dir))


def yearly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.yearly_market_summary(_listings(spark, data_dir))


def price_band_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.price_band_time_on_market(_listings(spark, data_dir))


def agency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.agency_share(_listings(spark, data_dir, advert_columns=("agency_id",)))


def settlement_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.settlement_competition(_listings(spark, data_dir, advert_columns=("agency_id",)))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings are read for the removed flats and for the open listings, so they are built once."""
    return comparables.comparable_listings(materialize(_listings(spark, data_dir)))


def what_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.what_to_sell(_listings(spark, data_dir), models.SNAPSHOT_DATE)


def seller_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings are read for the similar ones and for the leads, so they are built once."""
    return demand.seller_leads(materialize(_listings(spark, data_dir, advert_columns=("agency_id",))), models.SNAPSHOT_DATE)


def price_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = _raw(spark, data_dir).advert_changes
    listings = _listings(spark, data_dir, published=(FEED_START, None))
    return price_cuts.price_cut_effect(changes, listings, FEED_START, models.SNAPSHOT_DATE)


def same_flat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index.same_flat_price_index(_listings(spark, data_dir))


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.activity_forecast(_dates(spark, data_dir), models.SNAPSHOT_DATE)


def advert_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only listings whose first 30 days were over at the export are compared."""
    until = models.SNAPSHOT_DATE - dt.timedelta(days=31)
    return wording.advert_wording(_listings(spark, data_dir, advert_columns=("description",), published=(None, until)), until)


def sale_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.sale_attempts(_dates(spark, data_dir))


def exposure_driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _listings(spark, data_dir, flat_columns=("ceiling_height", "center_dist_m"))
    return profiles.exposure_driver_correlation(listings)


def floor_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.floor_position_profile(_listings(spark, data_dir, flat_columns=("floor", "floors_total")))


def center_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.center_distance_profile(_listings(spark, data_dir, flat_columns=("center_dist_m",)))


def approx_price_per_m2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_price_per_m2_quantiles(_listings(spark, data_dir))


def approx_distinct_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_flats(_listings(spark, data_dir, advert_columns=("agency_id",)))


# Models ---------------------------------------------------------------------------

MODEL_FLAT_COLUMNS = (
    "floor", "floors_total", "ceiling_height", "living_area", "kitchen_area", "center_dist_m",
    "airport_dist_m", "parks_3km", "ponds_3km", "open_plan", "is_apartment",
)


def fast_sale_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _listings(spark, data_dir, flat_columns=MODEL_FLAT_COLUMNS, advert_columns=("agency_id", "total_images"))
    return models.fast_sale_classifier(listings)


def exposure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _listings(spark, data_dir, flat_columns=MODEL_FLAT_COLUMNS, advert_columns=("agency_id", "total_images"))
    return models.exposure_regression(listings)


def value_open_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.value_open_listings(_listings(spark, data_dir, flat_columns=("floor", "floors_total")))
