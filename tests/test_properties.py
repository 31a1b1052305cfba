"""Invariants over random listings: shares sum to one, bucket counts add up
to region counts, removals never exceed listings, removal date and exposure
invert each other, peaks are covered exactly once, the two ways of aligning
monthly counts agree, and row order does not matter."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelens.operators import derive, seasonality, segments, settlements
from estatelens.plans import reports
from estatelens.sources.listings import LISTING_SCHEMA

SETTLEMENTS = [None, "HUB", "Alpha", "Beta", "Gamma"]

listing = st.tuples(
    st.sampled_from(SETTLEMENTS),
    st.dates(min_value=dt.date(2014, 6, 1), max_value=dt.date(2019, 4, 30)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=900)),
    st.one_of(st.none(), st.integers(min_value=1, max_value=30_000_000)),
    st.one_of(st.none(), st.integers(min_value=10, max_value=300)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = []
    for i, (stl, pub, exp, price, area, rooms, balconies) in enumerate(rows):
        region = None if stl is None else ("hub" if stl == "HUB" else "periphery")
        data.append((i, i, stl, "town", region, pub, exp, None if price is None else Decimal(price),
                     None if area is None else Decimal(area), rooms, balconies))
    return spark.createDataFrame(data, LISTING_SCHEMA)


@SETTINGS
@given(rows=st.lists(listing, min_size=1, max_size=40))
def test_segment_invariants(spark, rows):
    listings = _frame(spark, rows)
    seg = segments.segment_shares(segments.segment_profile(listings)).collect()
    if seg:
        assert sum(r["share_total"] for r in seg) == pytest.approx(1.0)
        for group in {r["region_group"] for r in seg}:
            assert sum(r["share_in_region"] for r in seg if r["region_group"] == group) == pytest.approx(1.0)
    regions = {r["region_group"]: r["n"] for r in segments.region_summary(listings).collect()}
    for group, n in regions.items():
        assert sum(r["n"] for r in seg if r["region_group"] == group) == n
    for r in settlements.settlement_measures(listings).collect():
        assert 0 <= r["removed"] <= r["n"]


@SETTINGS
@given(rows=st.lists(listing, min_size=1, max_size=40))
def test_removal_date_and_exposure_invert(spark, rows):
    listings = _frame(spark, rows)
    back = derive.with_exposure_days(
        derive.with_removal(listings).withColumnRenamed("exposure_days", "original"), "removed_date"
    )
    assert back.where(~F.col("exposure_days").eqNullSafe(F.col("original"))).count() == 0


@SETTINGS
@given(rows=st.lists(listing, min_size=1, max_size=40), k=st.integers(min_value=1, max_value=4))
def test_peaks_and_alignment(spark, rows, k):
    listings = _frame(spark, rows)
    counts = seasonality.monthly_counts(listings)
    joined = seasonality.align_months(
        seasonality.monthly_publications(listings), seasonality.monthly_removals(listings)
    ).select("month", "published", "removed")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, joined.collect()))
    report = {r["month"]: (r["published"], r["removed"]) for r in reports.seasonality_report(listings).collect()}
    assert report == {r["month"]: (r["published"], r["removed"]) for r in counts.collect()}
    peaks = {(r["event"], r["month"]) for r in seasonality.peak_months(counts, k).collect()}
    shared = {r["month"] for r in seasonality.shared_peak_months(counts, k).collect()}
    exclusive = {(r["event"], r["month"]) for r in seasonality.exclusive_peak_months(counts, k).collect()}
    covered = {m for _, m in peaks}
    assert shared | {m for _, m in exclusive} == covered
    assert not shared & {m for _, m in exclusive}


@SETTINGS
@given(rows=st.lists(listing, min_size=1, max_size=40))
# Price-per-m² ratios whose double sum differs in the last bit by order.
@example(rows=[
    ("Alpha", dt.date(2015, 11, 21), 899, 3356, 275, None, None),
    ("Alpha", dt.date(2014, 6, 1), None, 6764, 34, None, None),
    (None, dt.date(2014, 6, 1), None, None, None, None, None),
    (None, dt.date(2014, 6, 1), None, None, None, None, None),
    (None, dt.date(2014, 6, 1), None, None, None, None, None),
    ("Alpha", dt.date(2014, 6, 1), None, 4712204, 299, None, None),
])
def test_row_order_does_not_matter(spark, rows):
    forward = _frame(spark, rows)
    backward = _frame(spark, list(reversed(rows))).withColumn("listing_id", F.lit(len(rows) - 1) - F.col("listing_id"))
    for build in (reports.time_on_market_report, reports.settlement_report, reports.seasonality_report):
        a = sorted(map(tuple, build(forward).collect()))
        b = sorted(map(tuple, build(backward.repartition(3)).collect()))
        assert a == b
