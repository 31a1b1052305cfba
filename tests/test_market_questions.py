"""Comparable flats, demand, sale attempts, refreshed listings, price history,
season prices, competition and valuations, against answers worked out by hand
or planted in the rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from estatelens.operators import attempts, comparables, feed, refresh, seasonality, valuation
from estatelens.plans import jobs
from estatelens.sources.listings import LISTING_SCHEMA
from estatelens.sources.raw import ADVERT_CHANGES_SCHEMA
from estatelens.sources.sinks import read_published

DAY = dt.date(2018, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def listing(listing_id, flat_id, published=0, exposure=None, price=100.0, area=50.0, rooms=1, settlement="A", region="hub"):
    dec = lambda x: None if x is None else Decimal(str(x))
    return (listing_id, flat_id, settlement, "город", region, day(published), exposure, dec(price), dec(area), rooms, None)


def table(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_comparables_are_the_nearest_removed_flats(spark):
    rows = [
        listing(1, 1, area=50),  # open: the question
        listing(2, 1, exposure=5, area=50),  # its own flat, removed before
        listing(3, 3, exposure=9, area=51), listing(4, 3, exposure=2, area=51, price=7),  # one flat, latest removal counts
        listing(5, 5, exposure=9, area=49), listing(6, 6, exposure=9, area=49), listing(7, 7, exposure=10, area=49),
        listing(8, 8, exposure=1, area=50.5), listing(9, 9, exposure=1, area=90), listing(10, 10, exposure=1, area=50, price=None),
        listing(11, 11, exposure=1, area=50, rooms=2), listing(12, 12, exposure=1, area=50, settlement="B"),
        listing(13, 13, area=None), listing(14, 14, area=300, settlement="C"),
    ]
    found = comparables.comparable_listings(table(spark, rows)).collect()
    assert {r.listing_id for r in found} == {1}
    # 0.5 apart; then 1 apart by later removal (7 on day 10), then by larger id (6, 5, 3).
    assert [r.comparable_id for r in sorted(found, key=lambda r: r.pos)] == [8, 7, 6, 5, 3]


def test_comparables_of_unknown_flats_and_of_one_flat_removed_often(spark):
    rows = [listing(1, None), listing(2, None, exposure=3), listing(3, None, exposure=3), listing(4, 4), listing(5, 5, rooms=None), listing(6, 6, exposure=1, rooms=None)]
    rows += [listing(10 + i, 10, exposure=min(i, 40), price=1 + i) for i in range(60)] + [listing(80, 10, exposure=90, price=None), listing(-7, 7, exposure=40)]
    found = comparables.comparable_listings(table(spark, rows).repartition(5)).collect()
    # Unknown flats count as one flat, and unknown room counts have nothing to compare with.
    assert {(r.listing_id, r.pos, r.comparable_id) for r in found} == {(1, 1, 69), (1, 2, -7), (4, 1, 69), (4, 2, -7), (4, 3, 3)}
    assert {r.price for r in found if r.comparable_id == 69} == {60} and {r.removed_date for r in found if r.comparable_id == 69} == {day(40)}


def test_comparables_match_brute_force_in_a_crowded_settlement(spark):
    choose = random.Random(3)
    rows = [
        listing(i, choose.randrange(300), choose.randrange(30), choose.choice([None, 3, 8, 21]), choose.choice([None, 5, 6]), choose.choice([30, 30, 30, 31.5, 40, 77]) + choose.randrange(3))
        for i in range(900)
    ]
    # A flat has one area, whatever the advert.
    area = {}
    rows = [(*r[:8], area.setdefault(r[1], r[8]), *r[9:]) for r in rows]
    offers = {}
    for r in rows:
        if r[6] is not None and r[7] is not None:
            key = (r[5] + dt.timedelta(days=r[6]), r[0])
            offers[r[1]] = max(offers.get(r[1], key), key)
    expected = {
        (r[0], pos, offer[1])
        for r in rows if r[6] is None
        for pos, (flat, offer) in enumerate(sorted(
            ((f, o) for f, o in offers.items() if f != r[1]), key=lambda x: (abs(area[x[0]] - r[8]), -x[1][0].toordinal(), -x[1][1]))[:5], 1)
    }
    found = comparables.comparable_listings(table(spark, rows)).collect()
    assert {(r.listing_id, r.pos, r.comparable_id) for r in found} == expected


def test_overlapping_adverts_are_one_attempt(spark):
    rows = [
        listing(1, 1, 0, 100, price=9), listing(2, 1, 10, 5, price=8), listing(3, 1, 130, 1, price=None),  # 30 days after the first one ended
        listing(4, 1, 162, 3, price=6),  # 31 days after
        listing(5, 2, 0), listing(6, 2, 900, 1),  # an open advert never ends
        listing(8, 3, 5, 0, price=2), listing(7, 3, 5, 0, price=1),
    ]
    got = {(r.flat_id, r.attempt): tuple(r)[2:] for r in attempts.sale_attempts(table(spark, rows)).collect()}
    money = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.01"))
    assert got == {
        (1, 1): (3, day(0), day(131), 131, money(9), None), (1, 2): (1, day(162), day(165), 3, money(6), money(6)),
        (2, 1): (2, day(0), None, None, money(100), money(100)), (3, 1): (2, day(5), day(5), 0, money(1), money(2)),
    }


def change(change_id, advert_id, kind, at, price=None):
    return (change_id, advert_id, kind, dt.datetime(2018, 1, 1) + dt.timedelta(hours=at), dt.datetime(2019, 1, 1), price)


def test_price_periods_end_with_the_next_event(spark):
    rows = [
        change(1, 1, "price", 0, 5.0), change(2, 1, " PRICE", 1, 5.0), change(3, 1, "price", 90, None), change(4, 1, "Removed", 90),
        change(5, 1, "other", 0), change(6, 2, "price", 3, 1.0), change(6, 2, "price", 3, 1.0),
    ]
    got = {r.change_id: r for r in feed.advert_price_history(spark.createDataFrame(rows, ADVERT_CHANGES_SCHEMA)).collect()}
    at = lambda h: dt.datetime(2018, 1, 1) + dt.timedelta(hours=h)
    assert {i: (r.price, r.valid_from, r.valid_to, r.ended_by) for i, r in got.items()} == {
        1: (5.0, at(0), at(1), "price"), 2: (5.0, at(1), at(90), "price"), 3: (None, at(90), at(90), "removed"), 6: (1.0, at(3), None, None),
    }


def test_refresh_is_the_same_in_any_order_and_number_of_runs(spark):
    base = table(spark, [listing(1, 1), listing(2, 2, 10, 7), listing(3, 3), listing(4, 4)])
    events = [
        change(1, 1, "price", 1, 50.0), change(2, 1, "price", 9, 40.0), change(3, 1, "removed", 48), change(4, 2, "price", 5, None),
        change(5, 2, "removed", 1), change(6, 3, "price", 3, 30.0), change(7, 3, "price", 4, -1.0), change(8, 99, "price", 1, 5.0),
    ]
    states = lambda rows: refresh.feed_states(spark.createDataFrame(rows, ADVERT_CHANGES_SCHEMA))
    seen = lambda df: sorted((r.listing_id, float(r.price), r.exposure_days) for r in df.collect())
    expected = [(1, 40.0, 2), (2, 100.0, 7), (3, 100.0, None), (4, 100.0, None)]
    once = refresh.refreshed_listings(base, states(events))
    assert seen(once) == expected == seen(refresh.refreshed_listings(once, states(events)))
    late_first = refresh.refreshed_listings(refresh.refreshed_listings(base, states(events[4:] + events[1:2])), states(events[:4]))
    assert seen(late_first) == expected
    assert [r.advert_id for r in refresh.waiting_states(base, states(events)).collect()] == [99]


def test_refresh_applies_waiting_events_once_their_listing_comes(spark, sf0001, scratch):
    jobs.refresh_listings(spark, sf0001, scratch)
    listings, known = read_published(spark, scratch, "listings"), spark.read.parquet(f"{sf0001}/adverts.parquet").select("advert_id")
    waiting = read_published(spark, scratch, "feed_waiting")
    assert waiting.join(listings, F.col("advert_id") == F.col("listing_id")).count() == 0
    assert listings.count() == jobs.ingest_listings(spark, sf0001).count()
    again = jobs.refresh_listings(spark, sf0001, scratch)
    assert again.exceptAll(listings.select(*again.columns)).count() == 0 and known.count() > 0


def test_season_is_compared_among_peers(spark):
    # January sells only cheap flats of B, July dear ones of A; within each settlement July is twice January.
    rows = [listing(1, 1, 0, price=100, settlement="B"), listing(2, 2, 181, price=200, settlement="B")]
    rows += [listing(3, 3, 0, price=1000), listing(4, 4, 181, price=2000), listing(5, 5, 181, price=2000), listing(6, 6, 0, price=None)]
    got = {r.month: r for r in seasonality.like_for_like_season_prices(table(spark, rows)).collect()}
    assert (got[1].n, got[7].n) == (2, 3)
    assert math.isclose(got[1].like_for_like, (100 / 150 + 1000 / (5000 / 3)) / 2) and math.isclose(got[1].raw, 550 / 1060)
    assert math.isclose(sum(r.n * r.like_for_like for r in got.values()), 5)


def planted(spark, changed: float = 1.0):
    """Listings whose price per m² follows their settlement's level and falls with size."""
    choose = random.Random(5)
    rows, truth = [], {}
    for i in range(6000):
        place = choose.randrange(30)
        area = round(choose.uniform(25, 120), 1)
        price = round(area * 1000 * (1 + place / 5) * (60 / area) ** 0.2 * choose.uniform(0.9, 1.1), 2)
        price *= 0.01 if i % 500 == 0 else 1  # a mistyped price
        is_open = i % 4 == 0
        truth[i] = (price, area, is_open)
        rows.append((*listing(i, i, i % 700, None if is_open else 9, round(price * (changed if is_open else 1), 2), area, 1 + int(area // 40), f"S{place}", "periphery"), 3, 9))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)
    return spark.createDataFrame(rows, f"{fields}, floor int, floors_total int"), truth


def test_valuation_beats_the_regional_mean_and_ignores_open_prices(spark):
    listings, truth = planted(spark)
    got = {r.listing_id: r for r in valuation.value_open_listings(listings).collect()}
    assert set(got) == {i for i, t in truth.items() if t[2]} and all(r.estimated_price > 0 for r in got.values())
    removed = [t for t in truth.values() if not t[2]]
    plain = sum(p / a for p, a, _ in removed) / len(removed)
    error = lambda estimate: median(abs(estimate(i) / truth[i][0] - 1) for i in got)
    assert error(lambda i: got[i].estimated_price) < 0.06 < error(lambda i: plain * truth[i][1])
    other = {r.listing_id: r.estimated_price for r in valuation.value_open_listings(planted(spark, 3.0)[0]).collect()}
    assert all(math.isclose(other[i], r.estimated_price) for i, r in got.items())


def test_valuation_of_places_without_removed_listings(spark):
    listings, _ = planted(spark)
    new = listings.where("listing_id = 0").withColumn("settlement", F.lit(None).cast("string")).withColumn("price", F.lit(None).cast("decimal(14,2)"))
    got = valuation.value_open_listings(listings.where("exposure_days is not null").unionByName(new.withColumn("region_group", F.lit("hub")))).collect()
    assert len(got) == 1 and got[0].estimated_price > 0 and got[0].gap_pct is None
    alone = valuation.value_open_listings(new).collect()
    assert len(alone) == 1 and alone[0].estimated_price is None
