"""Seller leads, price cuts, the price index, forecasts and wording against
answers worked out by hand or planted in the rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from test_market_questions import DAY, change, day, listing, table

from estatelens.operators import forecast, price_cuts, price_index, wording
from estatelens.sources.listings import clean_listings
from estatelens.sources.raw import ADVERT_CHANGES_SCHEMA, ADVERTS_SCHEMA


def test_cut_listings_are_compared_with_uncut_ones_of_the_same_age(spark):
    rows = [
        listing(1, 1, 0, 40), listing(2, 2, 0),  # cut on day 20 and day 50
        listing(3, 3, 0, 30), listing(4, 4, 0, 51), listing(5, 5, 0, 20), listing(6, 6, 0), listing(7, 7, 280),
        listing(8, 8, 0, 60, rooms=2),  # cut, but nothing to compare with
    ]
    at = lambda d: 24 * d
    events = [change(i * 10 + k, i, "price", at(d), p) for i, cut in ((1, 20), (2, 50), (8, 5)) for k, (d, p) in enumerate([(0, 9.0), (cut, 8.0), (cut + 1, 7.0)])]
    got = price_cuts.price_cut_effect(spark.createDataFrame(events, ADVERT_CHANGES_SCHEMA), table(spark, rows), DAY, day(300)).collect()
    assert len(got) == 1 and (got[0].rooms, got[0].cuts, got[0].removed_share) == (1, 2, 0.5)
    # On day 20: 2, 3, 4 and 6 are uncut and open; only 3 goes by day 50. On day 50: 4 and 6; 4 goes.
    assert math.isclose(got[0].peer_removed_share, (1 / 4 + 1 / 2) / 2)


def test_price_index_follows_flats_not_their_mix(spark):
    rows, n = [], 0
    for flat in range(30):  # prices double from one quarter to the next; dear flats come late
        for quarter in (flat % 3, flat % 3 + 1):
            n += 1
            rows.append(listing(n, flat, quarter * 92 + 1, price=(1 + flat) * 2**quarter))
    rows += [listing(900, 900, 0, price=5), listing(901, 901, 800, price=1), listing(902, 901, 900, price=3), listing(903, 1, 93, price=None)]
    rows += [listing(910, 910, 1, price=77, region="periphery"), listing(911, 910, 5, price=7, region="periphery"), listing(912, 910, 100, price=21, region="periphery")]
    got = sorted(price_index.same_flat_price_index(table(spark, rows)).collect())
    hub = [r for r in got if r.region_group == "hub"]
    assert [r.pairs for r in hub] == [10, 20, 20, 10, 1, 1]
    assert [r["index"] and round(r["index"], 6) for r in hub] == [100, 200, 400, 800, None, None]
    # Within a quarter the last listing counts.
    assert [(r.quarter, r.pairs, round(r["index"], 6)) for r in got if r.region_group == "periphery"] == [(dt.date(2018, 1, 1), 1, 100), (dt.date(2018, 4, 1), 1, 300)]


def monthly(spark, until: dt.date):
    """Listings published in growing years with a busy March, each removed on the spot."""
    rows = []
    for year in range(2015, 2021):
        for month in range(1, 13):
            date = dt.date(year, month, 1)
            count = (10 + 2 * (year - 2015)) * (3 if month == 3 else 1)
            rows += [listing(len(rows) + i, 1, (date - DAY).days, 0) for i in range(count) if date < until]
    return table(spark, rows)


def test_forecast_continues_growth_and_seasons(spark):
    exported = dt.date(2019, 1, 1)
    got = {(r.event, r.month): r for r in forecast.activity_forecast(monthly(spark, dt.date(2020, 1, 1)), exported).collect()}
    assert len(got) == 48
    for event in ("published", "removed"):
        for month, count in ((3, 48), (4, 16)):
            r = got[event, dt.date(2018, month, 1)]
            assert r.actual == count and math.isclose(r.forecast, count)
        assert got[event, dt.date(2019, 3, 1)].actual is None and math.isclose(got[event, dt.date(2019, 3, 1)].forecast, 54)
    early = forecast.activity_forecast(monthly(spark, dt.date(2018, 1, 1)), exported).where("actual is not null").collect()
    assert {r.actual for r in early} == {0} and all(math.isclose(r.forecast, got[r.event, r.month].forecast) for r in early)
    none = forecast.activity_forecast(table(spark, []), exported).collect()
    assert len(none) == 48 and {r.forecast for r in none} == {0.0}


def test_words_of_descriptions(spark):
    texts = {1: "Ёлка, ёлка елка!", 2: "ЕЛКА у дома-2", 3: "дом abc", 4: None, 5: "дом"}
    rows = [listing(1, 1, 0, 30, price=100), listing(2, 2, 0, 31, price=300), listing(3, 3, 0, 5, price=50), listing(4, 4), listing(5, 5, 99)]
    listings = table(spark, rows).join(spark.createDataFrame(list(texts.items()), "listing_id long, description string"), "listing_id")
    got = {r.word: tuple(r)[2:] for r in wording.advert_wording(listings, day(50)).collect()}
    assert got == {"елка": (2, 0.5, 1.0, 4.0), "у": (1, 0.0, 1.0, 4.0), "дома": (1, 0.0, 1.0, 4.0), "дом": (1, 1.0, 0.5, 0.25)}


def test_words_of_repeated_empty_and_placeless_adverts(spark):
    at = dt.datetime(2018, 1, 1)
    rows = [
        (1, 10, at, 5.0, "балкон"), (1, 10, at, 5.0, "балкон"), (2, 10, at, 90.0, "балкон, вид"), (3, 11, at, 5.0, None), (6, 11, at, None, ""),
        (4, None, at, 5.0, "балкон"), (5, 12, at, 5.0, "балкон"), (7, 10, None, 5.0, "балкон"), (8, 99, at, 5.0, "балкон"),
    ]
    adverts = spark.createDataFrame([(i, flat, None, day, days, 100.0, 0, text) for i, flat, day, days, text in rows], ADVERTS_SCHEMA)
    flats = spark.createDataFrame([(10, 1, 50.0), (11, 1, 25.0), (12, None, 50.0)], "flat_id long, place_id long, total_area double").selectExpr("*", "1 rooms", "0 balconies")
    places = spark.createDataFrame([(1, "A", 1)], "place_id long, place_name string, kind_id long")
    listings = clean_listings(adverts, flats, places, spark.createDataFrame([(1, "город")], "kind_id long, kind_name string"), advert_columns=("description",))
    got = {tuple(r) for r in wording.advert_wording(listings, day(50)).collect()}
    assert got == {("hub", "балкон", 2, 0.5, 0.0, 0.5), ("hub", "вид", 1, 0.0, 0.5, 2 / 3)}
