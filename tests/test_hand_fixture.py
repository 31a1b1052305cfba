"""Fifteen made-up listings that sit on both sides of every bucket edge,
with a leap day, zero exposure, zero area, open listings and a listing with
no settlement. Expected values were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from estatelens.operators import derive, seasonality, segments, settlements
from estatelens.plans import reports
from estatelens.sources.listings import LISTING_SCHEMA, clean_listings

ROWS = [
    # listing_id, settlement, kind, published, exposure, price, area, rooms, balconies
    (1, "HUB", "town", "2015-11-01", 30, 6000000, 50, 2, 1),
    (2, "HUB", "town", "2016-11-15", 0, 4000000, 25, 1, None),
    (3, "HUB", "town", "2016-10-01", 31, 5500000, 55, 2, 1),
    (4, "HUB", "town", "2017-10-20", 90, 7200000, 60, 2, 0),
    (5, "HUB", "town", "2016-02-29", 91, 9000000, 75, 3, 2),
    (6, "HUB", "town", "2017-04-20", 180, 6600000, 60, 2, 1),
    (7, "HUB", "town", "2018-11-30", 181, 8400000, 70, 2, 1),
    (8, "HUB", "town", "2018-02-10", None, 12000000, 80, 3, 1),
    (9, "Alpha", "town", "2014-12-20", 20, 3600000, 45, 2, 1),
    (10, "Alpha", "town", "2017-02-01", 260, 3850000, 55, 2, 1),
    (11, "Alpha", "town", "2018-10-05", None, 3000000, 40, 1, 0),
    (12, "Beta", "town", "2015-10-10", 25, 2800000, 40, 1, 1),
    (13, "Beta", "town", "2017-11-05", 340, 4200000, 0, 2, None),
    (14, "Gamma", "village", "2019-01-01", None, 2500000, 50, 2, 1),
    (15, None, None, "2016-11-11", 65, 3300000, 44, 1, 1),
]

WINDOW = (2015, 2018)


@pytest.fixture(scope="module")
def listings(spark):
    data = []
    for lid, stl, kind, pub, exp, price, area, rooms, balconies in ROWS:
        region = None if stl is None else ("hub" if stl == "HUB" else "periphery")
        data.append((
            lid, lid, stl, kind, region, dt.date.fromisoformat(pub), exp,
            Decimal(price) if price > 0 else None, Decimal(area) if area > 0 else None, rooms, balconies,
        ))
    return spark.createDataFrame(data, LISTING_SCHEMA)


def _by(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_time_on_market_report(listings):
    got = _by(reports.time_on_market_report(listings).collect(), "region_group", "bucket_order")
    expected = {
        ("hub", 1): (2, 0.14, 5000000.00, 37.50, 140000.00, 1, 1),
        ("hub", 2): (2, 0.14, 6350000.00, 57.50, 110000.00, 2, 0),
        ("hub", 3): (2, 0.14, 7800000.00, 67.50, 115000.00, 2, 1),
        ("hub", 4): (1, 0.07, 8400000.00, 70.00, 120000.00, 2, 1),
        ("hub", 5): (1, 0.07, 12000000.00, 80.00, 150000.00, 3, 1),
        ("periphery", 1): (2, 0.14, 3200000.00, 42.50, 75000.00, 1, 1),
        ("periphery", 4): (2, 0.14, 4025000.00, 55.00, 70000.00, 2, 1),
        ("periphery", 5): (2, 0.14, 2750000.00, 45.00, 62500.00, 1, 0),
    }
    assert set(got) == set(expected)
    for key, (n, share, price, area, ppm, rooms, balconies) in expected.items():
        row = got[key]
        assert row["n"] == n
        assert row["share"] == pytest.approx(n / 14)
        assert round(row["share"], 2) == share
        assert row["avg_price"] == pytest.approx(price)
        assert row["avg_area_m2"] == pytest.approx(area)
        assert row["avg_price_per_m2"] == pytest.approx(ppm)
        assert row["median_rooms"] == rooms
        assert row["median_balconies"] == balconies


def test_mean_of_ratios_not_ratio_of_means(listings):
    row = _by(reports.time_on_market_report(listings).collect(), "region_group", "bucket_order")[("hub", 1)]
    assert row["avg_price_per_m2"] == pytest.approx(140000.0)
    assert row["avg_price"] / row["avg_area_m2"] == pytest.approx(133333.333, rel=1e-6)


def test_seasonality_report(listings):
    got = _by(reports.seasonality_report(listings, WINDOW, WINDOW).collect(), "month")
    expected = {
        1: (0, 3, 5, 1, None, None),
        2: (3, 0, 3, 6, 113333.33, 70.00),
        4: (1, 0, 4, 6, 110000.00, 60.00),
        5: (0, 1, 5, 4, None, None),
        10: (4, 3, 2, 1, 91250.00, 48.75),
        11: (5, 3, 1, 1, 118750.00, 47.25),
        12: (0, 1, 5, 4, None, None),
    }
    assert set(got) == set(expected)
    for month, (pub, rem, pub_rank, rem_rank, ppm, area) in expected.items():
        row = got[month]
        assert (row["published"], row["removed"]) == (pub, rem)
        assert (row["published_rank"], row["removed_rank"]) == (pub_rank, rem_rank)
        assert row["published_per_year"] == pytest.approx(pub / 4)
        assert row["removed_per_year"] == pytest.approx(rem / 4)
        if ppm is None:
            assert row["avg_price_per_m2"] is None and row["avg_area_m2"] is None
        else:
            assert row["avg_price_per_m2"] == pytest.approx(ppm, abs=0.01)
            assert row["avg_area_m2"] == pytest.approx(area, abs=0.005)


def test_peak_months_pattern(listings):
    counts = seasonality.monthly_counts(listings, WINDOW, WINDOW)
    shared = sorted(r["month"] for r in seasonality.shared_peak_months(counts, 3).collect())
    exclusive = sorted((r["event"], r["month"]) for r in seasonality.exclusive_peak_months(counts, 3).collect())
    assert shared == [10, 11]
    assert exclusive == [("published", 2), ("removed", 1)]


def test_settlement_report(listings):
    got = _by(reports.settlement_report(listings).collect(), "settlement")
    expected = {
        "Alpha": (3, 2, 67, 75000.00, 46.67, 140.0),
        "Beta": (2, 2, 100, 70000.00, 40.00, 182.5),
        "Gamma": (1, 0, 0, 50000.00, 50.00, None),
    }
    assert set(got) == set(expected)
    for name, (n, removed, pct, ppm, area, days) in expected.items():
        row = got[name]
        assert (row["n"], row["removed"], row["removed_pct"]) == (n, removed, pct)
        assert row["avg_price_per_m2"] == pytest.approx(ppm)
        assert row["avg_area_m2"] == pytest.approx(area, abs=0.005)
        assert row["avg_exposure_days"] == (None if days is None else pytest.approx(days))


def _rows(df, *columns):
    """Rows as tuples in order, decimals as floats, numbers to 4 places."""
    plain = lambda v: round(float(v), 4) if isinstance(v, (float, Decimal)) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(*columns).collect()), key=str)


def test_segment_gaps_and_ends(listings):
    seg = segments.segment_measures(listings)
    gaps = ["price_gap", "price_per_m2_gap", "area_gap", "rooms_gap", "balconies_gap"]
    assert _rows(segments.fast_slow_gap(seg), "region_group", *gaps) == [
        ("hub", 3400000.0, -20000.0, 32.5, 0.5, 0.0),
        ("periphery", 825000.0, -5000.0, 12.5, 0.5, 0.0),
    ]
    assert _rows(segments.extreme_segments(seg), "region_group", "end", "bucket", "n", "avg_price") == [
        ("hub", "fastest", "0-30", 2, 5000000.0),
        ("hub", "slowest", "181+", 1, 8400000.0),
        ("periphery", "fastest", "0-30", 2, 3200000.0),
        ("periphery", "slowest", "181+", 2, 4025000.0),
    ]


def test_region_summary_and_ratio(listings):
    summary = segments.region_summary(listings)
    means = ["avg_price", "avg_area_m2", "avg_price_per_m2", "avg_rooms", "avg_balconies"]
    assert _rows(summary, "region_group", "n", "removed", "median_rooms", "median_balconies", *means) == [
        ("hub", 8, 7, 2, 1, 7337500.0, 59.375, 125000.0, 2.125, 1.0),
        ("periphery", 6, 4, 2, 1, 3325000.0, 46.0, 69000.0, 1.6667, 0.8),
    ]
    ratio = segments.region_ratio(summary).first()
    assert tuple(ratio) == pytest.approx((8 / 6, 7337500 / 3325000, 125 / 69, 59.375 / 46))


def test_layout_demand(listings):
    got = _rows(segments.layout_demand(listings), "region_group", "rooms", "balconies", "removed", "share", "demand_rank")
    assert got == sorted([
        ("hub", 2, 1, 4, 0.5714, 1), ("hub", 1, None, 1, 0.1429, 2), ("hub", 2, 0, 1, 0.1429, 2), ("hub", 3, 2, 1, 0.1429, 2),
        ("periphery", 2, 1, 2, 0.5, 1), ("periphery", 1, 1, 1, 0.25, 2), ("periphery", 2, None, 1, 0.25, 2),
    ], key=str)


def test_months_and_seasons(listings):
    counts = seasonality.monthly_counts(listings, WINDOW, WINDOW)
    ranks = {r["month"]: (r["published_rank"], r["removed_rank"]) for r in seasonality.month_ranks(counts).collect()}
    assert ranks == {1: (5, 1), 2: (3, 6), 4: (4, 6), 5: (5, 4), 10: (2, 1), 11: (1, 1), 12: (5, 4)}
    assert _rows(seasonality.monthly_price_area(listings, WINDOW), "month", "n", "avg_price_per_m2", "avg_area_m2") == sorted([
        (2, 3, 113333.3333, 70.0), (4, 1, 110000.0, 60.0), (10, 4, 91250.0, 48.75), (11, 5, 118750.0, 47.25),
    ], key=str)
    seasons = seasonality.season_profile(listings, WINDOW, WINDOW).where("event = 'published'")
    assert _rows(seasons, "season", "n", "avg_price_per_m2", "avg_area_m2") == [
        ("autumn", 9, 105000.0, 48.0), ("spring", 1, 110000.0, 60.0), ("winter", 3, 113333.3333, 70.0),
    ]


def test_settlement_shortlist(listings):
    shortlist = settlements.top_settlements(settlements.settlement_measures(listings), keep_measures=True)
    ranks = settlements.settlement_ranks(shortlist)
    assert _rows(ranks, "settlement", "volume_rank", "removal_rank", "speed_rank", "rank_sum") == [
        ("Alpha", 1, 2, 1, 4), ("Beta", 2, 1, 2, 5), ("Gamma", 3, 3, 3, 9),
    ]
    assert _rows(settlements.attractive_settlements(ranks, 2), "pos", "settlement") == [(1, "Alpha"), (2, "Beta")]
    assert _rows(settlements.top_removal_rate(shortlist, 2), "pos", "settlement", "removed_pct") == [(1, "Beta", 100), (2, "Alpha", 67)]
    first = settlements.top_settlements(shortlist, 1)
    assert _rows(settlements.shortlisted_listings(listings, first), "listing_id") == [(10,), (11,), (9,)]


def test_removal_rates_that_round_alike_keep_their_order(spark):
    """532 of 568 and 434 of 463 both print as 94 %; the unrounded shares decide."""
    counts = [("Murino", 568, 532), ("Kudrovo", 463, 434), ("Shushary", 404, 374)]
    table = spark.createDataFrame(counts, "settlement string, n long, removed long").selectExpr(
        "*", "removed / n AS removed_share", "CAST(round(100 * removed / n) AS INT) AS removed_pct", "0.0D AS avg_exposure_days"
    )
    assert _rows(settlements.top_removal_rate(table), "pos", "settlement", "removed_pct") == [
        (1, "Kudrovo", 94), (2, "Murino", 94), (3, "Shushary", 93),
    ]


def test_filters(listings):
    towns = derive.filter_settlement_type(listings, ("town",))
    assert {r["listing_id"] for r in towns.collect()} == set(range(1, 14))
    assert {r["listing_id"] for r in derive.filter_removed(listings).collect()} == set(range(1, 16)) - {8, 11, 14}


def test_raw_tables_become_listings(spark):
    """Made-up exports: a repeated advert, a rejected one, an unknown flat and an unknown place."""
    day = dt.datetime(2017, 3, 5, 12)
    adverts = spark.createDataFrame(
        [(1, 10, day, 4, 5e6), (1, 10, day, 4, 5e6), (2, 11, day, None, 0.0), (3, 12, day, -1, 1e6), (4, 99, day, 2, 1e6), (5, 13, day, 2, 1e6)],
        "advert_id long, flat_id long, published_at timestamp_ntz, exposure_days int, last_price double",
    )
    flats = spark.createDataFrame(
        [(10, 1, 50.0, 2, 1), (11, 2, 0.0, 1, None), (12, 2, 40.0, 1, 0), (13, None, 40.0, 1, 0)],
        "flat_id long, place_id long, total_area double, rooms int, balconies int",
    )
    places = spark.createDataFrame([(1, "Hub", 1), (2, " New   Field", None)], "place_id long, place_name string, kind_id long")
    kinds = spark.createDataFrame([(1, "town")], "kind_id long, kind_name string")
    got = clean_listings(adverts, flats, places, kinds)
    assert _rows(got, "listing_id", "settlement", "settlement_kind", "region_group", "price", "area_m2") == [
        (1, "Hub", "town", "hub", 5000000.0, 50.0),
        (2, "New Field", None, "periphery", None, None),
        (4, None, None, None, 1000000.0, None),
        (5, None, None, None, 1000000.0, 40.0),
    ]


def test_empty_input_gives_empty_tables(spark):
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    assert reports.time_on_market_report(empty).count() == 0
    assert reports.seasonality_report(empty).count() == 0
    assert reports.settlement_report(empty).count() == 0


def test_result_does_not_depend_on_partitioning(listings):
    base = sorted(map(tuple, reports.time_on_market_report(listings).collect()))
    shuffled = sorted(map(tuple, reports.time_on_market_report(listings.repartition(7)).collect()))
    assert base == shuffled
