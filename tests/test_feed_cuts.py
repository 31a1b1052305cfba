"""First price cut per advert: the day-chunked computation against a plain
walk over each advert's sorted price events.

The feed rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from estatelens.operators.feed import first_price_cuts
from estatelens.sources.raw import ADVERT_CHANGES_SCHEMA


def _brute_force(rows):
    seen = {}
    for row in rows:
        seen.setdefault(row[0], row)
    by_advert = {}
    for change_id, advert_id, change_type, changed_at, _, new_price in seen.values():
        if change_type is not None and change_type.strip().lower() == "price":
            by_advert.setdefault(advert_id, []).append((changed_at, change_id, new_price))
    out = {}
    for advert_id, events in by_advert.items():
        # Spark orders nulls first in ascending order.
        events.sort(key=lambda e: (e[0] is not None, e[0] or dt.datetime.min, e[1]))
        cuts = [
            cur[0]
            for prev, cur in zip(events, events[1:])
            if prev[2] is not None and cur[2] is not None and cur[2] < prev[2] and cur[0] is not None
        ]
        if cuts:
            out[advert_id] = min(cuts)
    return out


def _run(spark, rows):
    df = spark.createDataFrame(rows, ADVERT_CHANGES_SCHEMA)
    return {r.advert_id: r.first_cut_at for r in first_price_cuts(df).collect()}


def test_cuts_across_day_borders_ties_and_nulls(spark):
    d = dt.datetime
    rows = [
        # a cut across midnight
        (1, 1, "price", d(2018, 3, 1, 23, 59), d(2018, 3, 2), 100.0),
        (2, 1, "price", d(2018, 3, 2, 0, 1), d(2018, 3, 2), 90.0),
        # same moment, order decided by change id (4 before 5)
        (5, 2, "price", d(2018, 3, 1, 12), d(2018, 3, 2), 100.0),
        (4, 2, "price", d(2018, 3, 1, 12), d(2018, 3, 2), 120.0),
        # a null price breaks the comparison, within a day and across days
        (6, 3, "price", d(2018, 3, 1, 10), d(2018, 3, 2), 100.0),
        (7, 3, "price", d(2018, 3, 2, 10), d(2018, 3, 2), None),
        (8, 3, "price", d(2018, 3, 3, 10), d(2018, 3, 3), 90.0),
        (9, 3, "price", d(2018, 3, 3, 11), d(2018, 3, 3), None),
        (10, 3, "price", d(2018, 3, 3, 12), d(2018, 3, 3), 80.0),
        # rising prices only, with a removal and an unrelated kind in between
        (11, 4, " PRICE", d(2018, 3, 1), d(2018, 3, 1), 100.0),
        (12, 4, "removed", d(2018, 3, 2), d(2018, 3, 2), None),
        (13, 4, "price", d(2018, 3, 3), d(2018, 3, 3), 110.0),
        # an event without a moment sorts first
        (14, 5, "price", None, d(2018, 3, 3), 200.0),
        (15, 5, "price", d(2018, 3, 1), d(2018, 3, 3), 100.0),
        # a repeated delivery counts once; the later, lower price is a cut
        (16, 6, "price", d(2018, 3, 1), d(2018, 3, 1), 300.0),
        (16, 6, "price", d(2018, 3, 1), d(2018, 3, 1), 300.0),
        (17, 6, "price", d(2018, 3, 5), d(2018, 3, 5), 299.0),
    ]
    got = _run(spark, rows)
    assert got == _brute_force(rows)
    assert set(got) == {1, 2, 5, 6}
    assert got[1] == d(2018, 3, 2, 0, 1)


def test_hot_advert_matches_brute_force(spark):
    rnd = random.Random(11)
    start = dt.datetime(2019, 1, 1)
    rows = []
    for change_id in range(1, 4001):
        advert = 1 if change_id % 3 else rnd.randint(2, 40)
        changed = None if rnd.random() < 0.01 else start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        kind = rnd.choice(["price", "price", "removed"])
        price = None if kind != "price" or rnd.random() < 0.05 else float(rnd.randint(90, 110))
        rows.append((change_id, advert, kind, changed, start, price))
    got = _run(spark, rows)
    assert got == _brute_force(rows)


def test_event_order_key_sorts_like_time_then_id(spark):
    from pyspark.sql import functions as F

    from estatelens.operators.feed import event_order

    d = dt.datetime
    times = [
        None, d(1, 1, 1), d(1969, 12, 31, 23, 59, 59, 999999), d(1970, 1, 1), d(2019, 5, 1, 12),
        d(9999, 12, 31, 23, 59, 59, 999999),
    ]
    ids = [None, -(2**63), -1, 0, 1, 2**63 - 1]
    rows = [(i, t, c) for i, (t, c) in enumerate((t, c) for t in times for c in ids)]
    df = spark.createDataFrame(rows, "n int, changed_at timestamp_ntz, change_id long")
    by_key = [r.n for r in df.orderBy(event_order()).collect()]
    by_pair = [r.n for r in df.orderBy(F.asc_nulls_first("changed_at"), F.asc_nulls_first("change_id")).collect()]
    assert by_key == by_pair
    assert len({r.k for r in df.select(event_order().alias("k")).collect()}) == len(rows)
