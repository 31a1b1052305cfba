"""Hot keys: one advert delivered thousands of times, one flat with a third
of all adverts, one agency with a third, and most listings in one place.
Results must equal the reference SQL on the same files, with adaptive
execution told to split every skewed join partition.

The tables are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import diff_rows, duckdb_rows

from estatelens.plans import jobs
from estatelens.plans.duckdb_sql import reference_sql

CHECKED = [
    "time_on_market_report", "seasonality_report", "settlement_report", "listing_quality_report",
    "relisted_flats", "agency_share", "monthly_trend", "yearly_market_summary", "price_revision_summary",
    "feed_snapshot_reconciliation", "open_stock_by_month", "settlement_kind_profile", "price_cut_before_removal",
]


@pytest.fixture(scope="module")
def skewed_dir():
    import tempfile

    rnd = random.Random(3)
    root = tempfile.mkdtemp(prefix="estatelens-skew-")
    kinds = pa.table({"kind_id": [1, 2], "kind_name": ["город", "деревня"]})
    places = pa.table({
        "place_id": [1, 2, 3, 4, 901],
        "place_name": ["Центр", "Малое  Поле", " Ёлкино", "Дальнее", "Елкино"],
        "kind_id": [1, 1, 2, 2, None],
    })
    n_flats = 3000
    flat_ids = list(range(1, n_flats + 1))
    place_of = [1 if rnd.random() < 0.7 else rnd.choice([2, 3, 4, 901]) for _ in flat_ids]
    flats = pa.table({
        "flat_id": flat_ids,
        "place_id": place_of,
        "total_area": [rnd.choice([0.0, 30.0, 45.5, 60.0, 82.3]) for _ in flat_ids],
        "living_area": [None] * n_flats, "kitchen_area": [None] * n_flats,
        "rooms": [rnd.randint(0, 4) for _ in flat_ids],
        "ceiling_height": [None] * n_flats,
        "floor": [rnd.randint(1, 9) for _ in flat_ids],
        "floors_total": [9] * n_flats,
        "is_apartment": [None] * n_flats, "open_plan": [False] * n_flats,
        "balconies": [rnd.choice([None, 0, 1, 2]) for _ in flat_ids],
        "airport_dist_m": [None] * n_flats, "center_dist_m": [None] * n_flats,
        "parks_3km": [None] * n_flats, "ponds_3km": [None] * n_flats,
    }, schema=pa.schema([
        ("flat_id", pa.int64()), ("place_id", pa.int64()), ("total_area", pa.float64()),
        ("living_area", pa.float64()), ("kitchen_area", pa.float64()), ("rooms", pa.int32()),
        ("ceiling_height", pa.float64()), ("floor", pa.int32()), ("floors_total", pa.int32()),
        ("is_apartment", pa.bool_()), ("open_plan", pa.bool_()), ("balconies", pa.int32()),
        ("airport_dist_m", pa.float64()), ("center_dist_m", pa.float64()), ("parks_3km", pa.int32()),
        ("ponds_3km", pa.int32()),
    ]))
    rows = []
    for advert_id in range(1, 12001):
        flat = 1 if advert_id % 3 == 0 else rnd.choice(flat_ids)
        published = dt.datetime(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 1500))
        exposure = None if rnd.random() < 0.15 else float(rnd.randint(0, 400))
        rows.append((advert_id, flat, 7001 if advert_id % 3 == 1 else rnd.choice([None, 5, 6]), published,
                     exposure, float(rnd.randint(1, 90) * 100000), 3, "текст"))
    hot = rows[0]
    rows += [hot] * 5000
    cols = list(zip(*rows))
    adverts = pa.table({
        "advert_id": pa.array(cols[0], pa.int64()), "flat_id": pa.array(cols[1], pa.int64()),
        "agency_id": pa.array(cols[2], pa.int64()), "published_at": pa.array(cols[3], pa.timestamp("us")),
        "exposure_days": pa.array(cols[4], pa.float64()), "last_price": pa.array(cols[5], pa.float64()),
        "total_images": pa.array(cols[6], pa.int32()), "description": pa.array(cols[7], pa.string()),
    })
    events = []
    for change_id in range(1, 6001):
        advert = 3 if change_id % 3 == 0 else rnd.randint(1, 12000)
        changed = dt.datetime(2017, 7, 1) + dt.timedelta(minutes=rnd.randint(0, 900_000))
        kind = rnd.choice(["price", " PRICE", "removed"])
        events.append((change_id, advert, kind, changed, changed + dt.timedelta(hours=rnd.randint(0, 500)),
                       float(rnd.randint(1, 90) * 100000) if "price" in kind.lower() else None))
    events += [events[5]] * 2000
    ecols = list(zip(*events))
    changes = pa.table({
        "change_id": pa.array(ecols[0], pa.int64()), "advert_id": pa.array(ecols[1], pa.int64()),
        "change_type": pa.array(ecols[2], pa.string()), "changed_at": pa.array(ecols[3], pa.timestamp("us")),
        "received_at": pa.array(ecols[4], pa.timestamp("us")), "new_price": pa.array(ecols[5], pa.float64()),
    })
    for name, table in [("place_kinds", kinds), ("places", places), ("flats", flats), ("adverts", adverts),
                        ("advert_changes", changes)]:
        pq.write_table(table, os.path.join(root, f"{name}.parquet"), row_group_size=2000)
    return root


@pytest.fixture()
def split_skew(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", CHECKED)
def test_hot_keys_give_exact_results(spark, skewed_dir, split_skew, name):
    df = getattr(jobs, name)(spark, skewed_dir)
    _, expected = duckdb_rows(skewed_dir, reference_sql()[name])
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
