"""The conclusions table agrees with the jobs it summarises, and the outlier
flags catch prices typed a hundred times too small."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from estatelens.operators.quality import price_per_m2_outliers
from estatelens.plans import jobs
from estatelens.sources.listings import LISTING_SCHEMA


def test_market_entry_summary_agrees_with_its_parts(spark, sf001):
    rows = jobs.market_entry_summary(spark, sf001).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)

    fastest = {(r["choice"], r["value"]) for r in by_topic["fastest_segment"] if r["metric"] == "share"}
    expected = {
        (f"{r['region_group']} {r['bucket']}", r["share"])
        for r in jobs.extreme_segments(spark, sf001).collect() if r["end"] == "fastest"
    }
    assert fastest == expected
    report = {f"{r.region_group} {r.bucket}": r for r in jobs.time_on_market_report(spark, sf001).collect()}
    for r in by_topic["fastest_segment"]:
        if r["metric"] != "share":
            assert r["value"] == pytest.approx(float(report[r["choice"]][r["metric"]]))
    spread = {(r["metric"], m): r[m] for r in jobs.month_metric_spread(spark, sf001).collect() for m in ("spread", "ratio")}
    assert {(r["choice"], r["metric"]): r["value"] for r in by_topic["season_matters"]} == pytest.approx(spread)

    ratios = {r["metric"]: r["value"] for r in by_topic["hub_vs_periphery"]}
    assert ratios == pytest.approx(jobs.region_ratio(spark, sf001).first().asDict())

    months = sorted(int(r["choice"]) for r in by_topic.get("entry_month", []))
    assert months == sorted(r["month"] for r in jobs.shared_peak_months(spark, sf001).collect())

    best = [(r["choice"], r["value"]) for r in by_topic["attractive_settlement"]]
    expected_best = [(r["settlement"], float(r["rank_sum"])) for r in
                     sorted(jobs.attractive_settlements(spark, sf001).collect(), key=lambda r: r["pos"])]
    assert sorted(best) == sorted(expected_best)


def test_hundredfold_too_small_prices_are_flagged(spark):
    # Made-up listings: per m² prices near 100,000 in two places, with a few
    # prices typed a hundred times too small.
    rnd = random.Random(9)
    data, planted = [], set()
    for i in range(2000):
        place = "A" if i % 2 else "B"
        area = rnd.uniform(30, 90)
        ppm = rnd.uniform(80_000, 130_000)
        if i % 250 == 0:
            ppm /= 100
            planted.add(i)
        data.append((i, i, place, "town", "periphery", dt.date(2017, 1, 1), None,
                     Decimal(round(area * ppm, 2)).quantize(Decimal("0.01")),
                     Decimal(round(area, 2)).quantize(Decimal("0.01")), 2, 1))
    listings = spark.createDataFrame(data, LISTING_SCHEMA)
    flagged = {r["listing_id"] for r in price_per_m2_outliers(listings).where("is_outlier").collect()}
    assert flagged == planted
