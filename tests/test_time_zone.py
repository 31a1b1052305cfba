"""Results do not depend on the session time zone: every time in the
exports is a wall-clock time without zone."""

from __future__ import annotations

import pytest
from compare import diff_rows, duckdb_rows

from estatelens.plans import jobs
from estatelens.plans.duckdb_sql import reference_sql

NAMES = ["monthly_publications", "seasonality_report", "monthly_price_area", "exposure_from_feed",
         "late_feed_events", "removal_events_stream", "open_stock_by_month", "listing_features"]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_time_zone(spark, odd, far_zone, name):
    df = getattr(jobs, name)(spark, odd)
    _, expected = duckdb_rows(odd, reference_sql()[name])
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
