"""Physical plans: built-in expressions only, no cartesian products, one
scan of the adverts per task report, pruned columns and broadcast places."""

from __future__ import annotations

import pytest

from estatelens.operators import wording
from estatelens.plans import jobs
from estatelens.plans.duckdb_sql import reference_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = sorted(set(reference_sql()) - {"advert_state_upsert", "removal_events_stream", "ingest_listings",
                                            "listing_quality_report", "export_dashboard_tables"})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pair_generation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name


@pytest.mark.parametrize("name", ["time_on_market_report", "seasonality_report", "settlement_report"])
def test_task_reports_scan_adverts_once_with_pruned_columns(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "adverts.parquet" in line]
    assert len(scans) == 1
    assert "description" not in scans[0] and "total_images" not in scans[0]
    assert "BroadcastHashJoin" in plan


def test_date_only_jobs_skip_the_flats_join(spark, sf0001):
    plan = _plan(jobs.monthly_publications(spark, sf0001))
    assert "flats.parquet" not in plan


def test_descriptions_are_shuffled_once_and_not_for_the_flats_join(spark, sf0001, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    seen = []
    monkeypatch.setattr(wording, "materialize", lambda df: seen.append(_plan(df)) or df)
    try:
        jobs.advert_wording(spark, sf0001)
    finally:
        spark.conf.set(limit, before)
    assert len(seen) == 1
    lines = seen[0].splitlines()
    dealt = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(flat_id#" in line for line in lines)
    assert sum("description#" in line for line in dealt) == 1


def test_of_a_flat_only_the_last_removal_is_shuffled(spark, sf0001):
    lines = _plan(jobs.comparable_listings(spark, sf0001)).splitlines()
    dealt = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "flat_id#" in line]
    assert len(dealt) == 1 and "WindowGroupLimit" in dealt[0] and "row_number(), 1, Partial" in dealt[0]


@pytest.mark.parametrize("name", ["price_band_time_on_market", "price_per_m2_outliers", "yearly_market_summary", "monthly_trend"])
def test_large_groups_stay_spread_over_tasks(spark, sf0001, name):
    """With no join broadcast by size, rows are dealt out by a group's key only once they are aggregated."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    finally:
        spark.conf.set(limit, before)
    groups = ("region_group#", "settlement#", "group_key#", "year#", "month#", "band#")
    dealt = [i for i, line in enumerate(lines) if any(f"hashpartitioning({g}" in line for g in groups)]
    assert dealt
    for i in dealt:
        assert "Aggregate(" in lines[i + 1], "\n".join(lines[i:i + 3])
