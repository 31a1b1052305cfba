"""The ingest and quality jobs write what they quarantine, and what they
write agrees with what they report."""

from __future__ import annotations

import tempfile

import pytest
from compare import diff_rows, duckdb_rows
from pyspark.sql import functions as F

from estatelens.plans import jobs
from estatelens.sources.listings import oversized_flats
from estatelens.sources.sinks import read_published


@pytest.fixture(scope="module")
def written(spark, odd):
    return jobs.ingest_listings(spark, odd, out_root=tempfile.mkdtemp(prefix="estatelens-run-"))


def test_ingest_publishes_listings_and_rejects(spark, odd, scratch):
    listings = jobs.ingest_listings(spark, odd, out_root=scratch)
    assert read_published(spark, scratch, "listings").count() == listings.count()
    rejects = read_published(spark, scratch, "listing_rejects")
    got = sorted((r["reason"], r["n"]) for r in rejects.groupBy("reason").agg(F.count("*").alias("n")).collect())
    _, expected = duckdb_rows(odd, """
        WITH a AS (SELECT DISTINCT ON (advert_id) * FROM adverts)
        SELECT 'negative_exposure', count(*) FROM a WHERE exposure_days < 0
        UNION ALL SELECT 'null_published', count(*) FROM a WHERE published_at IS NULL""")
    assert got == sorted((r, n) for r, n in expected if n > 0)
    assert listings.join(rejects.select(F.col("advert_id").alias("listing_id")), "listing_id", "left_semi").count() == 0


@pytest.mark.parametrize("name", ["time_on_market_report", "seasonality_report", "settlement_report", "market_entry_summary"])
def test_reports_read_the_written_listings(spark, odd, written, name):
    report = getattr(jobs, name)
    got = report(spark, odd, listings=written)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in report(spark, odd).collect()])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "flats.parquet" not in plan and "adverts.parquet" not in plan and "flat_id" not in plan


def test_quality_quarantine_agrees_with_report(spark, odd, scratch):
    report = {r["reason"]: r["rows"] for r in jobs.listing_quality_report(spark, odd, out_root=scratch).collect()}
    issues = read_published(spark, scratch, "advert_issues")
    written = {r["reason"]: r["rows"] for r in issues.groupBy("reason").agg(F.sum("rows").alias("rows")).collect()}
    assert {k: v for k, v in report.items() if v} == written
    assert report["repeated_row"] > 0
    assert issues.select("reason", "advert_id").distinct().count() == issues.count()
    assert issues.where("description is not null").count() > 0


def test_an_area_too_large_for_its_column_is_quarantined(spark):
    flats = spark.createDataFrame([(1, 50.0), (2, 1e9), (3, None), (4, -1.0)], "flat_id long, total_area double")
    assert [tuple(r) for r in oversized_flats(flats).collect()] == [("oversized_area", 2, 1e9)]
