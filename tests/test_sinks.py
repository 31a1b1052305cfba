"""Publishing: readers see only complete versions; reruns replace."""

from __future__ import annotations

import os

import pytest

from estatelens.sources.sinks import publish_table, publish_tables, published_versions, read_published


def test_publish_and_replace(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(5,), (6,), (7,)], "x int")
    _, n1 = publish_table(first, scratch, "t")
    assert n1 == 2
    back, n2 = publish_table(second, scratch, "t")
    assert n2 == 3 and back.count() == 3
    assert sorted(r["x"] for r in read_published(spark, scratch, "t").collect()) == [5, 6, 7]
    versions = published_versions(spark, scratch, "t")
    assert len(versions) == 2
    first_name = versions[0].rsplit("/", 1)[-1]
    assert published_versions(spark, scratch, "t", newest=True) == published_versions(spark, scratch, "t", after=first_name) == versions[1:]
    assert published_versions(spark, scratch, "t", prefix=first_name[:21]) == versions[:1]


def test_unmarked_version_is_invisible(spark, scratch):
    publish_table(spark.createDataFrame([(1,)], "x int"), scratch, "t")
    # A version folder without a publish marker, as a stopped run leaves it.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(scratch, "t", "v99999999999999999999-stopped", "data"))
    assert [r["x"] for r in read_published(spark, scratch, "t").collect()] == [1]


def test_expected_row_mismatch_is_not_published(spark, scratch):
    with pytest.raises(RuntimeError):
        publish_tables({"data": spark.createDataFrame([(1,)], "x int")}, scratch, "t", expected_rows={"data": 2})
    assert published_versions(spark, scratch, "t") == []


def test_export_dashboard_tables_counts_rows(spark, sf0001, scratch):
    from estatelens.plans import jobs

    out = jobs.export_dashboard_tables(spark, sf0001, out_root=scratch)
    rows = {r["table_name"]: r["rows"] for r in out.collect()}
    assert rows["time_on_market"] == jobs.time_on_market_report(spark, sf0001).count()
    assert rows["seasonality"] == jobs.seasonality_report(spark, sf0001).count()
    assert rows["settlements"] == jobs.settlement_report(spark, sf0001).count()
    again = {r["table_name"]: r["rows"] for r in jobs.export_dashboard_tables(spark, sf0001, out_root=scratch).collect()}
    assert again == rows
    assert read_published(spark, scratch, "settlements").count() == rows["settlements"]
    # The view shows the newest version alone.
    assert sorted(spark.table("dashboard_settlements").collect()) == sorted(read_published(spark, scratch, "settlements").collect())


def test_csv_round_trip_keeps_cyrillic_names_and_nulls(spark, sf0001, scratch):
    from estatelens.plans import jobs

    report = jobs.settlement_report(spark, sf0001)
    back, rows = publish_table(report, scratch, "settlements", fmt="csv")
    assert rows == report.count()
    again = read_published(spark, scratch, "settlements", fmt="csv", schema=report.schema)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, report.collect()))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))
    assert any(any("Ѐ" <= ch <= "ӿ" for ch in r["settlement"]) for r in again.collect())


def test_raw_exports_read_from_csv(spark, odd, scratch):
    from estatelens.sources.listings import load_listings
    from estatelens.sources.raw import RAW_SCHEMAS, read_raw

    for name in RAW_SCHEMAS:
        read_raw(spark, odd, name).write.option("header", "true").csv(os.path.join(scratch, f"{name}.csv"))
    from_csv = load_listings(spark, scratch, fmt="csv", options={"header": "true"})
    from_parquet = load_listings(spark, odd)
    key = lambda r: r["listing_id"]
    assert sorted(from_csv.collect(), key=key) == sorted(from_parquet.collect(), key=key)
