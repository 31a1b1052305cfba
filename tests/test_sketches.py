"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd

from estatelens.operators.sketches import approx_distinct_flats, approx_price_per_m2_quantiles
from estatelens.sources.listings import load_listings


def test_quantiles_are_observed_values_within_one_percent_rank(spark, sf001):
    listings = load_listings(spark, sf001)
    got = approx_price_per_m2_quantiles(listings).toPandas().set_index("settlement")
    pdf = listings.selectExpr("settlement", "CAST(price AS DOUBLE) / CAST(area_m2 AS DOUBLE) AS v").toPandas()
    pdf = pdf.dropna()
    for settlement, values in pdf.groupby("settlement")["v"]:
        ordered = sorted(values)
        n = len(ordered)
        row = got.loc[settlement]
        assert row["n"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = row[col]
            assert v in set(ordered)
            lo = ordered.index(v) + 1
            hi = n - ordered[::-1].index(v)
            target = p * n
            slack = max(0.01 * n, 1.0)
            assert lo - slack <= target <= hi + slack, (settlement, col)


def test_distinct_estimates_within_five_percent_and_exact_when_small(spark, sf001):
    listings = load_listings(spark, sf001, advert_columns=("agency_id",))
    got = approx_distinct_flats(listings).toPandas()
    exact = (
        listings.where("settlement IS NOT NULL")
        .selectExpr("settlement", "year(published_date) AS year", "flat_id", "agency_id")
        .toPandas()
        .groupby(["settlement", "year"])
        .agg(listings=("flat_id", "size"), flats=("flat_id", "nunique"), agencies=("agency_id", "nunique"))
        .reset_index()
    )
    merged = got.merge(exact, on=["settlement", "year"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["listings"] == merged["listings_exact"]).all()
    for col in ("flats", "agencies"):
        small = merged[merged[f"{col}_exact"] < 100]
        assert (small[col] == small[f"{col}_exact"]).all()
        big = merged[merged[f"{col}_exact"] >= 100]
        if len(big):
            within = (big[col] - big[f"{col}_exact"]).abs() <= 0.05 * big[f"{col}_exact"]
            assert within.mean() >= 0.95


def test_hll_many_groups_of_known_size(spark):
    df = spark.range(0, 300_000).selectExpr("CAST(id % 30 AS STRING) AS settlement", "id AS flat_id",
                                            "CAST(NULL AS BIGINT) AS agency_id",
                                            "DATE'2017-03-01' AS published_date")
    rows = approx_distinct_flats(df).collect()
    assert len(rows) == 30
    assert all(math.isclose(r["flats"], 10_000, rel_tol=0.05) for r in rows)
    assert all(r["agencies"] == 0 for r in rows)
    assert isinstance(pd.DataFrame([r.asDict() for r in rows]), pd.DataFrame)
