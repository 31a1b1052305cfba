"""Scalar helpers: exact half-up rounding, labels, name cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.functions import (
    clean_place_name,
    month_label,
    percent,
    round_ratio,
    safe_ratio,
    season_label,
)


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "num,den,expected",
    [(1886, 4, 472), (1707, 4, 427), (1690, 4, 423), (1617, 3, 539), (1565, 3, 522), (1513, 3, 504), (0, 5, 0)],
)
def test_round_ratio_is_half_up(spark, num, den, expected):
    assert _one(spark, round_ratio(F.lit(num), F.lit(den))) == expected


@pytest.mark.parametrize("num,den,scale,expected", [(1, 8, 2, "0.13"), (1, 3, 2, "0.33"), (145, 1000, 2, "0.15"), (2, 3, 1, "0.7")])
def test_round_ratio_with_decimals(spark, num, den, scale, expected):
    assert str(_one(spark, round_ratio(F.lit(num), F.lit(den), scale))) == expected


def test_round_ratio_null_for_zero_divisor(spark):
    assert _one(spark, round_ratio(F.lit(3), F.lit(0))) is None


@pytest.mark.parametrize("part,whole,expected", [(532, 568, 94), (434, 463, 94), (374, 404, 93), (1, 2, 50), (1, 200, 1)])
def test_percent(spark, part, whole, expected):
    assert _one(spark, percent(F.lit(part), F.lit(whole))) == expected


def test_round_ratio_large_values_exact(spark):
    num, den = 10**15 + 1, 2
    assert _one(spark, round_ratio(F.lit(num), F.lit(den))) == (2 * num + den) // (2 * den)


def test_safe_ratio(spark):
    assert _one(spark, safe_ratio(F.lit(1), F.lit(0))) is None
    assert _one(spark, safe_ratio(F.lit(None).cast("double"), F.lit(2))) is None
    assert _one(spark, safe_ratio(F.lit(3), F.lit(2))) == 1.5


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("  Малое  Саье ", "Малое Саье"),
        ("Коёво", "Коево"),
        ("Ёлкино", "Елкино"),
        ("Дяво ", "Дяво"),
        ("Same", "Same"),
    ],
)
def test_clean_place_name(spark, raw, clean):
    assert _one(spark, clean_place_name(F.lit(raw))) == clean


def test_month_and_season_labels(spark):
    rows = spark.range(1, 14).select(
        F.col("id").cast("int").alias("m"),
        month_label(F.col("id").cast("int"), "en").alias("en"),
        month_label(F.col("id").cast("int"), "ru").alias("ru"),
        season_label(F.col("id").cast("int")).alias("season"),
    ).collect()
    by = {r["m"]: r for r in rows}
    assert by[1]["en"] == "January" and by[12]["ru"] == "Декабрь"
    assert by[13]["en"] is None and by[13]["season"] is None
    assert [by[m]["season"] for m in (12, 1, 2, 3, 6, 9)] == ["winter", "winter", "winter", "spring", "summer", "autumn"]
