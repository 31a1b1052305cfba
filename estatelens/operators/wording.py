"""Words in descriptions that go with fast sales or higher prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import safe_ratio
from estatelens.operators.aggregates import count_rows, exact_sum
from estatelens.operators.derive import price_per_m2
from estatelens.session import materialize


def russian_words(text: Column) -> Column:
    """Distinct runs of Russian letters, in lower case and with е for ё."""
    return F.array_distinct(F.regexp_extract_all(F.translate(F.lower(text), "ё", "е"), F.lit("[а-я]+"), F.lit(0)))


def advert_wording(listings: DataFrame, published_until: dt.date, fast: int = 30) -> DataFrame:
    """Per region group and word of the descriptions: listings with the word, how
    many of them left the market within ``fast`` days, and their mean price per m²
    relative to the region group's other listings.

    The others are never counted by themselves: they are the region group's totals
    less those of the word. Both come from one pass, in which every listing also
    counts for the null word. ``listings`` has the column ``description`` and one row
    per ``listing_id``; listings without a description, or published after
    ``published_until``, are left out.

    The descriptions, by far the longest column, are read apart and join the other
    columns by ``listing_id``. Cleaned listings are distinct by it already, so the
    descriptions are not shuffled again, and never for the join with the flats.
    """
    texts = listings.select("listing_id", "description").where("description is not null").distinct()
    rows = listings.where("region_group is not null").where(F.col("published_date") <= F.lit(published_until))
    rows = rows.select("listing_id", "region_group", F.coalesce(F.col("exposure_days") <= fast, F.lit(False)).alias("fast"), price_per_m2().alias("unit_price"))
    words = F.concat(F.array(F.lit(None).cast("string")), russian_words(F.col("description")))
    totals = [count_rows().alias("n"), F.count_if("fast").alias("fast"), exact_sum("unit_price").alias("price"), F.count("unit_price").alias("priced")]
    counted = materialize(
        rows.join(texts, "listing_id").select("region_group", F.explode(words).alias("word"), "fast", "unit_price").groupBy("region_group", "word").agg(*totals)
    )
    of_region = counted.where("word is null").select("region_group", *[F.col(c).alias(f"all_{c}") for c in ("n", "fast", "price", "priced")])
    other = lambda c: F.col(f"all_{c}") - F.coalesce(c, F.lit(0))
    # One row per region group.
    return counted.where("word is not null").join(F.broadcast(of_region), "region_group").select(
        "region_group", "word", "n", safe_ratio("fast", "n").alias("fast_share"), safe_ratio(other("fast"), other("n")).alias("other_fast_share"),
        (safe_ratio("price", "priced") / safe_ratio(other("price"), other("priced"))).alias("price_ratio"),
    )
