"""Quarterly price index from flats that were advertised more than once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.aggregates import count_rows, exact_sum
from estatelens.operators.derive import date_order

INDEX = "region_group string, quarter date, pairs long, index double"


def quarter_levels(links: pd.DataFrame) -> pd.DataFrame:
    """Least-squares level of each quarter of one region group.

    ``links`` has one row per pair of quarters: the number of flats and the sum
    of their logarithmic price changes. The earliest quarter has the index 100;
    quarters that no chain of pairs links to it have none."""
    quarters = np.array(sorted({*links["earlier"], *links["later"]}))
    a, b = (np.searchsorted(quarters, links[c]) for c in ("earlier", "later"))
    pairs, change = links["pairs"].to_numpy(float), links["change"].to_numpy(float)
    linked = np.arange(len(quarters)) == 0
    for _ in quarters:
        linked[b[linked[a]]] = linked[a[linked[b]]] = True
    matrix, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
        np.add.at(matrix, (i, j), sign * pairs)
    np.add.at(right, b, change)
    np.add.at(right, a, -change)
    levels = np.full(len(quarters), np.nan)
    levels[0] = 0
    free = np.flatnonzero(linked)[1:]
    levels[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    index = pd.Series(100 * np.exp(levels)).astype("Float64").where(linked, None)
    return pd.DataFrame({"region_group": links["region_group"].iloc[0], "quarter": quarters, "pairs": np.diag(matrix).astype(np.int64), "index": index})


def same_flat_price_index(listings: DataFrame) -> DataFrame:
    """Index of asking prices per region group and quarter of publication.

    Successive listings of a flat in different quarters make a pair: the last of
    one quarter and the first of the next that has any. So each flat and quarter
    becomes one row before they are put in order. Pairs are summed per two quarters,
    and only these few sums are solved for the levels that fit all changes best.
    """
    priced = listings.where("region_group is not null and price is not null")
    order = date_order("published_date")
    quarters = priced.groupBy("region_group", "flat_id", F.trunc("published_date", "quarter").alias("later")).agg(
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price")
    )
    of_flat = Window.partitionBy("region_group", "flat_id").orderBy("later")
    before = quarters.select(
        "region_group", "later", F.lag("later").over(of_flat).alias("earlier"),
        F.ln(F.col("first_price").cast("double") / F.lag("last_price").over(of_flat).cast("double")).alias("change"),
    )
    links = before.where("earlier is not null").groupBy("region_group", "earlier", "later").agg(
        count_rows().alias("pairs"), exact_sum("change").cast("double").alias("change")
    )
    return links.groupBy("region_group").applyInPandas(quarter_levels, INDEX)
