"""Connected components of a graph of 64-bit nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import stored


class Forest:
    """Groups of the nodes 0 to n - 1, joined by arrays of links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (``a``, ``b``: longs) the root of its component.

    Each round every node hooks onto its smallest neighbour, in an order that a
    new random number shuffles, and the links move to where their ends have
    gone; the number of nodes shrinks by a constant factor a round. Rounds are
    written tables, so nothing is recomputed when an executor is lost. Returns
    ``node`` and ``root``, one row per node that has a link to another.
    """
    noise = np.random.default_rng(7)
    live = stored(links.where("a != b").distinct(), "links")
    steps: list[DataFrame] = []
    while not live.isEmpty():
        order = F.lit(int(noise.integers(2**63)))
        both = live.select("a", "b").union(live.select("b", "a"))
        hooked = both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(order)).alias("least"))
        step = stored(
            hooked.select(F.col("a").alias("node"), F.least("least", F.col("a").bitwiseXOR(order)).bitwiseXOR(order).alias("root")),
            "hooks",
        )
        ends = {side: step.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")) for side in "ab"}
        moved = live.join(ends["a"], "a").join(ends["b"], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        live = stored(moved.where("a != b").distinct(), "links")
        steps.append(step)
    if not steps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    reached = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        reached = reached.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return reached
