"""Exact top-k search by inner product over whole-number vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import stored
from estatelens.llm.vectors import LEAST, by_length, products, search_all, whole_vectors

#: Queries of one tile, and candidates of one shard's tile.
QUERY_TILE, CANDIDATE_TILE = 512, 4096
#: Partial lists of a query are merged in so many branches, then as a whole.
BRANCHES = 16


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's ``k`` highest scores; of equal scores the first ones."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    room = k - above.sum(1, keepdims=True)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room)))[1].reshape(len(scores), k)


class Shard:
    """Candidates of one lane, searched tile by tile."""

    def __init__(self, rows: pa.Table, k: int):
        self.k, ids = k, np.asarray(rows.column("vec_id").combine_chunks())
        self.tiles = {}
        for size, (at, vectors) in by_length(rows.column("vector").combine_chunks()).items():
            order = np.argsort(ids[at], kind="stable")
            self.tiles[size] = ids[at[order]], vectors[order]

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(queries.column("vec_id"))
        for size, (at, wanted) in by_length(queries.column("vector")).items():
            if size not in self.tiles:
                continue
            candidates, there = self.tiles[size]
            for q in range(0, len(at), QUERY_TILE):
                own, merged = ids[at[q:q + QUERY_TILE], None], None
                for c in range(0, len(candidates), CANDIDATE_TILE):
                    seen = candidates[c:c + CANDIDATE_TILE]
                    scores = products(wanted[q:q + QUERY_TILE], there[c:c + CANDIDATE_TILE])
                    scores[own == seen] = LEAST
                    top = best(scores, self.k)
                    lists = np.take_along_axis(scores, top, 1), seen[top]
                    if merged:
                        lists = [np.concatenate(x, axis=1) for x in zip(merged, lists)]
                        order = np.lexsort((lists[1], ~lists[0]), axis=1)[:, :self.k]
                        lists = [np.take_along_axis(x, order, 1) for x in lists]
                    merged = tuple(lists)
                scores, seen = merged
                own = np.broadcast_to(own, seen.shape)
                real = own != seen
                yield pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (own, seen, scores)], ["query_id", "vec_id", "score"])


def top_candidates(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows nearest to each query row by inner product.

    Components become floor(scale * x), so products are whole numbers. Queries
    pass the candidates lane by lane; each task multiplies tiles of queries and of
    its own candidates, selects within the tile and keeps one list per query. The
    lists of the lanes are merged in branches and then as a whole, so what is
    shuffled depends on the queries and lanes, not on the candidates.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns query_id, rank (from
    1), vec_id, score; ties go to the smaller vec_id. Rows without id or vector,
    or with a component that is null or not finite, take no part; nor do vectors
    of a length other than the query's. Rows that repeat a query's id count as
    that query, not as its candidates, and the first by value asks; other repeated rows
    each count. An empty
    table gives an empty result. Further columns are ignored.
    """
    rows = whole_vectors(vectors, scale)
    queries = stored(whole_vectors(vectors.where(is_query), scale).groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-queries")
    found = search_all(rows, queries, partial(Shard, k=k), "query_id long, vec_id long, score long")
    order = [F.col("score").desc(), F.col("vec_id")]
    branch = found.withColumn("branch", F.spark_partition_id() % BRANCHES)
    branch = branch.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "branch").orderBy(*order))).where(F.col("rank") <= k)
    return (
        branch.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
