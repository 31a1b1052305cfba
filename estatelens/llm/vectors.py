"""Vectors of whole numbers, and query vectors meeting all others in lanes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that one lane holds in memory, in bytes, and the least number of lanes.
LANE_BYTES, LEAST_LANES = 128 << 20, 24
LEAST, GREATEST = -(2**63), 2**63 - 1


def whole_vectors(vectors: DataFrame, scale: int, *further: str) -> DataFrame:
    """``vec_id``, any ``further`` columns, and ``vector`` with floor(scale * x) for each component.
    Rows without id or vector, or with a component that is null or not finite, are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id is not null and embedding is not null").where(F.forall("embedding", finite))
    return rows.select(F.col("vec_id").cast("long"), *further, whole.alias("vector"))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of large whole numbers; those beyond a long stop at its ends."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    a, b = ([[int(x) for x in row] for row in m] for m in (a, b))
    return np.array([[min(max(sum(map(int.__mul__, r, c)), LEAST), GREATEST) for c in b] for r in a], np.int64).reshape(len(a), len(b))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as exact 64-bit integers. Doubles are exact up to
    2^53; only vectors with components too large for that are multiplied again."""
    small = math.sqrt(2**53 / max(1, a.shape[1]))
    large_a, large_b = (np.abs(m).max(1, initial=0) >= small for m in (a, b))
    scores = np.empty((len(a), len(b)), np.int64)
    scores[np.ix_(~large_a, ~large_b)] = a[~large_a] @ b[~large_b].T
    scores[large_a] = exact_products(a[large_a], b)
    scores[np.ix_(~large_a, large_b)] = exact_products(a[~large_a], b[large_b])
    return scores


def by_length(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors by their length: places in the array, and a matrix of them."""
    ends = np.asarray(vectors.offsets)
    values, sizes = np.asarray(vectors.values), np.diff(ends)
    places = defaultdict(list)
    for i, size in enumerate(sizes.tolist()):
        places[size].append(i)
    return {size: (np.array(at), values[ends[at][:, None] + np.arange(size)]) for size, at in places.items()}


def in_lanes(batches: Iterator[pa.RecordBatch], index: Callable) -> Iterator[pa.RecordBatch]:
    """Build an ``index`` of each lane's candidates, which come first, and let the queries behind them search it."""
    lane, held, built = None, [], None
    for batch in batches:
        marks = 2 * np.asarray(batch.column("lane")) + np.asarray(batch.column("asks"))
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop == start:
                continue
            if marks[start] // 2 != lane:
                lane, held, built = marks[start] // 2, [], None
            part = batch.slice(start, stop - start)
            if marks[start] % 2 == 0:
                held.append(part)
            elif held or built:
                built = built or index(pa.Table.from_batches(held).combine_chunks())
                held = []
                yield from built.search(part)


def search_all(candidates: DataFrame, queries: DataFrame, index: Callable, schema: str) -> DataFrame:
    """Let every query meet every candidate.

    Candidates are dealt evenly to lanes of bounded size, whatever their ids and
    labels. Queries are sent to every lane and pass its candidates in blocks, so a
    task holds one lane and one block, and nothing goes through the driver. Both
    tables have the same columns, ``vec_id`` and ``vector`` among them.
    """
    count, longest = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    lanes = max(LEAST_LANES, math.ceil(count * (longest or 0) * 8 / LANE_BYTES))
    dealt = candidates.select(F.pmod(F.monotonically_increasing_id(), F.lit(lanes)).alias("lane"), F.lit(0).alias("asks"), *candidates.columns)
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), F.lit(1).alias("asks"), *candidates.columns)
    rows = dealt.unionByName(asked).repartition(lanes, "lane").sortWithinPartitions("lane", "asks")
    return rows.mapInArrow(partial(in_lanes, index=index), schema)
