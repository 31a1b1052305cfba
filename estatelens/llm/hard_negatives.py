"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import stored
from estatelens.llm.vectors import GREATEST, LEAST, by_length, products, search_all, whole_vectors

#: Candidates with one centre, and anchors that are compared with them at a time.
CANDIDATE_TILE, ANCHOR_TILE = 2048, 256
#: Bits for each component of an anchor when it meets the one-bit codes.
ANCHOR_BITS = 6
#: Partial lists are merged in so many branches, then as a whole.
BRANCHES = 16
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    room = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, room)]), axis=-1).view(np.uint64)


class Codes:
    """One-bit codes of some vectors, taken from their common centre.

    A vector's difference from the centre is rotated; the signs are its code,
    kept with the difference's length and its alignment, the cosine between
    difference and code vector.
    """

    def __init__(self, vectors: np.ndarray):
        self.centre = vectors.mean(0)
        turned = (vectors - self.centre) @ rotation(vectors.shape[1])
        self.signs = packed(turned > 0)
        self.ones = np.bitwise_count(self.signs).sum(1)
        self.length = np.linalg.norm(turned, axis=1)
        self.alignment = np.minimum(1, np.abs(turned).sum(1) / np.maximum(self.length * np.sqrt(vectors.shape[1]), 1e-300))
        self.largest = np.linalg.norm(vectors, axis=1)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which values each inner product lies for certain.

        The anchors' components are rounded to a few bits, so that counting
        common bits gives their product with the code vectors. The part of a
        difference that is at right angles to its code is bounded by Cauchy-Schwarz:
        its length times that of the anchor's part at right angles to the code.
        """
        size = anchors.shape[1]
        turned = anchors @ rotation(size)
        low = turned.min(1, keepdims=True)
        step = np.maximum((turned.max(1, keepdims=True) - low) / (2**ANCHOR_BITS - 1), 1e-300)
        rounded = np.rint((turned - low) / step).astype(np.int64)
        common = np.zeros((len(anchors), len(self.signs)))
        for bit in range(ANCHOR_BITS):
            plane = packed(rounded >> bit & 1 == 1)
            for word in range(plane.shape[1]):
                common += np.bitwise_count(plane[:, None, word] & self.signs[None, :, word]) * float(1 << bit)
        near = low + step * rounded
        along = (2 * (low * self.ones + step * common) - near.sum(1, keepdims=True)) / np.sqrt(size)
        missed = np.linalg.norm(turned - near, axis=1)[:, None]
        norm = np.linalg.norm(turned, axis=1)[:, None]
        across = np.sqrt(np.maximum(norm**2 - np.maximum(np.abs(along) - missed, 0) ** 2, 0))
        middle = anchors @ self.centre[:, None] + self.length * self.alignment * along
        width = self.length * (self.alignment * missed + np.sqrt(1 - self.alignment**2) * across)
        width += 1e-9 * norm * (self.largest + np.linalg.norm(self.centre)) + 1e-6  # rounding of doubles
        return middle - width, middle + width


def windows(positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From which score to which a negative is hard: half of the positive's to 95 percent of it."""
    return -(-positives // 2), positives + -positives // 20


class Lane:
    """Candidates of one lane in tiles of like labels, with their codes."""

    def __init__(self, rows: pa.Table, k: int, same_label: bool):
        self.k, self.same_label, self.tiles = k, same_label, {}
        ids, labels = (np.asarray(rows.column(c).combine_chunks()) for c in ("vec_id", "label"))
        for size, (at, vectors) in by_length(rows.column("vector").combine_chunks()).items():
            order = np.lexsort((ids[at], labels[at]))
            cuts = range(0, len(at), CANDIDATE_TILE)
            self.tiles[size] = [
                (ids[at[o]], labels[at[o]], vectors[o], Codes(vectors[o])) for o in (order[c:c + CANDIDATE_TILE] for c in cuts)
            ]

    def search(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = (np.asarray(anchors.column(c)) for c in ("vec_id", "label"))
        positives = anchors.column("positives").to_pylist()
        for size, (at, vectors) in by_length(anchors.column("vector")).items():
            for start in range(0, len(at) if size in self.tiles else 0, ANCHOR_TILE):
                some = at[start:start + ANCHOR_TILE]
                yield from self.nearest(self.tiles[size], ids[some], labels[some], vectors[start:start + ANCHOR_TILE], [positives[i] for i in some])

    def nearest(self, tiles, ids, labels, vectors, positives) -> Iterator[pa.RecordBatch]:
        """For each anchor the ``k`` best candidates of its label, or, for each of its positives, of other labels and within the window."""
        asked = [(i, p["vec_id"], p["score"]) for i, row in enumerate(positives) for p in row or []]
        if self.same_label:
            asked = [(i, None, None) for i in range(len(ids))]
        if not asked:
            return
        owner = np.array([a[0] for a in asked])
        low, high = np.full(len(asked), LEAST), np.full(len(asked), GREATEST)
        if not self.same_label:
            low, high = windows(np.array([a[2] for a in asked], np.int64))
        best, found = np.full((len(asked), self.k), LEAST), np.full((len(asked), self.k), -1)
        filled = np.zeros((len(asked), self.k), bool)
        for others, other_labels, there, codes in tiles:
            allowed = ((labels[:, None] == other_labels) == self.same_label) & (ids[:, None] != others)
            if not allowed.any():
                continue
            least, most = codes.bounds(vectors)
            # A full list asks for more than its last score; of equal scores a smaller id may still come.
            wanted = np.maximum(low, np.where(filled.all(1), best[:, -1], LEAST))
            survives = allowed[owner] & (most[owner] >= wanted[:, None]) & (least[owner] <= high[:, None])
            columns = np.flatnonzero(survives.any(0))
            if not len(columns):
                continue
            scores = products(vectors, there[columns])[owner]
            fits = survives[:, columns] & (scores >= low[:, None]) & (scores <= high[:, None])
            scores = np.concatenate([best, scores], 1)
            names = np.concatenate([found, np.broadcast_to(others[columns], fits.shape)], 1)
            fits = np.concatenate([filled, fits], 1)
            order = np.lexsort((names, ~scores, ~fits), axis=1)[:, :self.k]
            best, found, filled = (np.take_along_axis(x, order, 1) for x in (scores, names, fits))
        row, _ = np.nonzero(filled)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids[owner[row]]), pa.array([asked[r][1] for r in row], pa.int64()), pa.array([asked[r][2] for r in row], pa.int64()),
                pa.array(found[filled]), pa.array(best[filled]),
            ],
            [c.split()[0] for c in FOUND.split(", ")],
        )


def first_ones(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key, merged in branches and then as a whole."""
    order = [F.col("score").desc(), F.col("vec_id")]
    ranked = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    return ranked(ranked(found.withColumn("branch", F.spark_partition_id() % BRANCHES), *keys, "branch"), *keys)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, scale: int = 256) -> DataFrame:
    """Mine the rows of another label that score from 50 to 95 percent of a positive's score.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product. For each of them the ``negatives`` highest scores in the
    window are returned. Anchors meet all rows in lanes. There, one-bit codes give an
    interval for every score, and only candidates whose interval reaches a wanted
    score are multiplied out. Components become floor(scale * x), so scores are whole.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score;
    ties go to the smaller id. Rows without id, label or vector, or with a component
    that is null or not finite, take no part; vectors of different length never meet.
    Of rows that repeat an anchor's id the first by label and vector is the anchor, and
    none is its candidate; other repeated rows each count. A positive score below 0
    has no negatives. An empty table gives an empty result; further columns are ignored.
    """
    whole = lambda df: whole_vectors(df, scale, F.col("label").cast("long").alias("label")).where("label is not null")
    none = F.lit(None).cast("array<struct<vec_id:long,score:long>>").alias("positives")
    rows = whole(vectors).select("*", none)
    anchors = stored(whole(vectors.where(is_anchor)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*", none), "anchors")
    close = search_all(rows, anchors, partial(Lane, k=positives, same_label=True), FOUND)
    close = first_ones(close.drop("positive_id", "positive_score"), ["anchor_id"], positives)
    lists = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asking = stored(anchors.drop("positives").join(lists, "vec_id"), "anchors-with-positives")
    hard = search_all(rows, asking, partial(Lane, k=negatives, same_label=False), FOUND)
    return first_ones(hard, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
