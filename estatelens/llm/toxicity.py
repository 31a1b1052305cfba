"""Toxicity scores by sparse logistic regression over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import slices, whole_text
from estatelens.llm.words import WORDS_KEPT, WordNumbers

#: Weights: 2 to this power.
WEIGHT_BITS = 20
#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCUMENTS = 16_000
EPOCHS = 5
#: Patterns found in fewer labelled documents are not learned from.
LEAST_DOCUMENTS = 3
#: FTRL-proximal: step size, its damping, and the penalties on size and square of weights.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 8.0, 0.1
#: Toxic texts are rarer: each counts as the ratio of other to toxic ones, to this power.
BALANCE = 0.5
#: Odd factors that mix the hashes of neighbouring words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Patterns:
    """Hashed single words, word pairs, triples, and pairs with one word between."""

    def __init__(self) -> None:
        self.words, self.hashes = WordNumbers(), np.zeros(0, np.uint64)

    def of(self, texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct patterns of each text, as the text's number and the
        pattern's place among the weights, in order. Only places where ``wanted``
        holds are listed."""
        if len(self.words) > WORDS_KEPT:
            self.__init__()
        rows = [self.words.numbers(t.lower().split()) for t in texts]
        new, self.words.new = self.words.new, []
        fresh = [xxhash.xxh64_intdigest(w.strip(".,;:!?\"'()[]*").encode("utf-8", "surrogatepass")) for w in new]
        self.hashes = np.concatenate([self.hashes, np.array(fresh, np.uint64)])
        text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        keys = []
        for reach, hashes in self.hashed(self.hashes[np.concatenate(rows)]):
            place = (hashes * MIX[0] >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)
            first = text[:len(place)]
            found = wanted[place] & (first == text[reach:])  # patterns end with their text
            keys.append(first[found] << WEIGHT_BITS | place[found])
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return keys >> WEIGHT_BITS, keys & (1 << WEIGHT_BITS) - 1

    @staticmethod
    def hashed(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """How many words each kind of pattern reaches ahead, and the patterns from each word on."""
        one, two, three = MIX
        pairs = words[:-1] * one ^ words[1:] * two
        yield 0, words
        yield 1, pairs
        yield 2, pairs[:-1] * one ^ words[2:] * three
        yield 2, words[:-2] * two ^ words[2:] * one


def fit_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on the labelled texts of one task; send the weights that aren't zero."""
    patterns, places, sizes, labels = Patterns(), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
    everything = np.arange(1 << WEIGHT_BITS) > 0  # place 0 is for the constant
    for batch in slices(batches):
        text, place = patterns.of(batch.column("text").to_pylist(), everything)
        places.append(place.astype(np.int32)), sizes.append(np.bincount(text, minlength=batch.num_rows))
        labels += batch.column("toxic").to_pylist()
    place, text = np.concatenate(places), np.repeat(np.arange(len(labels)), np.concatenate(sizes))
    often = np.bincount(place, minlength=1 << WEIGHT_BITS) >= LEAST_DOCUMENTS
    often[0] = True
    learned = np.flatnonzero(often)
    kept = often[place]
    # Weights are numbered without gaps, so that they stay in the processor's cache.
    rows = np.split((np.cumsum(often) - 1)[place[kept]], np.cumsum(np.bincount(text[kept], minlength=len(labels)))[:-1])
    rows = [np.append(0, row) for row in rows]
    # Per weight: FTRL's shifted sum of slopes, the root of the sum of their squares, and the weight these give.
    z, root, weights = np.zeros((3, len(learned)))
    order = np.random.default_rng(5)
    toxic = sum(labels)
    counts_as = [1.0, (max(len(labels) - toxic, 1) / max(toxic, 1)) ** BALANCE]
    for _ in range(EPOCHS):
        for i in order.permutation(len(labels)):
            at = rows[i]
            w, before = weights[at], root[at]
            slope = counts_as[labels[i]] * (1 / (1 + np.exp(-min(max(w.sum(), -35), 35))) - labels[i])
            after = np.sqrt(before * before + slope * slope)
            shifted = z[at] + slope - (after - before) / ALPHA * w
            z[at], root[at] = shifted, after
            weights[at] = (np.clip(shifted, -L1, L1) - shifted) / ((BETA + after) / ALPHA + L2)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(learned[used]), pa.array(weights[used])], ["place", "weight"])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score each whole text for toxicity from 0 to 1.

    FTRL-proximal logistic regression sees each pattern of words that a text
    has once. Steps shrink per weight as it is used, and the L1 penalty leaves
    most weights at zero, so the broadcast model is small. It is fitted in one
    task on at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen by hash
    among the ``labels`` (``doc_id``, ``toxic``) where ``learn_from`` holds.

    Returns doc_id, score and predicted (1 from a score of 0.5 on), one row per
    row of ``docs`` (``doc_id``, ``text``). Null texts are empty and get the
    score of a text without words. Labels without id or value are left out; an
    id labelled more than once is toxic if any label says so. Without labels
    all scores are 0. Further columns are ignored.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").where(learn_from)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic")
    # The sample has a fixed size, so one task can hold it, and both its order and the fit are the same in every run.
    fitted = texts.repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic").mapInArrow(fit_weights, "place long, weight double").toPandas()
    weights = np.zeros(1 << WEIGHT_BITS, np.float32)
    weights[fitted["place"]] = fitted["weight"]
    used = np.flatnonzero(weights)
    model = spark.sparkContext.broadcast((used, weights[used]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, patterns = np.zeros(1 << WEIGHT_BITS), Patterns()
        weights[model.value[0]] = model.value[1]
        constant, used = weights[0], weights != 0
        used[0] = False
        for batch in slices(batches):
            text, place = patterns.of(batch.column("text").to_pylist(), used)
            sums = constant + np.bincount(text, weights[place], batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35))) if len(model.value[0]) else np.zeros(len(sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, predicted int")
