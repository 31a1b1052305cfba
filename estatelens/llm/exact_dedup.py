"""Exact duplicates of whole texts, found with counting quotient filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import stored, whole_text, with_row_id, without_rows

RUNS = "quotient long, remainder long, copies long"


class CountingQuotientFilter:
    """A multiset of 64-bit fingerprints without loss.

    The upper half of a fingerprint, the quotient, names a run; the lower
    half, the remainder, is kept in order within its run, with a counter
    beside it. Two filters merge by merging their sorted remainders.
    """

    def __init__(self, quotients: np.ndarray, run_ends: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.quotients, self.run_ends, self.remainders, self.counts = quotients, run_ends, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> "CountingQuotientFilter":
        """The filter of unsigned 64-bit fingerprints, each counted once or as often as ``counts`` says."""
        counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
        order = np.argsort(fingerprints, kind="stable")
        values = fingerprints[order]
        first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0) if len(values) else np.zeros(0, np.int64)
        totals = np.add.reduceat(counts[order], first) if len(first) else np.zeros(0, np.int64)
        values = values[first]
        quotients, run_starts = np.unique(values >> np.uint64(32), return_index=True)
        return cls(quotients, np.append(run_starts[1:], len(values)), values & np.uint64(0xFFFFFFFF), totals)

    def run_quotients(self) -> np.ndarray:
        """The quotient of each remainder."""
        return np.repeat(self.quotients, np.diff(self.run_ends, prepend=0)) if len(self.quotients) else self.quotients

    def fingerprints(self) -> np.ndarray:
        return self.run_quotients() << np.uint64(32) | self.remainders

    def merge(self, other: "CountingQuotientFilter") -> "CountingQuotientFilter":
        return self.of(
            np.concatenate([self.fingerprints(), other.fingerprints()]), np.concatenate([self.counts, other.counts])
        )


def partition_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the filter of one partition's fingerprints and send its slots."""
    parts = [np.asarray(b.column(0)).view(np.uint64) for b in batches]
    if parts:
        filled = CountingQuotientFilter.of(np.concatenate(parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (filled.run_quotients(), filled.remainders, filled.counts)],
            ["quotient", "remainder", "copies"],
        )


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slots of all partitions' filters, which arrive in order of
    quotient and remainder, and keep the fingerprints counted more than once.
    The last slot waits for the next batch, so memory holds one batch."""
    held = CountingQuotientFilter.of(np.zeros(0, np.uint64))

    def repeated(f: CountingQuotientFilter, stop: int | None) -> pa.RecordBatch:
        found = f.fingerprints()[:stop][f.counts[:stop] > 1]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["fingerprint"])

    for batch in batches:
        quotient, remainder, copies = (np.asarray(c) for c in batch.columns)
        arrived = quotient.astype(np.uint64) << np.uint64(32) | remainder.astype(np.uint64)
        merged = held.merge(CountingQuotientFilter.of(arrived, copies))
        if len(merged.counts):
            yield repeated(merged, -1)
            held = CountingQuotientFilter.of(merged.fingerprints()[-1:], merged.counts[-1:])
    yield repeated(held, None)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of a one-column table of longs that occur more than once."""
    slots = fingerprints.mapInArrow(partition_filter, RUNS)
    ordered = slots.repartition("quotient").sortWithinPartitions("quotient", "remainder")
    return ordered.mapInArrow(merge_filters, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose whole text is the same, byte for byte.

    Each partition counts text fingerprints in a quotient filter; the merged
    filters show which fingerprints repeat, and only texts with those are
    shuffled and compared as a whole. Copies are combined before the shuffle,
    so a text held by a third of all rows does not fill one task.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; a table read
    from storage): row_id, doc_id, keep_id, group_size, kept, text_sha256.
    The largest doc_id of a group stays; a null id counts as smaller than any
    other, and of rows that repeat the largest id one stays. A null text is
    empty. An empty table gives an empty result; further columns are ignored.
    """
    rows = with_row_id(docs.select("doc_id", whole_text().alias("text")))
    marked = rows.withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(marked.select("fingerprint")), "repeated-fingerprints")
    # One exact number orders rows by id, then by place; a number, unlike a pair, keeps the aggregation hash-based.
    span = F.lit(2**63 - 1).cast("decimal(19,0)")
    order = F.coalesce("doc_id", F.lit(-(2**63))).cast("decimal(19,0)") * span + F.col("row_id")
    groups = stored(
        marked.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"), F.max(order).alias("last"))
        .where("group_size > 1")
        .select(
            F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id",
            (F.col("last") - F.coalesce("keep_id", F.lit(-(2**63))).cast("decimal(19,0)") * span)
            .cast("long").alias("keep_row"),
        ),
        "equal-texts",
    )
    return (
        rows.select("row_id", "doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "row_id", "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.coalesce("keep_row", "row_id") == F.col("row_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return without_rows(docs, exact_duplicates(docs).where("not kept"))
