"""Remove passages that an earlier document has already, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import stored, whole_text, with_row_id

#: Bytes of an anchor. Each window is filed under the smallest anchor hash within it.
ANCHOR = 20
#: Documents that travel together: 2 to this power.
BATCH_BITS = 7
#: Stretches with one anchor are sent window by window if more of them differ.
CROWDED = 1000
#: Text behind one slice of the stretches, and the least number of slices.
SLICE_BYTES, LEAST_SLICES = 16 << 20, 16
#: An anchor in this share of all documents is common. One in so many batches is looked at to find these.
COMMON, ONE_IN = 0.02, 16
#: Texts are read in pieces of so many windows.
PIECE = 1 << 20

#: What is known of a stretch: nothing; all its windows are in an earlier document; they must be compared.
FREE, REPEATED, COMPARE, COMPARE_CROWDED = range(4)
ROWS = "batch long, kind int, slice int, row_id long, doc_id long, data binary"
TEXT = 9
#: Stands for a null id.
NO_ID = -(2**63)
BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    row = np.full(count, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


UP, DOWN = powers(BASE, PIECE + 4096), powers(pow(BASE, -1, 2**64), PIECE + 4096)
BYTE_CODES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def stretches(text: np.ndarray, length: int) -> np.ndarray:
    """Cut the windows of ``length`` bytes into stretches that share their
    smallest anchor hash: rows of anchor, content hash, first window, windows.
    Equal windows have equal anchors, wherever they are."""
    found = []
    for piece in range(0, max(0, len(text) - length + 1), PIECE):
        part = text[piece:piece + PIECE + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * UP[:len(part)], out=sums[1:])
        least = scramble((sums[ANCHOR:] - sums[:-ANCHOR]) * DOWN[:len(part) - ANCHOR + 1])
        reach, wanted = 1, length - ANCHOR + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        starts = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        counts = np.diff(np.append(starts, len(least)))
        content = scramble((sums[starts + counts + length - 1] - sums[starts]) * DOWN[starts])
        found.append(np.stack([least[starts], content, (starts + piece).astype(np.uint64), counts.astype(np.uint64)]))
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.uint64)


def planes(x: np.ndarray, width: int = 8) -> bytes:
    """Numbers as planes of bytes, which compress well where upper bytes agree."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def numbers(data: bytes, width: int = 8) -> np.ndarray:
    row = np.zeros((len(data) // width, 8), np.uint8)
    row[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return row.view(np.uint64).ravel()


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Rows with the same ``key``, which come one after the other."""
    held, current = [], None
    for batch in batches:
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start and held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            if stop > start:
                current = int(keys[start])
                held.append(batch.slice(start, stop - start))
    if held:
        yield current, pa.Table.from_batches(held)


def sent(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 6
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in ROWS.split(", ")])


class Batch:
    """Some documents, their stretches, and the order in which these are sent to slices."""

    def __init__(self, table: pa.Table, length: int, slices: int, common: np.ndarray):
        self.row_ids, self.doc_ids = (np.asarray(table.column(c)) for c in ("row_id", "doc_id"))
        self.texts = [np.frombuffer(t, np.uint8) for t in table.column("data").to_pylist()]
        self.length, self.slices = length, slices
        cut = [stretches(t, length) for t in self.texts]
        self.place = np.repeat(np.arange(len(cut)), [c.shape[1] for c in cut])
        anchor, content, first, count = np.concatenate(cut, axis=1)
        slice_ = (anchor >> np.uint64(48)) % np.uint64(slices)
        order = np.argsort(slice_, kind="stable")
        self.place, self.anchor, self.content, self.slice = self.place[order], anchor[order], content[order], slice_[order].astype(np.int64)
        self.filed = np.flatnonzero(~np.isin(self.anchor, common))
        self.first, self.count = first[order].astype(np.int64), count[order].astype(np.int64)

    def by_slice(self, slice_: np.ndarray) -> Iterator[tuple[int, slice]]:
        cuts = np.append(np.flatnonzero(np.diff(slice_, prepend=-1)), len(slice_))
        return ((int(slice_[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]))

    def windows(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """What is to be compared: document and start of each window, and the
        parcels to send, each with its slice, ids, sizes, bytes, and the windows
        that its answers are for. Stretches go whole. Those of a crowded anchor go as
        single windows, each distinct one once with its first document, so that
        a passage which very many documents share neither fills one task nor travels often."""
        own = np.flatnonzero(marks == COMPARE)
        crowded = np.flatnonzero(marks == COMPARE_CROWDED)
        take = lambda at, sizes: [self.texts[self.place[i]][self.first[i]:self.first[i] + n + self.length - 1] for i, n in zip(at, sizes)]
        spread = lambda at: (np.repeat(self.place[at], self.count[at]), np.repeat(self.first[at] - np.cumsum(self.count[at]) + self.count[at], self.count[at]) + np.arange(self.count[at].sum()))
        place, start = (np.concatenate(x) for x in zip(spread(own), spread(crowded)))
        parcels, base = [], int(self.count[own].sum())
        ends = np.cumsum(self.count[own])
        for slice_, at in self.by_slice(self.slice[own]):
            data = take(own[at], self.count[own[at]])
            answers = np.arange(ends[at][0] - self.count[own[at]][0], ends[at][-1])
            parcels.append((slice_, self.doc_ids[self.place[own[at]]], np.array([len(d) for d in data]), np.concatenate(data), answers))
        if len(crowded):
            grid = np.stack([self.texts[p][s:s + self.length] for p, s in zip(place[base:], start[base:])])
            distinct, which = np.unique(grid.view(f"V{self.length}").ravel(), return_inverse=True)
            earliest = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(earliest, which, self.doc_ids[place[base:]])
            content = distinct.view(np.uint8).reshape(-1, self.length)
            slice_ = (scramble((BYTE_CODES[content] * UP[:self.length]).sum(1, dtype=np.uint64)) >> np.uint64(48)) % np.uint64(self.slices)
            order = np.argsort(slice_, kind="stable")
            for s, at in self.by_slice(slice_[order].astype(np.int64)):
                parcels.append((s, earliest[order[at]], np.full(len(order[at]), self.length), content[order[at]].ravel(), (order[at], which, earliest)))
        return place, start, parcels


def count_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors that several documents of a batch have, and in how many they are."""
    for _, table in groups(batches, "batch"):
        found = [np.unique(stretches(np.frombuffer(t, np.uint8), length)[0]) for t in table.column("data").to_pylist()]
        anchors, documents = np.unique(np.concatenate(found), return_counts=True)
        several = documents > 1
        yield pa.RecordBatch.from_arrays([pa.array(anchors[several].view(np.int64)), pa.array(documents[several])], ["anchor", "documents"])


def common_anchors(texts: DataFrame, length: int, share: float, one_in: int) -> np.ndarray:
    """Anchors in at least this share of the documents, by a sample of batches.
    There are at most as many as a document has anchors, divided by ``share``."""
    sample = texts.where(F.pmod(F.xxhash64("batch"), F.lit(one_in)) == 0)
    counts = sample.mapInArrow(partial(count_anchors, length=length), "anchor long, documents long")
    least = max(2, share * sample.count())
    found = counts.groupBy("anchor").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("anchor").toPandas()
    return np.sort(found["anchor"].to_numpy(np.int64).view(np.uint64))


def file_stretches(batches: Iterator[pa.RecordBatch], length: int, slices: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for number, table in groups(batches, "batch"):
        batch = Batch(table, length, slices, common)
        ids = batch.doc_ids[batch.place]
        yield sent([
            (number, 0, s, None, None, planes(batch.anchor[at], 6) + planes(batch.content[at]) + planes(ids[at]))
            for s, at in ((s, batch.filed[part]) for s, part in batch.by_slice(batch.slice[batch.filed]))
        ])


def mark_stretches(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """Compare the stretches of one slice by anchor and content."""
    for slice_, table in groups(batches, "slice"):
        data = table.column("data").to_pylist()
        sizes = [len(d) // 22 for d in data]
        anchor = np.concatenate([numbers(d[:6 * n], 6) for d, n in zip(data, sizes)])
        content = np.concatenate([numbers(d[6 * n:14 * n]) for d, n in zip(data, sizes)])
        doc = np.concatenate([numbers(d[14 * n:]) for d, n in zip(data, sizes)]).view(np.int64)
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc = anchor[order], content[order], doc[order]
        new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
        new_content = new_anchor | (np.diff(content, prepend=~content[:1]) != 0)
        of_anchor = np.cumsum(new_anchor) - 1
        repeated = doc > doc[new_content][np.cumsum(new_content) - 1]
        starts = np.flatnonzero(new_anchor)
        several = (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)) & (np.add.reduceat(new_content.astype(np.int64), starts) > 1)
        compared = several[of_anchor] & ~repeated
        crowded = np.bincount(of_anchor, compared)[of_anchor] > crowd
        marks = np.empty(len(doc), np.uint8)
        marks[order] = np.select([repeated, compared & crowded, compared], [REPEATED, COMPARE_CROWDED, COMPARE], FREE)
        parts = np.split(marks, np.cumsum(sizes)[:-1])
        yield sent([(b, 0, slice_, None, None, m.tobytes()) for b, m in zip(table.column("batch").to_pylist(), parts)])


def with_marks(table: pa.Table, length: int, slices: int, common: np.ndarray) -> tuple[Batch, np.ndarray, np.ndarray]:
    """A batch, the marks of its stretches, and the answers for its windows. Stretches
    with a common anchor weren't filed; their windows are always spread and compared."""
    kind = np.asarray(table.column("kind"))
    joined = lambda k: np.frombuffer(b"".join(table.filter(pa.array(kind == k)).column("data").to_pylist()), np.uint8)
    batch = Batch(table.filter(pa.array(kind == TEXT)), length, slices, common)
    marks = np.full(len(batch.anchor), COMPARE_CROWDED, np.uint8)
    marks[batch.filed] = joined(0)
    return batch, marks, joined(1)


def send_windows(batches: Iterator[pa.RecordBatch], length: int, slices: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for number, table in groups(batches, "batch"):
        batch, marks, _ = with_marks(table, length, slices, common)
        parcels = batch.windows(marks)[2]
        yield sent([
            (number, 1, s, i, len(ids), planes(ids) + planes(sizes) + data.tobytes()) for i, (s, ids, sizes, data, _) in enumerate(parcels)
        ])


def equal_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order windows as a suffix array would, and number the equal ones alike.

    Built column by column from the right: each round puts one more symbol
    before every window's part so far. Read in the order reached, these symbols
    are the next part of the collection's Burrows-Wheeler transform; sorting them
    stably gives the order of the longer parts. Two neighbours share their whole
    prefix if they did so before and got the same symbol.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for column in range(length - 1, -1, -1):
        symbols = data[starts[order] + column]
        by = np.argsort(symbols, kind="stable")
        order, symbols, group = order[by], symbols[by], group[by]
        group = np.cumsum(np.append(False, (np.diff(symbols) != 0) | (np.diff(group) != 0))[:len(order)])
    return order, group


def compare_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Tell for each window of a slice whether an earlier document has it."""
    for slice_, table in groups(batches, "slice"):
        parcels = list(zip(table.column("doc_id").to_pylist(), table.column("data").to_pylist()))
        ids = np.concatenate([numbers(d[:8 * n]) for n, d in parcels]).view(np.int64)
        sizes = np.concatenate([numbers(d[8 * n:16 * n]) for n, d in parcels]).astype(np.int64)
        data = np.frombuffer(b"".join(d[16 * n:] for n, d in parcels), np.uint8)
        count = sizes - length + 1
        starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(count) + count, count) + np.arange(count.sum())
        doc = np.repeat(ids, count)
        order, group = equal_windows(data, starts, length)
        first = np.minimum.reduceat(doc[order], np.flatnonzero(np.diff(group, prepend=-1)))
        earlier = np.empty(len(doc), np.uint8)
        earlier[order] = first[group] < doc[order]
        ends = np.cumsum(np.add.reduceat(count, np.cumsum([0, *[n for n, _ in parcels]])[:-1]))
        yield sent([
            (b, 1, slice_, i, None, e.tobytes())
            for b, i, e in zip(table.column("batch").to_pylist(), table.column("row_id").to_pylist(), np.split(earlier, ends[:-1]))
        ])


def cut_texts(batches: Iterator[pa.RecordBatch], length: int, slices: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for _, table in groups(batches, "batch"):
        batch, marks, answers = with_marks(table, length, slices, common)
        place, start, parcels = batch.windows(marks)
        covered, at = np.zeros(len(place), bool), 0
        for _, _, sizes, _, windows in parcels:
            got = answers[at:at + int((sizes - length + 1).sum())].astype(bool)
            at += len(got)
            if isinstance(windows, tuple):
                distinct, which, earliest = windows
                found = np.zeros(len(earliest), bool)
                found[distinct] = got
                covered[-len(which):] |= found[which]
            else:
                covered[windows] = got
        if parcels and isinstance(parcels[-1][4], tuple):
            _, which, earliest = parcels[-1][4]
            covered[-len(which):] |= earliest[which] < batch.doc_ids[place[-len(which):]]
        whole = np.flatnonzero(marks == REPEATED)
        place = np.concatenate([place[covered], batch.place[whole]])
        first = np.concatenate([start[covered], batch.first[whole]])
        last = np.concatenate([start[covered] + length, batch.first[whole] + batch.count[whole] + length - 1])
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], np.arange(len(batch.texts) + 1))
        spans, kept = [], []
        for i, text in enumerate(batch.texts):
            of = order[bounds[i]:bounds[i + 1]]
            depth = np.bincount(first[of], minlength=len(text) + 1) - np.bincount(last[of], minlength=len(text) + 1)
            removed = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            kept.append(text[~removed].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(batch.row_ids), pa.array([None if d == NO_ID else int(d) for d in batch.doc_ids], pa.int64()), pa.array([len(t) for t in batch.texts], pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
            ],
            ["row_id", "doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = 50, crowd: int = CROWDED, common: float = COMMON, one_in: int = ONE_IN) -> DataFrame:
    """Cut out every byte within a string of ``length`` bytes that also starts in
    a document with a smaller doc_id. Strings are judged on the input.

    Windows are filed by the smallest anchor hash within them, so equal windows
    meet. Stretches of windows with one anchor whose bytes an earlier document
    has as a whole need no more work. The other windows of anchors that several
    documents share are compared byte by byte, in the order that a suffix array
    of them has; with more than ``crowd`` stretches, an anchor's windows are
    spread over all tasks. Anchors in ``common`` of all documents, such as those of a
    licence line, go this way without being filed, so no task gathers what a large part
    of the corpus shares; which anchors these are is judged by one in ``one_in`` batches
    and changes no result. Texts move in batches; only marks come back to them.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; a table read from
    storage): row_id, doc_id, n_bytes, removed (start and end of each cut, in
    bytes) and kept (the bytes left). A null text is empty. A null doc_id counts
    as smaller than any other; rows of equal id do not affect each other.
    Further columns are ignored.
    """
    rows = with_row_id(docs.select("doc_id", whole_text().alias("text")))
    slices = max(LEAST_SLICES, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES)
    texts = rows.select(
        F.shiftright("row_id", BATCH_BITS).alias("batch"), F.lit(TEXT).alias("kind"), F.lit(0).alias("slice"), "row_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.encode("text", "UTF-8").alias("data"),
    )

    def gathered(df: DataFrame, by: str, *then: str | Column) -> DataFrame:
        return df.repartition(by).sortWithinPartitions(by, *then)

    step = {"length": length, "slices": slices, "common": common_anchors(texts, length, common, one_in)}
    filed = texts.mapInArrow(partial(file_stretches, **step), ROWS)
    marks = stored(gathered(filed, "slice", "batch").mapInArrow(partial(mark_stretches, crowd=crowd), ROWS), "passage-marks")
    in_order = ("kind", F.when(F.col("kind") == 0, F.col("slice")), "row_id")
    windows = gathered(texts.union(marks), "batch", *in_order).mapInArrow(partial(send_windows, **step), ROWS)
    answers = stored(gathered(windows, "slice", "batch", "row_id").mapInArrow(partial(compare_windows, length=length), ROWS), "passage-answers")
    return gathered(texts.union(marks).union(answers), "batch", *in_order).mapInArrow(
        partial(cut_texts, **step), "row_id long, doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
