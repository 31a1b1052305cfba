"""Near-duplicate documents by SimHash and a Gray-ordered index of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import slices, stored, whole_text, with_row_id, without_rows
from estatelens.llm.components import Forest, connected_components

ALL_BITS = np.uint64(2**64 - 1)
#: Children of a node of the index.
FANOUT = 8
#: Groups of up to so many fingerprints are compared directly.
SMALL_GROUP = 32
#: Pairs of nodes that are looked at together.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash over shingles of ``words`` words, repeats included."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes, lower() changes A-Z alone
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(words)])) if len(found) > words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("doc_id"), pa.array(codes.view(np.int64))], ["row_id", "doc_id", "code"]
        )


def gray_rank(code: Column) -> Column:
    """The place of a code in the reflected Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def shared_blocks(code: Column, distance: int) -> Column:
    """Keys of which two codes at most ``distance`` bits apart share one.

    The 64 bits are cut into ``distance + 2`` blocks; differing bits reach at
    most ``distance`` of them, so at least two blocks agree. Each pair of
    blocks gives one key.
    """
    edges = np.linspace(0, 64, distance + 3).astype(int)
    masks = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    pairs = combinations(masks, 2)
    return F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(pairs)])


def link_small_groups(keys: np.ndarray, codes: np.ndarray, distance: int, forest: Forest) -> None:
    """Compare each code with those after it that have the same key."""
    at, shift = np.arange(len(keys)), 1
    while len(at := at[at + shift < len(keys)]) and len(at := at[keys[at] == keys[at + shift]]):
        near = at[np.bitwise_count(codes[at] ^ codes[at + shift]) <= distance]
        forest.link(near, near + shift)
        shift += 1


def link_large_group(codes: np.ndarray, distance: int, forest: Forest, offset: int) -> None:
    """Link codes, given in Gray order, by a walk down their index.

    A node stands for consecutive codes and holds the bits on which all of them
    agree. For two nodes, the differences among the bits that both hold are a
    lower limit for all pairs below: over ``distance``, the whole pair of groups
    is dropped. With the bits that either leaves open they are an upper limit:
    up to ``distance``, the groups are linked as a whole.
    """
    levels = [(codes, codes)]  # bits set in all, bits set in any
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        starts = np.arange(0, len(every), FANOUT)
        levels.append((np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        every, some = levels[level]
        agreed = (every[a] | ~some[a]) & (every[b] | ~some[b])
        least = np.bitwise_count((every[a] ^ every[b]) & agreed)
        most = least + np.bitwise_count(~agreed)
        width = FANOUT**level
        whole = most <= distance
        forest.link(offset + a[whole] * width, offset + b[whole] * width)
        if level:
            for node in np.unique(a[whole & (a == b)]):
                below = np.arange(node * width, min((node + 1) * width, len(codes)))
                forest.link(offset + below, np.full(len(below), offset + node * width))
            down = (least <= distance) & ~whole
            size = len(levels[level - 1][0])
            one, two = np.divmod(np.arange(FANOUT**2), FANOUT)
            step = PAIRS_AT_ONCE // FANOUT**2
            for start in range(0, int(down.sum()), step):
                x = (a[down][start:start + step, None] * FANOUT + one).ravel()
                y = (b[down][start:start + step, None] * FANOUT + two).ravel()
                real = (x <= y) & (y < size)
                todo.append((level - 1, x[real], y[real]))


def link_groups(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Link the codes of each group; rows come ordered by key and Gray rank.

    Sends one link from each code to the root of its neighbourhood in this
    partition: as many as there are codes at most, however close they lie.
    """
    held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

    def links(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        forest = Forest(len(keys))
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1)) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
        among = Forest(len(small))
        link_small_groups(keys[small], codes[small], distance, among)
        forest.link(small, small[among.root])
        for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            link_large_group(codes[start:start + size], distance, forest, int(start))
        far = codes != codes[forest.root]
        ends = codes[far], codes[forest.root[far]]
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([held[0], np.asarray(batch.column("key"))])
        codes = np.concatenate([held[1], np.asarray(batch.column("code")).view(np.uint64)])
        if len(keys):
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if whole:
                yield links(keys[:whole], codes[:whole])
            held = [keys[whole:], codes[whole:]]
    yield links(*held)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or over
    others, by steps of at most ``distance`` differing bits.

    Equal fingerprints are combined first. The rest meet wherever they share
    two of the blocks of ``shared_blocks``, which misses no link, and are
    compared there in Gray order. One key holds a fixed part of the distinct
    fingerprints, not of the documents.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; a table read
    from storage): row_id, doc_id, root (a fingerprint that
    names the group), fingerprint (16 hex digits), component_id (smallest
    doc_id of the group; null if it has none but null ids). Null and wordless texts have fingerprint
    zero; with fewer words than a shingle the text is one shingle.
    """
    rows = with_row_id(docs.select("doc_id", whole_text().alias("text")))
    marked = stored(
        rows.mapInArrow(partial(fingerprint_batches, words=words), "row_id long, doc_id long, code long"), "fingerprints"
    )
    codes = stored(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    keyed = codes.select("code", F.explode(shared_blocks(F.col("code"), distance)).alias("key"), gray_rank(F.col("code")).alias("rank"))
    met = keyed.repartition("key").sortWithinPartitions("key", "rank").select("key", "code")
    roots = connected_components(met.mapInArrow(partial(link_groups, distance=distance), "a long, b long"))
    rooted = stored(
        codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
        .select("code", "first_id", F.coalesce("root", "code").alias("root")),
        "fingerprint-roots",
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(first, "root").select("code", "root", "component_id"), "fingerprint-groups")
    return marked.join(groups, "code").select(
        "row_id", "doc_id", "root", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the first with the smallest doc_id."""
    grouped = stored(near_duplicates(docs, words, distance), "near-duplicates")
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("row_id").alias("kept_row"))
    matched = grouped.join(stored(first, "kept-rows"), "root")
    return without_rows(docs, matched.where("row_id != kept_row"))
