"""Phrases whose words occur together far more often than apart, from a weighted de Bruijn graph."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import slices, stored, whole_text
from estatelens.llm.words import WordNumbers

LONGEST = 4
#: Phrases end at these signs and at line ends; blanks and tabs separate words.
ENDS = ".,;:!?\n\v\f\r"
END = b"."
SIGNS = bytes.maketrans((string.ascii_uppercase + ENDS + "\t").encode(), string.ascii_lowercase.encode() + END * len(ENDS) + b" ")
#: Words that are combined in memory before they are sent on.
WORDS_AT_ONCE = 1 << 20
#: Bits for each frequent pair in the map of pairs, and the most bits it takes.
PAIR_BITS, MOST_BITS = 16, 1 << 27
SCALE = 2_000_000


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of one language with about ``WORDS_AT_ONCE`` words at most beyond the
    last text: its distinct words, the first of which stands for the end of a
    piece, and the text as numbers of these words."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def numbered():
        for lang, texts in held.items():
            words = WordNumbers()
            words[END]  # gets the number 0
            signs = (b"\n".join(texts) + b"\n").translate(SIGNS).replace(END, b" . ")
            numbers = words.numbers(signs.split())
            yield lang, list(words), numbers

    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
            size += len(text)
        if size > 6 * WORDS_AT_ONCE:
            yield from numbered()
            held, size = {}, 0
    yield from numbered()


def pair_hashes(lang: str, words: list[bytes], numbers: np.ndarray) -> np.ndarray:
    """A hash of each word with the one behind it and the language."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[numbers]
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, numbers in chunks(batches):
        within = (numbers[:-1] != 0) & (numbers[1:] != 0)
        pairs, counts = np.unique(pair_hashes(lang, words, numbers)[within], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "count"])


def edges(frequent):
    """For each word of a text the longest phrase from there on, of up to
    ``LONGEST`` words, that holds frequent pairs only; equal ones are counted."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for lang, words, numbers in chunks(batches):
            at = pair_hashes(lang, words, numbers) & np.uint64(len(bits) * 8 - 1)
            linked = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1) & (numbers[:-1] != 0) & (numbers[1:] != 0)
            linked = np.append(linked, [False] * LONGEST)
            grams = np.stack([np.append(numbers, [0] * LONGEST)[k:k + len(numbers)] for k in range(LONGEST)])
            reaches = np.ones(len(numbers), bool)
            for k in range(1, LONGEST):
                reaches &= linked[k - 1:k - 1 + len(numbers)]
                grams[k] *= reaches
            grams = grams[:, numbers != 0]
            first, last = grams[0] << 32 | grams[1], grams[2] << 32 | grams[3]
            order = np.lexsort((last, first))
            new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(last[order], prepend=-1) != 0)
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(order)))
            rows = grams[:, order[starts]].T
            sizes = (rows != 0).sum(1)
            phrases = [b" ".join([words[w] for w in row[:n]]) for row, n in zip(rows.tolist(), sizes.tolist())]
            for start in range(0, len(phrases), 50_000):
                some = slice(start, start + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(phrases[some])), pa.array(phrases[some], pa.binary()).cast(pa.string()),
                        pa.array(sizes[some], pa.int32()), pa.array(counts[some]),
                    ],
                    ["lang", "phrase", "words", "count"],
                )

    return counted


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A map of bits with one set for each pair of words that occurs ``least``
    times. Other pairs may share a bit; they only cause more work. It has a fixed
    size at most, which lets it be sent to every task."""
    pairs = texts.mapInArrow(count_pairs, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    pairs = stored(pairs.where(F.col("count") >= least).select("pair"), "frequent-pairs")
    size = min(MOST_BITS, 1 << max(10, (pairs.count() * PAIR_BITS).bit_length()))
    places = pairs.select(F.expr(f"shiftright(pair & {size - 1}, 6)").alias("word"), F.expr("shiftleft(1L, cast(pair & 63 as int))").alias("bits"))
    found = places.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size // 64, "<i8")
    words[np.asarray(found.column("word"))] = np.asarray(found.column("bits"))
    return words.view(np.uint8)


def part(phrase: Column, start: Column | int, count: Column) -> Column:
    """``count`` words of a phrase from the place ``start`` on."""
    return F.array_join(F.slice(F.split(phrase, " "), start, count), " ")


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language by how much their words stick together.

    Phrases have 2 to 4 words of one piece of text and occur ``least`` times. The
    graph's edges are the longest phrases from each word on; phrases of one word less are
    its nodes, and so on down. Only equal edges are counted over the corpus. A shorter
    phrase occurs as often as edges leave it, including the shorter edges at the
    ends of pieces. Where ``absorbed`` percent of a node's flow take one edge, the node
    is part of a path without branches and only the longer phrase is kept.

    Cutting a phrase in two gives the score floor(2000000 * a / (l + r)) from the
    frequencies of the phrase and its parts; the lowest cut counts, and of equal ones that
    with the shortest first part. Returns lang, rank (from 1), phrase, a, l, r, n (all
    words of the language) and score; ties go to the more frequent phrase, then by bytes.

    Pairs of words are counted by hash first, so that rare ones end an edge: a frequent
    phrase has frequent pairs only. ``docs`` has ``text`` and ``lang``; A to Z count in
    lower case, a null text is empty, a null language is ``und``, and repeated rows each
    count. An empty table gives an empty result. Further columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text")).where("text != ''")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))
    key = ["lang", "phrase"]
    longest = texts.mapInArrow(edges(frequent), "lang string, phrase string, words int, count long")
    longest = longest.groupBy(*key, "words").agg(F.sum("count").alias("count"))
    # What leaves a node are the edges that start with it.
    starts = F.explode(F.sequence(F.lit(1), F.col("words"))).alias("words")
    flow = longest.select("lang", F.col("phrase").alias("edge"), starts, "count")
    flow = flow.select("lang", F.expr("substring_index(edge, ' ', words)").alias("phrase"), "words", "count")
    counts = stored(flow.groupBy(*key, "words").agg(F.sum("count").alias("a")).where((F.col("a") >= least) | (F.col("words") == 1)), "phrase-counts")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    phrases, counts = counts.where("words > 1"), counts.where(F.col("a") >= least)
    size = F.col("words")
    inner = F.explode(F.array(part(F.col("phrase"), 1, size - 1), part(F.col("phrase"), 2, size - 1)))
    through = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy(*key).agg(F.max("a").alias("through"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    kept = phrases.join(through, key, "left").where(F.col("through").isNull() | (100 * wide("through") < absorbed * wide("a")))
    cuts = kept.select(*key, "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": part(F.col("phrase"), 1, F.col("cut")), "right": part(F.col("phrase"), F.col("cut") + 1, size - F.col("cut"))})
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    score = F.expr(f"cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.groupBy(*key, "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")).select(*key, "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
