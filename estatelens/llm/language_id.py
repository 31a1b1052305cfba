"""Language identification by unigrams over all segmentations of a word."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import free_name, slices, stored
from estatelens.llm.words import WORDS_KEPT, WordNumbers

#: Runs of letters, which signs such as "²" or "Ⅷ" are not; a longer run is read in parts.
LETTERS = regex.compile(r"\p{L}{1,16}")
#: Factor per byte that keeps a word's probability within the range of a float.
SCALE = 1000.0
#: About so many distinct labelled texts of each language the model is fitted on at most.
SAMPLE_PER_LANGUAGE = 5000
#: Added to each expected count of a piece.
SMOOTHING = 0.1


class Segmenter:
    """All ways to cut words into pieces of a fixed vocabulary."""

    def __init__(self, pieces: list[bytes]):
        """``pieces`` of any length, with all single bytes among them, become a
        trie: ``steps`` has the node and byte of each step in ascending order."""
        nodes = {b"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = np.array(sorted((nodes[p[:-1]] << 8 | p[-1], node) for p, node in nodes.items() if p))
        self.size, self.steps, self.reached = len(pieces), steps[:, 0].copy(), steps[:, 1].copy()
        self.piece = np.full(len(nodes), self.size)
        self.piece[[nodes[p] for p in pieces]] = np.arange(self.size)

    def lattice(self, words: list[str]) -> tuple[np.ndarray, list[list[tuple]]]:
        """Word lengths in bytes, and for each start the pieces there: their
        length, the words that have one of this length, and which one."""
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(w) for w in coded])
        width = int(sizes.max())
        grid = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in coded), np.uint8).reshape(len(words), width)
        starts = []
        for start in range(width):
            word, found = np.flatnonzero(sizes > start), []
            node = np.zeros(len(word), np.int64)
            for end in range(start, width):
                step = node << 8 | grid[word, end]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                on = (self.steps[at] == step) & (end < sizes[word])
                word, node = word[on], self.reached[at[on]]
                if not len(word):
                    break
                whole = self.piece[node] < self.size
                found.append((end - start + 1, word[whole], self.piece[node[whole]]))
            starts.append(found)
        return sizes, starts

    def forward(self, sizes: np.ndarray, starts: list[list[tuple]], weights: np.ndarray) -> np.ndarray:
        """Sum over all segmentations of each word's beginnings: [place, word, model].
        ``weights``: a row of piece probabilities per model, transposed."""
        total = np.zeros((len(starts) + 1, len(sizes), weights.shape[1]))
        total[0] = 1
        for start, found in enumerate(starts):
            for length, word, piece in found:
                total[start + length, word] += total[start, word] * weights[piece] * SCALE**length
        return total

    def log_probability(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Log-probability of each word under each model, [word, model]."""
        sizes, starts = self.lattice(words)
        reached = self.forward(sizes, starts, weights)[sizes, np.arange(len(words))]
        return np.log(np.maximum(reached, 1e-300)) - sizes[:, None] * np.log(SCALE)

    def expected_counts(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, which occur ``times``
        [word, language] times, if all pieces are alike likely."""
        weights = np.full((self.size, 1), 1 / self.size)
        sizes, starts = self.lattice(words)
        ahead = self.forward(sizes, starts, weights)[..., 0]
        behind = np.zeros_like(ahead)
        behind[sizes, np.arange(len(words))] = 1
        counts = np.zeros((times.shape[1], self.size))
        whole = np.maximum(ahead[sizes, np.arange(len(words))], 1e-300)
        for start in range(len(starts) - 1, -1, -1):
            shares = []
            for length, word, piece in starts[start]:
                step = weights[piece, 0] * SCALE**length * behind[start + length, word]
                behind[start, word] += step
                shares.append(ahead[start, word] * step / whole[word])
            word, piece = (np.concatenate([f[i] for f in starts[start]]) for i in (1, 2))
            share = np.concatenate(shares)
            for language, n in enumerate(times.T):
                counts[language] += np.bincount(piece, share * n[word], self.size)
        return counts


def public_pieces(path: str) -> list[bytes]:
    """All pieces of a rank file in tiktoken's format."""
    with open(path, "rb") as file:
        return sorted({base64.b64decode(line.split()[0]) for line in file if line.strip()})


def fit(docs: DataFrame, segmenter: Segmenter) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from ``text`` and ``lang``.
    Each distinct text counts once, so one with many copies doesn't outweigh the others.

    Expected piece counts are summed per task and then over tasks, so what
    comes to the driver has one row per language and piece.
    """
    labelled = docs.where("lang is not null and text is not null")
    content = F.xxhash64("text")
    sizes = labelled.select(F.col("lang").alias("of"), content.alias("content")).distinct().groupBy("of").count()
    sizes = stored(sizes, "language-sizes")
    part = F.shiftrightunsigned(content, 11) / F.lit(float(2**53))
    sample = labelled.join(sizes, F.col("lang") == F.col("of")).where(part * F.col("count") < SAMPLE_PER_LANGUAGE)
    sample = sample.select("text", "lang").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            languages, of = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            words, times = WordNumbers(), []
            for text, language in zip(batch.column("text").to_pylist(), of):
                times.append((np.full(1, language), words.numbers(LETTERS.findall(text.lower()))))
            if not words:
                continue
            table = np.zeros((len(words), len(languages)))
            for language, found in times:
                table[:, language[0]] += np.bincount(found, minlength=len(words))
            counts = np.zeros((len(languages), segmenter.size))
            for start in range(0, len(words), 20_000):
                counts += segmenter.expected_counts(words.new[start:start + 20_000], table[start:start + 20_000])
            language, piece = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages[language].tolist(), pa.string()), pa.array(piece), pa.array(counts[language, piece])],
                ["lang", "piece", "expected"],
            )

    counts = sample.mapInArrow(counted, "lang string, piece long, expected double")
    # Rounded before the sum, which so does not depend on the order of tasks.
    table = counts.groupBy("lang", "piece").agg(F.sum(F.col("expected").cast("decimal(28,6)")).cast("double").alias("expected")).toPandas()
    languages = sorted(table["lang"].unique())
    weights = np.full((segmenter.size, len(languages)), SMOOTHING)
    weights[table["piece"], np.searchsorted(languages, table["lang"]) if len(table) else []] += table["expected"]
    return languages, weights / weights.sum(0) if languages else weights


def predictions(rows: DataFrame, keep: list[str], docs: DataFrame, vocabulary: str | None) -> tuple[DataFrame, list[str]]:
    """The columns ``keep`` of ``rows`` with the predicted language, its posterior
    probability and whether the text has a letter, learned from ``docs``. Also returns
    the names of the new columns, which no kept column has."""
    segmenter = Segmenter(public_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    languages, weights = fit(docs.select("text", "lang"), segmenter)
    model = docs.sparkSession.sparkContext.broadcast((languages, segmenter, weights))
    added = [free_name(rows, name) for name in ("lang_pred", "score", "has_letters")]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, segmenter, weights = model.value
        words, known = WordNumbers(), np.zeros((0, len(languages)))
        for batch in slices(batches):
            if len(words) > WORDS_KEPT:
                words, known = WordNumbers(), known[:0]
            rows = [words.numbers(LETTERS.findall((t or "").lower())) for t in batch.column("text").to_pylist()]
            new, words.new = words.new, []
            parts = [segmenter.log_probability(new[i:i + 5000], weights) for i in range(0, len(new), 5000)]
            known = np.concatenate([known, *parts])
            names, scores = [], []
            for row in rows:
                if not len(row) or not languages:
                    names.append("und"), scores.append(0.0)
                    continue
                total = known[row].sum(0)
                names.append(languages[best := int(total.argmax())])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            made = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([len(row) > 0 for row in rows], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *made], [*keep, *added])

    schema = rows.select(*[f"`{c}`" for c in keep]).schema
    for name, kind in zip(added, ("string", "double", "boolean")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(predicted, schema), added


def identify_languages(docs: DataFrame, learn_from: Column, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of each whole text.

    A word's probability in a language is the sum, over all ways to cut it into
    pieces of a fixed public vocabulary, of the product of the pieces'
    probabilities. These come from one expectation step over about
    ``SAMPLE_PER_LANGUAGE`` distinct texts of each language at most, by hash, out of those
    where ``learn_from`` holds. A text's score is the posterior probability of
    its likeliest language, all languages being alike likely beforehand.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``lang``): doc_id,
    lang_pred, score, and has_letters. Null texts, texts without a letter, and all
    texts if there is nothing to learn from, get ``und`` with score 0. An empty table
    gives an empty result. Further columns are ignored. ``vocabulary`` is a rank file, by
    default one from the folder TOKENIZER_DIR names.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return predictions(rows, ["doc_id"], docs.where(learn_from), vocabulary)[0]


def with_language(docs: DataFrame, learn_from: Column, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a missing ``lang`` filled by the prediction, and without the
    texts that are in no language, which are those without a letter.

    A text for which nothing could be learned stays, with its ``lang`` missing. All
    columns are kept, whatever their names; an empty table stays empty.
    """
    found, (predicted, score, has_letters) = predictions(docs, docs.columns, docs.where(learn_from), vocabulary)
    known = F.when(F.col(predicted) != "und", F.col(predicted))
    return found.where(F.col(has_letters)).withColumn("lang", F.coalesce("lang", known)).drop(predicted, score, has_letters)
