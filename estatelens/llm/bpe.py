"""Byte-level BPE: encode texts by merging ranked pairs, and decode them."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import slices, whole_text
from estatelens.llm.words import WORDS_KEPT, Ragged, WordNumbers

#: How byte-level BPE cuts a text before merging: contractions, then letters, digits or other signs with a blank before them.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_MERGE = np.iinfo(np.int64).max
#: Leaves of the segment trees that are worked on together.
LEAVES_AT_ONCE = 1 << 15


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: printable
    Latin-1 signs stand for themselves, the others take the signs from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for the vocabulary in a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, signs = spec["model"]["vocab"], byte_signs()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_ids = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocab[sign]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        content = {i: bytes(signs[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = Ragged.of((np.frombuffer(content.get(i, b""), np.uint8) for i in range(max(content) + 1)), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.word_ids = WordNumbers(), Ragged(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``NO_MERGE`` where it has none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def merge_words(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs in words of up to ``width`` ids, a word per row of ``ids``.

        Every word has a segment tree whose leaves hold the rank of the pair
        that starts there, with the place behind it, so that the root names the
        leftmost pair of lowest rank. A merge changes three leaves and the nodes
        above them. All words take a step together until no root has a pair.
        Returns the ids left, row by row, and their number in each row.
        """
        count, width = ids.shape
        rows, places = np.arange(count), np.arange(width)
        after = np.tile(np.append(places[1:], width), (count, 1))
        after[places >= sizes[:, None] - 1] = width
        before = np.tile(places - 1, (count, 1))
        alive = places < sizes[:, None]
        tree = np.full((count, 2 * width), NO_MERGE)
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        ranks[after[:, :-1] == width] = NO_MERGE
        tree[:, width:-1] = np.where(ranks == NO_MERGE, NO_MERGE, ranks * width + places[:-1])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] != NO_MERGE]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            further, earlier = after[rows, right], before[rows, left]
            ids[rows, left] = new = self.merged[rank]
            alive[rows, right] = False
            after[rows, left] = further
            has_next, has_last = further < width, earlier >= 0
            before[rows[has_next], further[has_next]] = left[has_next]
            value = np.full(len(rows), NO_MERGE)
            found = self.rank(new[has_next], ids[rows[has_next], further[has_next]])
            value[has_next] = np.where(found == NO_MERGE, NO_MERGE, found * width + left[has_next])
            tree[rows, width + left], tree[rows, width + right] = value, NO_MERGE
            found = self.rank(ids[rows[has_last], earlier[has_last]], new[has_last])
            tree[rows[has_last], width + earlier[has_last]] = np.where(found == NO_MERGE, NO_MERGE, found * width + earlier[has_last])
            nodes = width + np.stack([left, right, np.where(has_last, earlier, left)])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        return ids[alive], alive.sum(1)

    def learn(self) -> None:
        """Encode the words met since the last call, those of like length together."""
        new, self.numbers.new = [w.encode("utf-8", "surrogatepass") for w in self.numbers.new], []
        if not new:
            return
        sizes = np.array([len(w) for w in new])
        widths = 2 ** np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        flat = Ragged(np.uint8)
        flat.append(np.frombuffer(b"".join(new), np.uint8), sizes)
        made, counts, order = [], [], []
        for width in np.unique(widths):
            alike = np.flatnonzero(widths == width)
            for start in range(0, len(alike), step := max(1, LEAVES_AT_ONCE // int(width))):
                some = alike[start:start + step]
                ids = np.zeros((len(some), width), np.int64)
                ids[np.arange(width) < sizes[some, None]] = self.byte_ids[flat.take(some)]
                merged, count = self.merge_words(ids, sizes[some])
                made.append(merged), counts.append(count), order.append(some)
        by_width = Ragged(np.int32)
        by_width.append(np.concatenate(made), np.concatenate(counts))
        back = np.argsort(np.concatenate(order))
        self.word_ids.append(by_width.take(back), by_width.sizes[back])

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens become those tokens."""
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        parts = []
        for text in texts:
            at, row = 0, []
            for found in self.cut.finditer(text):
                row += [self.numbers.numbers(PIECES.findall(text, at, found.start())), self.special[found[0]]]
                at = found.end()
            # findall() with an end takes it for the end of the text, as each part is cut by itself.
            parts.append([*row, self.numbers.numbers(PIECES.findall(text, at) if at else PIECES.findall(text))])
        self.learn()
        ids = lambda p: np.array([p], np.int32) if isinstance(p, int) else self.word_ids.take(p)
        return [np.concatenate([ids(p) for p in row]) if len(row) > 1 else ids(row[0]) for row in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement signs."""
        return self.token_bytes.take(ids).tobytes().decode("utf-8", "replace")


@cache
def encoder(tokenizer_json: str) -> BytePairs:
    """One encoder per Python worker, so that words stay known between tasks."""
    return BytePairs(tokenizer_json)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded, one row per row of ``docs`` (``doc_id``, ``text``). A null text is
    empty and has no ids. Further columns are ignored. The vocabulary, a file
    of fixed size, is sent to the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(vocabulary.value)
        for batch in slices(batches):
            ids = pairs.encode_batch(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    pa.array([pairs.decode(i) for i in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary, decoded string")
