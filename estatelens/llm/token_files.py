"""Token-id files: shards compressed with a Re-Pair grammar, readable from any document on."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.bpe import byte_signs, read_tokenizer
from estatelens.llm.common import slices, whole_text
from estatelens.llm.words import WORDS_KEPT, Ragged, WordNumbers

#: A shard is closed once it holds so many ids.
SHARD_IDS = 1_000_000
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 2500
#: Size of the table that finds the pairs to replace: 2 to this power.
SLOT_BITS = 18
#: A rule takes as much room as so many symbols; rarer pairs stay.
LEAST_PAIRS = 5

#: Words of ASCII and of Latin letters whose composition and lower case are one sign, and how the vocabulary cuts them.
PLAIN_WORD = r"^[\x{00}-\x{7f}\x{c0}-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}]*$"
PLAIN_PIECES = re.compile(
    "\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u017e]+|[0-9]|[^\t-\r a-z0-9\u00df-\u00f6\u00f8-\u017e]+"
)

SHARDS = (
    "part long, piece long, n_ids long, vocabulary long, doc_ids binary, no_id binary, doc_symbols binary, doc_tokens binary,"
    " rules binary, lengths binary, symbols binary"
)


def compress(ids: np.ndarray, vocabulary: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols until no pair occurs ``LEAST_PAIRS`` times.

    Returns the symbols left and the rules: the pair behind each symbol from
    ``vocabulary`` on. A round replaces many kinds of pairs: where pairs overlap, the
    more frequent kind wins, and in a row of one kind every other pair. A kind that was
    too rare once stays so, so later rounds only look at pairs with a new symbol and at
    those that lost. No pair starts with the end of a document, so documents begin at
    whole symbols.
    """
    symbols, rules, fresh = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], vocabulary
    closing = symbols == end_id
    open_pairs = ~closing
    while len(symbols):
        open_pairs[-1] = False
        at = np.flatnonzero(open_pairs)
        pairs = symbols[at] << 32 | symbols[at + 1]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(np.append(starts, len(ordered)))
        order = np.flatnonzero(counts >= LEAST_PAIRS)
        order = order[np.argsort(counts[order], kind="stable")]
        kinds, counts = ordered[starts[order]], counts[order]
        if not len(kinds):
            break
        # Kinds are found by a small table; of those that share a place the most frequent is taken, the others wait.
        mix = np.int64(0x1E3779B97F4A7C15 + 2 * fresh)
        place = lambda p: p * mix >> np.int64(64 - SLOT_BITS) & np.int64((1 << SLOT_BITS) - 1)
        table = np.zeros(1 << SLOT_BITS, np.int32)
        table[place(kinds)] = np.arange(1, len(kinds) + 1)
        rank = table[place(pairs)]
        open_pairs[at[rank == 0]] = False
        known = (rank > 0) & (kinds[rank - 1] == pairs)
        at, rank = at[known], rank[known]
        kind = rank - 1
        ranks = np.zeros(len(symbols) + 1, np.int32)
        ranks[at] = rank
        wins = (rank >= ranks[at - 1]) & (rank >= ranks[at + 1])
        unbeaten = np.bincount(kind[wins], minlength=len(kinds)) == counts
        winner, kind_won = at[wins], kind[wins]
        runs = np.flatnonzero(np.diff(winner, prepend=-2) != 1)
        within = np.arange(len(winner)) - np.repeat(runs, np.diff(np.append(runs, len(winner))))
        winner, kind_won = winner[within % 2 == 0], kind_won[within % 2 == 0]
        replaced = np.bincount(kind_won, minlength=len(kinds)) >= LEAST_PAIRS
        # A kind that only overlaps itself and is still too rare is done.
        open_pairs[at[(unbeaten & ~replaced)[kind]]] = False
        here = replaced[kind_won]
        winner, kind_won = winner[here], kind_won[here]
        symbols[winner] = fresh + (np.cumsum(replaced) - 1)[kind_won]
        closing[winner] = closing[winner + 1]
        open_pairs[winner] = True
        open_pairs[winner[winner > 0] - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[winner + 1] = False
        symbols, closing, open_pairs = symbols[stays], closing[stays], open_pairs[stays]
        open_pairs &= ~closing
        found = kinds[replaced]
        rules.append(np.stack([found >> 32, found & 0xFFFFFFFF], 1))
        fresh += len(found)
    return symbols, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule's symbol stands for. A rule names earlier symbols only."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    todo = np.arange(len(rules))
    lengths[vocabulary:] = 0
    while len(todo):
        sums = lengths[rules[todo]]
        known = (sums > 0).all(1)
        lengths[vocabulary + todo[known]] = sums[known].sum(1)
        todo = todo[~known]
    return lengths[vocabulary:]


def expansions(rules: np.ndarray, vocabulary: int) -> Ragged:
    """The ids behind every symbol, those of the vocabulary first."""
    table = Ragged(np.int64)
    table.append(np.arange(vocabulary), np.ones(vocabulary, np.int64))
    table.starts, table.sizes = (np.append(x, np.zeros(len(rules), np.int64)) for x in (table.starts, table.sizes))
    todo = np.arange(len(rules))
    while len(todo):
        sizes = table.sizes[rules[todo]]
        known = (sizes > 0).all(1)
        sizes, at = sizes[known].sum(1), vocabulary + todo[known]
        table.starts[at], table.sizes[at] = len(table.values) + np.cumsum(sizes) - sizes, sizes
        table.values = np.concatenate([table.values, table.take(rules[todo[known]].ravel())])
        todo = todo[~known]
    return table


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    return expansions(rules, vocabulary).take(symbols)


def pack(symbols: np.ndarray) -> bytes:
    """Symbols below 2 to the 24th as three planes of bytes, which compress well."""
    return symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(data, np.uint8).reshape(3, -1).astype(np.int64)
    return low | middle << 8 | high << 16


class WordEncoder:
    """The tokenizers library with memory: blanks separate words for good in
    vocabularies that drop white space, so each distinct word is encoded once.

    Most of the library's time goes into preparing a text. Words of plain Latin
    letters, where lower case and composed letters are beyond doubt, are cut
    here as the vocabulary's own pattern does, and the library merges each
    distinct piece once. All other words it encodes as they are.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.merger = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        self.merger.normalizer = self.merger.pre_tokenizer = None
        for library in (self.tokenizer, self.merger):
            library.no_truncation()
            library.no_padding()
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for t, i in tokens.items() if t.endswith("</w>")]] = True
        self.signs = {byte: sign for sign, byte in byte_signs().items()}
        self.words, self.ids = WordNumbers(), Ragged(np.int32)
        self.pieces, self.piece_ids = WordNumbers(), Ragged(np.int32)

    def merged(self, pieces: list[str]) -> Ragged:
        """Ids of pieces of plain Latin letters. The library takes them as one text
        that is cut already; the last id of a piece is one that ends words."""
        signs = " ".join(pieces).encode().decode("latin-1").translate(self.signs).split(self.signs[ord(" ")])
        ids = np.array(self.merger.encode_batch_fast([signs], is_pretokenized=True, add_special_tokens=False)[0].ids, np.int32)
        made = Ragged(np.int32)
        made.append(ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0))
        return made

    def plain_ids(self, words: pa.Array) -> Ragged:
        """Ids of words of plain Latin letters, put together from those of their
        pieces. Arrow joins the words, so they don't become Python objects."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_py()
        cut = self.pieces.numbers(PLAIN_PIECES.findall(joined.lower() + "\n"))
        new, self.pieces.new = self.pieces.new, []
        if new:
            found = self.merged(new)
            self.piece_ids.append(found.values, found.sizes)
        last = cut == self.pieces["\n"]
        inner = np.where(last, 0, self.piece_ids.sizes[cut])
        made = Ragged(np.int32)
        made.append(self.piece_ids.take(cut[~last]), np.diff(np.cumsum(inner)[last], prepend=0))
        return made

    def others_ids(self, words: pa.Array) -> Ragged:
        """Ids of all other words, each encoded once as it is."""
        numbers = self.words.numbers(words.to_pylist())
        new, self.words.new = self.words.new, []
        if new:
            found = Ragged.of((np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), np.int32)
            self.ids.append(found.values, found.sizes)
        made = Ragged(np.int32)
        made.append(self.ids.take(numbers), self.ids.sizes[numbers])
        return made

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text. Arrow finds the distinct words of the batch, so only these are worked on."""
        if len(self.words) > WORDS_KEPT // 2:
            self.words, self.ids = WordNumbers(), Ragged(np.int32)
        if len(self.pieces) > WORDS_KEPT // 2:
            self.pieces, self.piece_ids = WordNumbers(), Ragged(np.int32)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = split.values.dictionary_encode()
        plain = pc.match_substring_regex(distinct.dictionary, PLAIN_WORD)
        for special in self.special:
            plain = pc.and_not(plain, pc.match_substring(distinct.dictionary, special))
        learned = Ragged(np.int32)
        for mask, work in ((plain, self.plain_ids), (pc.invert(plain), self.others_ids)):
            if len(words := distinct.dictionary.filter(mask)):
                part = work(words)
                learned.append(part.values, part.sizes)
        plain = np.asarray(plain)
        numbers = np.argsort(np.argsort(~plain, kind="stable"), kind="stable")[np.asarray(distinct.indices)]
        sizes = np.append(0, np.cumsum(learned.sizes[numbers]))
        ids, ends = learned.take(numbers), sizes[np.asarray(split.offsets)]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


@cache
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that words stay known between tasks."""
    return WordEncoder(tokenizer_json)


def shard_row(part: int, piece: int, doc_ids: list[int | None], rows: list[np.ndarray], vocabulary: int, end_id: int) -> pa.RecordBatch:
    ids = np.concatenate(rows)
    symbols, rules = compress(ids, vocabulary, end_id)
    lengths = expansion_lengths(rules, vocabulary)
    sizes = np.where(symbols < vocabulary, 1, lengths[np.maximum(symbols - vocabulary, 0)] if len(lengths) else 1)
    tokens = np.array([len(r) for r in rows], np.int64)
    ends = np.searchsorted(np.cumsum(sizes), np.cumsum(tokens)) + 1
    values = [
        part, piece, len(ids), vocabulary, np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is None for d in doc_ids),
        np.diff(ends, prepend=0).astype("<i8").tobytes(), tokens.astype("<i8").tobytes(), pack(rules.ravel()), lengths.astype("<i8").tobytes(), pack(symbols),
    ]
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in SHARDS.split(",")])


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> None:
    """Write the ids of all documents, in ascending order of doc_id, to ``path``.

    Each whole text is encoded and followed by ``end_id``. The files are Parquet
    with a shard per row: its documents with their numbers of symbols and ids,
    the symbols left by Re-Pair, the rules, and the number of ids behind each
    rule. ``part`` and ``piece`` order the shards. The vocabulary must drop white
    space. ``docs`` has ``doc_id`` and ``text``; null ids come first, a null text
    is empty, rows of equal id are ordered by a hash of their text, and further
    columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer, folder))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, piece = word_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        size = encoder.tokenizer.get_vocab_size()
        doc_ids, rows, held = [], [], 0
        for batch in slices(batches, TEXTS_AT_ONCE):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_batch(batch.column("text"))):
                doc_ids.append(doc_id), rows.append(np.append(ids, np.int32(end_id)))
                held += len(rows[-1])
                if held >= SHARD_IDS:
                    yield shard_row(part, piece, doc_ids, rows, size, end_id)
                    doc_ids, rows, held, piece = [], [], 0, piece + 1
        if rows:
            yield shard_row(part, piece, doc_ids, rows, size, end_id)

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select("doc_id", "text").mapInArrow(encoded, SHARDS).write.option("compression", "zstd").parquet(path)


class Shard:
    """One row of a token file."""

    def __init__(self, row: dict):
        self.vocabulary = row["vocabulary"]
        number = lambda name: np.frombuffer(row[name], "<i8")
        self.doc_ids = [None if none else int(d) for d, none in zip(number("doc_ids"), row["no_id"])]
        self.rules, self.symbols = unpack(row["rules"]).reshape(-1, 2), unpack(row["symbols"])
        self.lengths, self.tokens = number("lengths"), number("doc_tokens")
        self.ends = np.cumsum(number("doc_symbols"))
        self.expansions = expansions(self.rules, self.vocabulary)

    def document(self, place: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids from ``start`` up to ``stop`` of the document at ``place``; only
        symbols that reach into this range are expanded."""
        symbols = self.symbols[self.ends[place - 1] if place else 0:self.ends[place]]
        stop = int(self.tokens[place]) if stop is None else stop
        ends = np.cumsum(np.append(np.ones(self.vocabulary, np.int64), self.lengths)[symbols])
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = start - (int(ends[first - 1]) if first else 0)
        return self.expansions.take(symbols[first:last])[skipped:skipped + stop - start]

    def documents(self) -> list[np.ndarray]:
        """Ids of all documents in order."""
        return np.split(self.expansions.take(self.symbols), np.cumsum(self.tokens)[:-1])


def read_token_files(shards: DataFrame) -> DataFrame:
    """Documents in the shards of ``shards``, a table that ``write_token_files``
    wrote: doc_id, start (ids of all documents before it), n_tokens, ids
    (little-endian unsigned 32-bit integers)."""
    by_place = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "piece", F.coalesce(F.sum("n_ids").over(by_place), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            shard = Shard(row)
            starts = row["first"] + np.cumsum(shard.tokens) - shard.tokens
            ids = [i.astype("<u4").tobytes() for i in shard.documents()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.doc_ids, pa.int64()), pa.array(starts), pa.array(shard.tokens), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return shards.join(firsts, ["part", "piece"]).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
