"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import passage_dedup, token_files
from estatelens.llm.bpe import encode_documents, read_tokenizer
from estatelens.llm.common import with_row_id
from estatelens.llm.components import connected_components
from estatelens.llm.exact_dedup import CountingQuotientFilter, drop_exact_duplicates, exact_duplicates
from estatelens.llm.language_id import Segmenter, fit, identify_languages, with_language
from estatelens.llm.queries import document_secrets
from estatelens.llm.secret_scan import ASSIGN, BARE, LONG_RUN_DIGIT, NAMED_SIGN, listed, scan_secrets, spans
from estatelens.llm.simhash import drop_near_duplicates, near_duplicates
from estatelens.llm.source_mixing import mix_sources, mixed_documents, source_targets
from estatelens.llm.toxicity import score_toxicity
from estatelens.llm.vector_search import top_candidates

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, size string"
SPACE = re.compile(rb"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, syllables: str = "ba de fi go lu ma ne po ra si to vu") -> str:
    choose, parts = random.Random(seed), syllables.split()
    return " ".join("".join(choose.choices(parts, k=choose.randint(1, 3))) for _ in range(words))


def odd_texts() -> list[tuple]:
    """Made-up documents: copies, near copies, null and empty values, repeated
    rows and ids, a very long text; the last columns clash with names the operators use."""
    shared = prose(1, 40)
    near = prose(2, 300)
    rows = [(i, prose(100 + i, 5 + 7 * i), "xx", f"s{i % 3}") for i in range(12)]
    rows += [(20, near, "xx", None), (21, near + " end", "xx", "s0"), (22, near, None, "s0"), (22, near, None, "s0")]
    rows += [(30, f"{prose(3, 9)} {shared} {prose(4, 9)}", "xx", "s1"), (31, f"{prose(5, 9)} {shared}é", None, "s1")]
    rows += [(None, None, None, None), (40, None, "xx", "s2"), (41, "", "xx", "s2"), (None, "12 34 ² Ⅷ !", "xx", "s2"), (42, " \t\n", None, "s1")]
    rows += [(50, prose(6, 20_000), "xx", "s9"), (51, "x" * 3000, "xx", "s9"), (52, "x" * 3001, "xx", "s9")]
    return [(*r, "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(odd_texts(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "empty")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_quotient_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 50, 500).astype(np.uint64) * np.uint64(2**61 + 12345)
    merged = CountingQuotientFilter.of(values[:200]).merge(CountingQuotientFilter.of(values[200:]))
    distinct, counts = np.unique(values, return_counts=True)
    assert (merged.fingerprints() == distinct).all() and (merged.counts == counts).all()


def test_row_numbers_stay_when_the_number_of_cores_changes(spark, docs):
    numbered = lambda: sorted((r.row_id_, str(r.doc_id)) for r in with_row_id(docs, "row_id_").select("row_id_", "doc_id").collect())
    before, cores = numbered(), "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(cores, "1")
    try:
        assert numbered() == before
    finally:
        spark.conf.unset(cores)


def test_exact_duplicates(docs, no_docs):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_texts():
        groups.setdefault(text or "", []).append(doc_id)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(odd_texts())
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in rows:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in rows) == len(groups)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.text or "" for r in left.collect()) == sorted(groups)
    assert exact_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0


def simhash(text: str) -> int:
    words = SPACE.findall(text.encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> list[set]:
    found: list[set] = []
    for node in nodes:
        near = [g for g in found if any(linked(node, other) for other in g)]
        found = [g for g in found if g not in near] + [{node}.union(*near)]
    return found


def test_near_duplicates(docs, no_docs):
    codes = {text or "": simhash(text or "") for _, text, *_ in odd_texts()}
    groups = components(sorted(set(codes.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    first = {c: min((r[0] for r in odd_texts() if r[0] is not None and codes[r[1] or ""] in g), default=None) for g in groups for c in g}
    rows = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in rows) == sorted(
        (str(r[0]), f"{codes[r[1] or '']:016x}", first[codes[r[1] or ""]]) for r in odd_texts()
    )
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert near_duplicates(no_docs).count() == 0


def test_fingerprint_index_finds_every_link_in_a_crowded_group():
    from estatelens.llm.components import Forest
    from estatelens.llm.simhash import link_large_group

    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12).astype(np.uint64)
    codes = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False)) for c in centres for _ in range(60)]).astype(np.uint64)
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    forest, plain = Forest(len(codes)), Forest(len(codes))
    link_large_group(codes, 4, forest, 0)
    plain.link(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 4))
    assert (forest.root == plain.root).all()


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(200 + i, 200) for i in range(30)] + [(-5, -9), (7, 7), (300, 300)]
    rows = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    roots = {r.node: r.root for r in rows}
    assert len(rows) == len(roots) == 61 + 30 + 2
    assert len({roots[i] for i in range(61)}) == len({roots[200 + i] for i in range(30)}) == 1 and len(set(roots.values())) == 3


def test_source_mix(spark, docs, no_docs):
    rows = mix_sources(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(SPACE.findall((r[1] or "").encode())) for r in odd_texts())
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in rows)
    again = {r.row_id: r.taken for r in mix_sources(docs).collect()}
    assert again == {r.row_id: r.taken for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(no_docs).count() == 0
    sizes = {"a": 100, "b": 10, "c": 1000, "d": 5, None: 300}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    want, free = {}, dict(zip(sizes, (1, 2, 3, 1, 2)))
    while free:  # share by weight, stop sources at their limit, share again
        level = (sum(sizes.values()) - sum(want.values())) / sum(free.values())
        full = {s for s, w in free.items() if level * w > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] for s in full} if full else {s: level * w for s, w in free.items()}
        free = {s: w for s, w in free.items() if full and s not in full}
    assert got == pytest.approx(want)


def test_words_are_cut_in_all_ways_into_pieces_of_any_length():
    pieces = [bytes([b]) for b in range(256)] + [p.encode() for p in ("long", "longestword", "est", "щука", "щукам", "кам")]
    words = ["longestword", "щукам", "longest", "x"]
    weights = np.random.default_rng(5).random((len(pieces), 2)) / len(pieces)
    segmenter = Segmenter(pieces)
    for word, got in zip(words, segmenter.log_probability(words, weights)):
        text, ways = word.encode(), [np.ones(2)]
        for end in range(1, len(text) + 1):
            ways.append(sum(ways[end - len(p)] * w for p, w in zip(pieces, weights) if text[:end].endswith(p)))
        assert got == pytest.approx(np.log(ways[-1]))
    counts = segmenter.expected_counts(words, np.array([[1], [2], [3], [4]]))[0]
    assert counts @ [len(p) for p in pieces] == pytest.approx(sum(n * len(w.encode()) for n, w in enumerate(words, 1)))
    assert counts[pieces.index(b"longestword")] > 0.9


def test_languages(spark, docs, no_docs, tmp_path):
    sounds = {"one": "tha ing ow ck ee", "two": "sch ung ei tz ü", "three": "ção nh ão lh que"}
    rows = [(i + 90 * k, prose(i, 12, s), name) for i in range(90) for k, (name, s) in enumerate(sounds.items())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "d"))
    known = spark.read.parquet(str(tmp_path / "d"))
    found = identify_languages(known, F.col("doc_id") % 3 > 0).join(known.select("doc_id", "lang"), "doc_id")
    held_out = found.where("doc_id % 3 = 0").select("lang", "lang_pred", "score").collect()
    assert len(held_out) == 90 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in held_out)
    rows = identify_languages(docs, F.lit(True)).collect()
    assert len(rows) == len(odd_texts()) and sum(r.lang_pred == "und" for r in rows) == 5
    kept = with_language(docs, F.lit(True))
    assert kept.columns == docs.columns and {r.row_id for r in kept.collect()} == {"clash"}
    assert kept.count() == len(rows) - 5 and kept.where("lang is null").count() == 0
    assert with_language(no_docs, F.lit(True)).count() == 0
    assert identify_languages(no_docs, F.lit(True)).count() == 0


def test_copies_of_a_text_do_not_change_what_is_learned(spark):
    segmenter = Segmenter([bytes([b]) for b in range(256)] + [b"ba", b"vu"])
    rows = [(prose(i, 12), f"l{i % 2}") for i in range(20)]
    learned = [fit(spark.createDataFrame(r, "text string, lang string"), segmenter) for r in (rows, rows + rows[:1] * 50)]
    assert learned[0][0] == learned[1][0] == ["l0", "l1"] and np.allclose(learned[0][1], learned[1][1])


@pytest.mark.parametrize("labelled", [None, "12 34"])
def test_texts_stay_when_no_language_can_be_learned(spark, tmp_path, labelled):
    rows = [(i, prose(i, 12), None) for i in range(5)] + [(5, "12 !", None), (6, None, None), (7, labelled, labelled and "xx")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    assert {r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()} == {"und"}
    assert {r.doc_id for r in with_language(docs, F.lit(True)).collect()} == set(range(5))


def test_toxicity(spark, docs, no_docs):
    insult = lambda i: " dreadful fool " if i % 4 == 0 else " "  # made-up insults mark toxic texts
    rows = [(i, prose(i, 30) + insult(i) + prose(i + 999, 30), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None, 1), (5000, None, None)], "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(table, table, F.col("doc_id") % 5 > 0).collect()}
    assert all(scored[i].predicted == toxic and 0 < scored[i].score < 1 for i, _, toxic in rows if i % 5 == 0)
    unlabelled = score_toxicity(docs, table.limit(0), F.lit(True)).collect()
    assert len(unlabelled) == len(odd_texts()) and {r.score for r in unlabelled} == {0.0}
    assert score_toxicity(no_docs, table, F.lit(True)).count() == 0


def test_byte_pairs(docs, no_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = encode_documents(docs).collect()
    ids = lambda t: np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
    assert sorted((bytes(r.ids), r.decoded) for r in rows) == sorted((ids(t or ""), t or "") for _, t, *_ in odd_texts())
    assert encode_documents(no_docs).count() == 0


def test_token_files(spark, docs, no_docs, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    files = spark.read.parquet(str(tmp_path / "ids"))
    rows = token_files.read_token_files(files).orderBy("start", "n_tokens").collect()
    assert [r.start for r in rows] == [sum(q.n_tokens for q in rows[:i]) for i in range(len(rows))]
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    ids = lambda t: np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == sorted((str(r[0]), ids(r[1] or "")) for r in odd_texts())
    for row in files.collect():
        shard = token_files.Shard(row.asDict())
        for place, whole in enumerate(shard.documents()):
            assert (shard.document(place) == whole).all() and (shard.document(place, 1, 9) == whole[1:9]).all()
    token_files.write_token_files(no_docs, str(tmp_path / "none"))
    assert token_files.read_token_files(spark.read.schema(token_files.SHARDS).parquet(str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("crowd, one_in", [(1000, 16), (0, 16), (1000, 1)])
def test_repeated_passages(docs, no_docs, crowd, one_in):
    texts = [(-math.inf if r[0] is None else r[0], (r[1] or "").encode()) for r in odd_texts()]
    first: dict[bytes, float] = {}
    for doc_id, text in sorted(texts, key=lambda r: r[0]):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc_id)
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            gone[i:i + 50] |= first[text[i:i + 50]] < doc_id
        want.append((str(None if doc_id == -math.inf else doc_id), len(text), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    rows = passage_dedup.remove_repeated_passages(docs, crowd=crowd, one_in=one_in).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in rows) == sorted(want)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in rows)
    assert passage_dedup.remove_repeated_passages(no_docs).count() == 0


def test_passage_in_a_third_of_all_documents_is_not_filed_in_one_place(spark):
    """Made-up documents, every third with one notice."""
    notice = prose(1, 40)
    rows = [(i // 128, i, i, (prose(i + 9, 30) + (f" {notice} " if i % 3 == 0 else " ") + prose(i + 5000, 30)).encode()) for i in range(1200)]
    texts = spark.createDataFrame(rows, "batch long, row_id long, doc_id long, data binary").repartition(3, "batch").sortWithinPartitions("row_id")
    common = passage_dedup.common_anchors(texts, 50, 0.02, 1)
    table = pa.table({"row_id": [r[1] for r in rows], "doc_id": [r[2] for r in rows], "data": [r[3] for r in rows]})
    batch = passage_dedup.Batch(table, 50, 16, common)
    most = lambda anchors: np.unique(anchors, return_counts=True)[1].max()
    assert most(batch.anchor) >= 400 and most(batch.anchor[batch.filed]) < 0.02 * len(rows) < len(batch.filed)


def test_vector_search(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(120)]
    rows += [(200 + i, rows[7][1]) for i in range(15)] + [(300, None), (301, [1.0, None]), (302, [math.nan] * 8), (None, rows[0][1])]
    rows += [(400, [1e9] * 8), (401, [2.0]), (402, []), (10, rows[10][1])]
    got: dict[int, list] = {}
    for r in top_candidates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    fit = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in fit:
        if i % 10 == 0:
            scores = sorted((-min(sum(a * b for a, b in zip(v, w)), 2**63 - 1), j) for j, w in fit if j != i and len(w) == len(v))[:10]
            assert got[i] == [(j, -s) for s, j in scores]


def test_secrets(spark, docs, no_docs, tmp_path):
    # Made-up credentials.
    own, shared = "Zk9" + "aB3" * 8, "Qw7" + "eR5" * 8
    texts = [
        (1, 'é API_KEY = "abcdef123" token:abc, AKIA' + "A" * 16, "a"), (2, f"see {own} and {shared}", "a"), (3, f"{shared} again", "b"),
        (4, "0123456789abcdef" * 2, None), (5, " ".join(f"secret=value{i:03}" for i in range(450)), "c"), (6, None, "c"),
    ]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(str(tmp_path / "s"))
    rows = scan_secrets(spark.read.parquet(str(tmp_path / "s"))).select("doc_id", listed(F.col("found")).alias("spans")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[1] == "assign:2:22,access:35:55" and spans[2] == "owned:4:31,owned:36:63" and spans[3] == "owned:0:27" and spans[6] == ""
    assert spans[4] == "hex:0:32"
    assert spans[5] == ",".join(f"assign:{16 * i}:{16 * i + 15}" for i in range(450))
    assert scan_secrets(docs).count() == len(odd_texts()) and scan_secrets(no_docs).count() == 0


def test_a_text_is_searched_as_often_with_many_secrets_as_with_one(docs):
    """The plan names a pattern where it tests, splits and reads a text, and nowhere within the work on one match."""
    for column in (spans(F.col("text"), 0, ASSIGN, 2), spans(F.col("text"), 3, BARE)):
        plan = docs.select(column.alias("found"))._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("regexp_extract_all") + plan.count("split(") <= 3


@pytest.mark.parametrize("pattern, group, sign, texts, holding", [
    (BARE, 0, LONG_RUN_DIGIT, [f"é {('aB' * 15)[:i]}7{('aB' * 15)[i + 1:n]} ." for n in (19, 20, 21, 30) for i in range(n)], 20 + 21 + 30),
    (ASSIGN, 2, NAMED_SIGN, [
        f"{name}{quote}{' ' * blanks}{sign} abcdef"
        for name in ("PassWord", "passwd", "SECRET", "token", "ApiKey", "api_key", "word") for quote in ("", "'") for blanks in range(5) for sign in ":=;"
    ], 6 * 2 * 5 * 2),
])
def test_the_quick_look_at_a_text_misses_no_secret(spark, pattern, group, sign, texts, holding):
    """Made-up credentials: bare ones with their only digit at each place, and names with blanks before the sign."""
    text = F.col("text")
    found = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string").select(
        spans(text, 0, pattern, group, text.rlike(sign)).alias("quick"), spans(text, 0, pattern, group).alias("full")
    )
    rows = found.collect()
    assert all(r.quick == r.full for r in rows) and sum(r.full != [] for r in rows) == holding
    plan = found.select("quick")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index(f", {sign})") < plan.index(f", {pattern})")


def test_named_values_keys_and_hex_numbers_equal_a_search_text_by_text(spark, tmp_path):
    """Made-up texts, put together from parts of credentials so that matches touch, overlap and fall short."""
    parts = [
        "password", "PassWd", "secret", "Token", "api_key", "APIKEY", "\"", "'", " ", "  ", "\t", "\n", ":", "=", ":=", "AKIA", "AKIAAKIA", "A1B2C3D4E5F6G7H8",
        "0123456789ab", "deadbeefcafe", "abc", "abcdef", "x/y+z", "é", "😀", "K", "ſ", "-", ".", ",", "",
    ]
    choose = random.Random(11)
    texts = [(i, "".join(choose.choices(parts, k=choose.randint(0, 60))), f"s{i % 3}") for i in range(3000)]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))

    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)

    def expected(text: str) -> list[str]:
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found)]

    rows = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text, _ in texts:
        base = expected(text)
        assert [s for s in rows[i].spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == base
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))


def test_copied_examples_are_told_from_mirrored_credentials(spark, tmp_path):
    # Made-up credentials: one in a mirrored document, one that many owners quote, one all over a single source.
    mirrored, quoted, crowded = "Zk9" + "aB3" * 8, "Qw7" + "eR5" * 8, "Tn4" + "uH6" * 8
    texts = [(i, f"key {mirrored}", f"s{i}") for i in range(20)]
    texts += [(100 + i, f"{quoted} {i}", f"s{i}") for i in range(10)] + [(200 + i, f"{crowded} {i}", "s0") for i in range(100)]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.spans, r.n_owned, r.n_copied) == (("owned:4:31", 1, 0) if r.doc_id < 100 else ("copied:0:27", 0, 1))


def test_pairs_are_replaced_until_none_is_worth_its_rule():
    choose, end = np.random.default_rng(7), 2
    phrases = [choose.integers(3, 40, choose.integers(2, 30)) for _ in range(60)]
    ids = np.concatenate([np.append(phrases[i], [end] if i % 3 else []) for i in choose.integers(0, 60, 4000)] + [np.full(3001, 5), [end]]).astype(np.int64)
    symbols, rules = token_files.compress(ids, 50, end)
    assert (token_files.expand(symbols, rules, 50) == ids).all()
    rows = token_files.expansions(rules, 50)
    assert (rows.sizes[50:] == token_files.expansion_lengths(rules, 50)).all() and rows.sizes.max() > 16
    # A document's end is the last id of its symbol, and what is left occurs less often than a rule costs.
    inner = [rows.take(np.array([s]))[:-1] for s in range(50, 50 + len(rules))]
    assert not any((r == end).any() for r in inner)
    last = rows.values[rows.starts[symbols] + rows.sizes[symbols] - 1]
    left = [pair for pair, closes in zip(zip(symbols[:-1].tolist(), symbols[1:].tolist()), last[:-1] == end) if not closes and pair[0] != pair[1]]
    assert max(map(left.count, set(left)), default=0) < token_files.LEAST_PAIRS


def test_encoder_equals_the_library_on_odd_words():
    """Made-up words of signs that lower case, composition and white space treat in special ways."""
    encoder = token_files.WordEncoder(read_tokenizer("word_bpe_49k.json"))
    choose = random.Random(3)
    signs = "aAbZz'sStTmMdDlL019.,!?-_\t\r\x0b\x0c\x1c\x1f\x00  \n\u0085 éÉÀß×÷ÿŸİıŉſǅΣσςΑ的́̈ﬁ²½Å"
    texts = ["".join(choose.choices(signs, k=choose.randint(0, 30))) for _ in range(20_000)] + ["a<|endoftext|>b", "<|startoftext|>", "<|endoftext|", "", "ΑΣ ΑΣ."]
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = [ids.tolist() for start in (0, 9000, 18_000) for ids in encoder.encode_batch(pa.array(texts[start:start + 9000]))]
    assert found == expected
