"""Collocations against a brute-force count of all phrases of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from estatelens.llm import collocations as graph
from estatelens.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, count string"


def brute_force(rows, least, first):
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        of = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        inside = lambda p: any(len(q) > len(p) and 100 * b >= 80 * candidates[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
        found = []
        for p, a in candidates.items():
            if not inside(p):
                score, _, l, r = min((2_000_000 * a // (of[p[:k]] + of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:first], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def texts():
    choose = random.Random(6)
    words = ["the", "The", "a", "b", "c", "d", "é", "É", "zz", " ", "x-y", "的"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! ", "\r\n", "."]
    rows = [(i, "".join(choose.choice(words) + choose.choice(gaps) for _ in range(60)), choose.choice(["en", "en", "fr", None, "und"])) for i in range(400)]
    rows += [(1000 + i, "new york city hall, one two three four five six", "en") for i in range(50)] + [rows[0]] * 3
    rows += [(2, None, "en"), (None, "", "fr"), (3, " \t.\n", None), (4, "on and " * 20_000, "long"), (5, "one", "de"), (6, "w " * 5, "few")]
    return [(*r, "clash", "clash") for r in rows]


def test_collocations(spark):
    rows = texts()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=10, first=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = sorted(brute_force(rows, 10, 60))
    assert len(expected) > 150 and sorted(map(tuple, got.collect())) == expected


def test_edges_of_small_chunks_and_a_crowded_map_of_pairs(monkeypatch):
    """Whatever pairs pass, edges that start with a frequent phrase add up to its frequency."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(graph, "WORDS_AT_ONCE", 50)
    rows = [r for r in texts() if r[1]]
    batch = pa.RecordBatch.from_arrays([pa.array([r[2] or "und" for r in rows]), pa.array([r[1] for r in rows])], ["lang", "text"])

    class Everything:
        value = np.full(128, 255, np.uint8)

    found: Counter = Counter()
    for made in graph.edges(Everything)(iter([batch])):
        for r in made.to_pylist():
            for n in range(1, r["words"] + 1):
                found[r["lang"], " ".join(r["phrase"].split(" ")[:n])] += r["count"]
    for lang, _, phrase, a, *_ in brute_force(rows, 10, 10**6):
        assert found[lang, phrase] == a


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_nothing_to_count(spark, rows):
    assert collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0
