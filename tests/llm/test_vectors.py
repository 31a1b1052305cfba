"""Vector search and hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import vectors
from estatelens.llm.hard_negatives import Codes, hard_negatives, windows
from estatelens.llm.vector_search import top_candidates
from estatelens.llm.vectors import LEAST, products

SCHEMA = "vec_id long, label int, embedding array<double>, score string, lane string, vector string"


def rows(count: int, size: int = 12) -> list[tuple]:
    """Clustered vectors with many equal scores, and odd rows among them."""
    choose = random.Random(8)
    centres = [[choose.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    made = [(i, i % 4, [round(c + choose.gauss(0, 0.5), 1) for c in centres[(i + i % 9 // 8) % 4]]) for i in range(count)]
    made += [made[3], made[50], (count, None, made[0][2]), (None, 1, made[0][2]), (count + 1, 1, None), (count + 2, 1, [None] * size)]
    made += [(count + 3, 1, [float("nan")] * size), (count + 4, 1, [float("inf")] * size), (count + 5, 1, []), (150 * count, 1, [1.0, 2.0]), (count + 7, 2, [1.0, 3.0])]
    made += [(200 * count, 1, made[0][2]), (count + 9, 3, [1e6] + made[1][2][1:]), (count + 10, 2, [1e17] * size), (250 * count, 2, [-1e300] + [0.0] * (size - 1))]
    return [(*r, "clash", "clash", "clash") for r in made]


def whole(table, scale, with_label=True):
    good = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return [(i, label, [int(np.floor(x * scale)) for x in v]) for i, label, v, *_ in table if i is not None and good(v) and (label is not None or not with_label)]


def dot(a, b):
    return min(max(sum(x * y for x, y in zip(a, b)), -(2**63)), 2**63 - 1)


@pytest.fixture(params=[10_000, 37])
def batches(spark, request):
    """Arrow batches of the usual size, and so small that tiles and lanes cross them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param))
    yield
    spark.conf.set(name, before)


def test_products_are_exact():
    choose = np.random.default_rng(1)
    a, b = (np.floor(choose.normal(size=(n, 5)) * 1000) for n in (7, 9))
    a[2] *= 2.0**30
    b[[1, 4]] *= 2.0**25
    b[5, 0] = 1e200
    expected = [[dot([int(x) for x in r], [int(x) for x in c]) for c in b] for r in a]
    assert products(a, b).tolist() == expected


def test_intervals_hold_every_score():
    choose = np.random.default_rng(2)
    for size in (1, 3, 64, 100):
        v, q = (np.floor(choose.normal(size=(n, size)) * 256) for n in (300, 20))
        v[:5] = v[5]
        low, high = Codes(v).bounds(q)
        scores = q @ v.T
        assert (low <= scores).all() and (scores <= high).all()
        assert size == 1 or (high - low).mean() < 2 * (np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(v, axis=1)).mean()


def test_search_across_tiles_batches_and_lanes(spark, batches):
    table = rows(3000)
    got = top_candidates(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 100 == 0, scale=16)
    found: dict = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    known = whole(table, 16, with_label=False)
    for i, _, v in known:
        if i % 100 == 0:
            expected = sorted(((-dot(v, w), j) for j, _, w in known if j != i and len(w) == len(v)))[:10]
            assert found.get(i, []) == [(j, -s) for s, j in expected], i


def test_hard_negatives(spark, batches):
    table = rows(1500)
    got = hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 50 == 0, scale=16).collect()
    known, expected = whole(table, 16), set()
    for i, label, v in {r[0]: r for r in known if r[0] % 50 == 0}.values():
        others = sorted((-dot(v, w), j, other) for j, other, w in known if j != i and len(w) == len(v))
        for p, j, _ in [o for o in others if o[2] == label][:5]:
            hard = [(-s, n) for s, n, other in others if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            expected |= {(i, j, rank, n, -p, s) for rank, (s, n) in enumerate(hard, 1)}
    assert len(expected) > 200 and {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_windows_are_exact():
    p = np.array([0, 1, 19, 20, 21, 100, -1, -7, -100, 2**63 - 1, LEAST + 1])
    for low, high, score in zip(*windows(p), p.tolist()):
        for n in {int(low), int(low) - 1, int(high), int(high) + 1}:
            assert (low <= n <= high) == (50 * score <= 100 * n <= 95 * score)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_candidates(none, F.col("vec_id") % 100 == 0).count() == hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0
    assert vectors.products(np.zeros((0, 3)), np.zeros((2, 3))).shape == (0, 2)
