"""Vector search against all products."""

from __future__ import annotations

import numpy as np
import pytest

from marginlens.llm import topk

SCHEMA = "id long, vector array<long>, ids string"


def brute(rows, queries, k):
    out = []
    for q, a, _ in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b, _ in rows if i != q and len(a) == len(b))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 50, 40_000_000])
def test_equals_brute_force(spark, monkeypatch, spread):
    random = np.random.default_rng(spread)
    centres = random.normal(size=(6, 8))
    rows = [
        (i, [int(x) for x in (centres[i % 6] + random.normal(size=8) * 0.1) * spread * random.choice([1, 1, 4])], "clash")
        for i in range(700)
    ]
    rows += [(700 + i, rows[3][1], "") for i in range(50)]  # ties
    rows += [(800, [0] * 8, ""), (801, [1, 2], ""), (802, [3, -4], ""), (803, [], "")]
    monkeypatch.setattr(topk, "BUCKET_ROWS", 64)
    vectors = spark.createDataFrame(rows + [(900, None, ""), (901, [1, None] * 4, ""), (None, [1] * 8, ""), rows[5]], SCHEMA)
    queries = [r for r in rows if r[0] % 25 == 0 or r[0] > 790]
    found = topk.search_top_k(vectors, spark.createDataFrame(queries, SCHEMA), 5, lanes=3)
    assert sorted(map(tuple, found.collect())) == brute(rows, queries, 5)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, [1, 2], "")], SCHEMA)
    assert topk.search_top_k(none, none, 5).count() == 0
    assert topk.search_top_k(one, one, 5).count() == 0


def test_pruning_keeps_every_answer():
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(500, 12)) * 100).astype(np.int64)
    bucket = topk.Bucket(np.arange(500), vectors)
    for query in vectors[:40]:
        scores = vectors @ query
        length = float(np.sqrt((query**2).sum()))
        for least in (np.sort(scores)[-2], np.sort(scores)[-30], 1.0):
            places = bucket.candidates(query, length, float(least))
            assert set(np.flatnonzero(scores >= least)) <= set(bucket.ids[places])


def test_very_long_vectors_take_part(spark):
    rows = [(1, [2**32, 0], ""), (2, [256, 1], ""), (3, [2**30, 5], ""), (4, [-(2**20), 2**20], "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, topk.search_top_k(vectors, vectors.where("id < 3"), 2).collect())) == brute(rows, rows[:2], 2)


def test_scores_beyond_64_bits_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [2**40, 0], ""), (2, [2**40, 1], "")], SCHEMA)
    with pytest.raises(Exception, match="OverflowError"):
        topk.search_top_k(vectors, vectors, 1).collect()


def test_queries_of_all_lanes_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [i, 1], "") for i in range(20)], SCHEMA)
    found = topk.search_top_k(vectors, vectors, 2, lanes=50)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
