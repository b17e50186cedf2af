"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marginlens.llm import near_duplicates
from marginlens.llm.near_duplicates import group_near_duplicates
from tests.llm.rows import documents, empty


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    """n_shingles and component of every text, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(rng, words, edits, vocabulary):
    """A copy with some words replaced."""
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = rng.choice(vocabulary)
    return " ".join(out)


def family_texts():
    """Families of copies around the limit of similarity, with passages in common, and awkward rows."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = some(30)
    texts = []
    for size in (6, 9, 17, 40, 90, 150, 320):
        for _ in range(2):
            base = some(size) + (passage if size > 20 else [])
            texts += [edited(rng, base, rng.randint(0, 1 + size // 18), vocabulary) for _ in range(24)]
    texts += [" ".join(some(50) + passage) for _ in range(60)]
    texts += [texts[3]] * 40 + [None, "", " \n", "a b", "A\tB", "a b c", "x", "x", "é É", "é é", "rep " * 9, "rep " * 30_000]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("frequent", [2, 32])
def test_groups_match_all_pairs(spark, frequent):
    texts = family_texts()
    docs = documents(spark, texts).withColumn("node", F.lit("clash")).repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_duplicates(docs, frequent).collect()}
    assert found == all_pairs(texts)


def test_repeated_missing_and_no_rows(spark):
    assert group_near_duplicates(empty(spark)).count() == 0
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (9, None)]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(found) == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (9, 0, 9)]


@pytest.mark.parametrize("bits", [1 << 28, 64])
def test_filter_of_candidates_never_misses_an_id(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "MOST_FILTER_BITS", bits)
    keys = spark.range(5000).select(F.xxhash64("id").alias("key")).toArrow()["key"].to_numpy()
    held = near_duplicates.may_hold(near_duplicates.id_filter(spark.range(0, 5000, 5).toDF("doc_id")), keys)
    assert held[::5].all() and (bits == 64 or held.mean() < 0.25)
