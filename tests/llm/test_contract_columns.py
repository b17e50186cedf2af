"""The comparable columns that jobs derive from what operators find, calculated anew from the tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np

from marginlens.llm import queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_nearest_vectors(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = {i: v for i, v in table if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    ids = np.array(list(whole))
    vectors = np.array([[int(np.floor(np.float64(x) * 256)) for x in v] for v in whole.values()], np.int64)
    expected = []
    for i, query in zip(ids, vectors):
        if i % 50 == 0:
            scores = vectors @ query
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            expected += [(i, rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_vectors(spark, odd).collect()) == sorted(expected)


def test_benchmark_contamination(spark, odd):
    windows = {}
    for item, text in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        words = tuple(WORDS.findall(lowered(text)))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(words[i : i + 13], set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    expected = {}
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        words, hit, items = tuple(WORDS.findall(lowered(text))), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(words[i : i + size]):
                    hit.update(range(i, i + size))
                    items |= found
        expected[doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), 0 < len(hit) and 20 * len(hit) >= len(words))
    found = queries.benchmark_contamination(spark, odd).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == expected and any(e[4] for e in expected.values())


def test_secret_scan(spark, odd):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    patterns = (("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24))
    expected = {}
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        spans = [
            (m.start(), number, f"{kind}:{m.start()}:{m.end()}")
            for number, (kind, pattern, group, least) in enumerate(patterns)
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        ]
        counts = [sum(s[1] == n for s in spans) for n in range(3)]
        expected[doc_id] = (*counts, sha(",".join(s[2] for s in sorted(spans))))
    found = queries.secret_scan(spark, odd).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == expected
    for r in found:
        assert len([s for s in r["spans"].split(",") if s]) >= r["n_assign"] + r["n_access"] + r["n_hex"]


def test_held_out_documents(spark, odd):
    labels = dict(map(tuple, spark.read.parquet(f"{odd}/labels.parquet").select("doc_id", "quality").collect()))
    scores = queries.quality_scores(spark, odd).collect()
    assert all(r["held_out"] == held_out(r["doc_id"], 5, 0) and r["predicted"] == (r["score"] >= 0.3) for r in scores)
    asked = [r for r in scores if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in asked) > 0.9 * len(asked) > 0
    langs = dict(map(tuple, spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang").collect()))
    named = queries.language_predictions(spark, odd).collect()
    assert all(r["held_out"] == held_out(r["doc_id"], 4, 2) and 0 <= r["score"] <= 1 for r in named)
    asked = [r for r in named if r["held_out"] and langs[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in asked) > 0.95 * len(asked) > 0
