"""Fill-in-the-middle texts against a version that holds each text whole."""

from __future__ import annotations

import hashlib
import re

from marginlens.llm import infill, queries
from marginlens.llm.infill import Infill, infill_digests, infill_pieces, infill_texts
from tests.llm.rows import documents, empty

ODD = [
    "one\ntwo\nthree\nfour\n", "no line end", "", None, "\n", "\n\n\nx", "a\r\nb\x0bc d\n", "has a <M> inside\nof it\n",
    "near <M marks\n<P\nS>", "🙂 wide\nécrit\n" * 50, "same\nrow\n", "same\nrow\n", "x" * 150_000 + "\ny\n" + "z\n" * 70_000,
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def whole(doc_id, text, seed=7):
    """Expected doc_id, n, form, prefix_chars, middle_chars and output of one document."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"{seed}:{doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_and_digests_equal_the_whole_texts(spark):
    texts = ODD * 4
    pieces = infill_pieces(documents(spark, texts).repartition(3))
    expected = [whole(i, t) for i, t in enumerate(texts)]
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    assert [tuple(r) for r in infill_texts(pieces).orderBy("doc_id").collect()] == expected
    found = [tuple(r) for r in infill_digests(pieces).orderBy("doc_id").collect()]
    assert found == [(*e[:5], sha(e[5]), sha(t or "")) for e, t in zip(expected, texts)]


def test_long_texts_travel_in_bounded_pieces(spark):
    pieces = infill_pieces(documents(spark, [ODD[-1]]))
    sizes = [len(r["piece"]) for r in pieces.collect()]
    assert max(sizes) == infill.PIECE_CHARS and len(sizes) > 4


def test_repeated_and_missing_ids_stay_apart(spark):
    rows = [(1, "a\nb\n", "x"), (1, "a\nb\n", "y"), (None, "c\nd\n", "x"), (None, None, None), (1, "other\n", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(2)
    found = infill_digests(infill_pieces(docs)).collect()
    assert sorted(r["restored_sha256"] for r in found) == sorted(sha(t or "") for _, t, _ in rows)
    assert infill_digests(infill_pieces(empty(spark))).count() == 0


def test_seed_and_shares(spark):
    docs = documents(spark, ["a\nb\nc\n"] * 40)
    assert {r["form"] for r in infill_texts(infill_pieces(docs, Infill(transformed=0))).collect()} == {"plain"}
    assert {r["form"] for r in infill_texts(infill_pieces(docs, Infill(suffix_first=100))).collect()} == {"spm"}
    one = [tuple(r) for r in infill_texts(infill_pieces(docs, Infill(seed=8))).orderBy("doc_id").collect()]
    assert one == [whole(i, "a\nb\nc\n", seed=8) for i in range(40)]


def test_the_job_reads_the_table_of_documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((*e[:5], sha(e[5]), sha(t or "")) for i, t in rows for e in [whole(i, t)])
    assert sorted(map(tuple, queries.infill_check(spark, odd).collect())) == expected
