"""Tokenizer alignment against a version that links every two tokens of a whole text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marginlens.llm import queries
from marginlens.llm.alignment import Csr, align, align_tokenizers, byte_signs, piece_bytes
from tests.llm.rows import documents, empty

ODD = [
    "Plain words, here. And THERE... it's  12,5%\n\n  \"fine\"", "", None, " ", "  \n", "\n", "ends with blanks  ", "tab\tand\r\nline \r;\r\n",
    "thin space no-break 　wide  \x85", "a \x1c b\x1c!\x1f", "it has ▁ inside", "▁", "<|endoftext|> </s> <s><unk>",
    "日本語 한국어 🙂🙂 é é́ ﬁ İ", "=" * 500 + " " + "ab" * 3000, "same text", "same text", "\x00 ﻿​ x", "don't're 'S. ,.,. ...",
]


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts):
    """Rows of n_a, n_b, n_groups, n_links, n_shared, n_best, count_sum and the digest, from whole texts."""
    a, b = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    signs = {sign: byte for byte, sign in enumerate(byte_signs())}
    linked, rows = [], []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(signs[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [piece_bytes(b.id_to_piece(i)) for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            ids_a, ids_b, parts_a, parts_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([len(p) for p in parts]).astype(int).tolist() for parts in (parts_a, parts_b))
        links, j = [], 0
        for i, end in enumerate(ends_a):
            while j < len(ends_b) and ends_b[j] <= end - len(parts_a[i]):
                j += 1
            k = j
            while k < len(ends_b) and ends_b[k] - len(parts_b[k]) < end:
                links.append((ids_a[i], ids_b[k]))
                k += 1
        common, groups, i, j = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in common:
            m, n = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            groups.append((ids_a[i:m], ids_b[j:n]))
            i, j = m, n
        named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        linked.append(links)
        rows.append([
            len(ids_a), len(ids_b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
            hashlib.sha256(named.encode()).hexdigest() if named else "",
        ])
    counts = Counter(link for links in linked for link in links)
    highest = defaultdict(int)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    for row, links in zip(rows, linked):
        row[5:5] = [sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links)]
    return [tuple(r) for r in rows]


def test_alignment_equals_whole_texts(spark):
    texts = ODD * 3 + ["Some words of the corpus and more words"] * 20
    found = align_tokenizers(documents(spark, texts).repartition(5), *files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force(texts)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "a word", "x"), (1, "a word", "y"), (1, "a word", "z"), (None, None, None)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, Words string"), *files()).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in found) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert align_tokenizers(empty(spark), *files()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_sparse_products_equal_dense_ones(seed):
    random = np.random.default_rng(seed)
    a, b = random.integers(0, 3, (7, 9)) * random.integers(0, 2, (7, 9)), random.integers(0, 3, (9, 5)) * random.integers(0, 2, (9, 5))

    def sparse(m):
        return Csr(np.concatenate([[0], np.cumsum((m > 0).sum(1))]), np.nonzero(m)[1], m[m > 0], m.shape[1])

    found = sparse(a).times(sparse(b))
    dense = np.zeros((7, 5), int)
    dense[found.rows(), found.columns] = found.values
    assert (dense == a @ b).all()
    assert (sparse(a).sums(np.arange(9)) == a @ np.arange(9)).all()


def test_links_of_one_text():
    # "abc|d|ef" against "ab|cd|ef"
    found = align(np.array([3, 1, 2]), np.array([2, 2, 2]))
    assert list(zip(found.overlaps.rows(), found.overlaps.columns, found.overlaps.values)) == [(0, 0, 2), (0, 1, 1), (1, 1, 1), (2, 2, 2)]
    shared = found.shared()
    assert list(zip(shared.rows(), shared.columns)) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]
    assert found.shared_counts().tolist() == [2, 2, 1] and found.n_groups == 2


def test_the_job_reads_the_table_of_documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = [(r["doc_id"], *e) for r, e in zip(rows, brute_force([r["text"] for r in rows]))]
    found = queries.tokenizer_alignment(spark, odd).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum", "groups_sha256"
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)
