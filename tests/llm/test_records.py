"""Binary token records: exact round trips, order, and damage."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marginlens.llm import records
from marginlens.llm.tokens import TextEncoder
from tests.llm.rows import documents, empty

ODD = [
    "Plain words, here. And THERE... it's 12,5% \"fine\"", "", None, " \n\t ", "İstanbul ΣΑΣ ǅ ﬁ é ́x a.̸ <|endoftext|>",
    "x\x1cy z w 日本語 한국어 🙂🙂", "don't're 'S. ,.,. ...", "longword" * 5_000, "same text", "same text",
]


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(text):
    return Tokenizer.from_file(tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_encoding_word_by_word_equals_the_whole_text():
    found = TextEncoder(tokenizer())(ODD)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [expected(t) for t in ODD]


def test_tokenizers_that_need_the_whole_text_are_refused():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError):
        TextEncoder(path)
    ids = Tokenizer.from_file(path).encode("two words", add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(path, word_wise=False)(["two words"])[0], "<u4").tolist() == ids


def test_round_trip(spark, tmp_path):
    docs = documents(spark, ODD * 20).repartition(7)
    index = records.write_records(docs, str(tmp_path / "set"), tokenizer())
    assert index.count() == 200
    rows = sorted(records.read_sequences(spark, str(tmp_path / "set")).collect())
    start = 0
    for row, text in zip(rows, ODD * 20, strict=True):
        ids = np.array([*expected(text), 2], "<u4")
        assert row[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    # One record read at the place that the index gives.
    one = index.where("doc_id = 5").first()
    with open(tmp_path / "set" / "records" / one["file"], "rb") as file:
        file.seek(one["offset"])
        (payload,) = records.unframed(io.BytesIO(file.read(one["length"])).read)
    doc_id, ids = records.from_payload(payload)
    assert (doc_id, ids.tolist()) == (5, [*expected(ODD[5]), 2])


@pytest.mark.parametrize("ids", [[], [1, 65_535], [1, 65_536]])
def test_payload_round_trip(ids):
    payload = records.to_payload(-3, np.array(ids, "<u4").tobytes())
    assert len(payload) == 9 + len(ids) * (4 if max(ids, default=0) > 65_535 else 2)
    assert records.from_payload(payload)[0] == -3 and records.from_payload(payload)[1].tolist() == ids


def test_missing_and_repeated_ids_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (1, "z"), (1, "a"), (0, None)], "doc_id long, text string")
    records.write_records(docs, str(tmp_path / "a"), tokenizer())
    rows = sorted(records.read_sequences(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 1]
    assert rows[2]["ids_crc32"] == zlib.crc32(np.array([*expected("a"), 2], "<u4").tobytes())
    records.write_records(empty(spark), str(tmp_path / "b"), tokenizer())
    assert records.read_sequences(spark, str(tmp_path / "b")).count() == 0


def test_damage_is_noticed():
    good = records.framed(b"payload")
    assert list(records.unframed(io.BytesIO(good + good).read)) == [b"payload"] * 2
    for bad in (good[:-1], good[:3], good[:14] + b"x" + good[15:], b"x" + good[1:]):
        with pytest.raises(ValueError):
            list(records.unframed(io.BytesIO(bad).read))
