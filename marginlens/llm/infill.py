"""Fill-in-the-middle training texts, assembled by a sort instead of in memory.

A text is cut into units (lines), and two random cut points divide them into prefix,
middle and suffix. Each part leaves as pieces of bounded size, keyed by document and
by the place they take in the output. One shuffle by document and a sort within its
partitions bring the pieces into output order, where they stream into digests or
texts. Sorting the same partitions by the place in the source restores the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginlens.llm.corpus import batch_of, slices

#: What stands before the prefix, the suffix and the middle in an output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Order of the parts in an output: prefix, suffix, middle; or suffix first.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: Most characters of a piece.
PIECE_CHARS = 1 << 16

#: A document is known by the task that read it and its number there, as ids may be missing or repeat.
KEY = ("task", "number")
PIECES = pa.schema({
    "task": pa.int32(), "number": pa.int64(), "place": pa.int64(), "piece": pa.string(), "doc_id": pa.int64(),
    "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
})
ABOUT = PIECES.names[4:]
TEXTS = pa.schema([*[PIECES.field(n) for n in ABOUT], pa.field("output", pa.string())])
DIGESTS = pa.schema([*[PIECES.field(n) for n in ABOUT], pa.field("output_sha256", pa.string()), pa.field("restored_sha256", pa.string())])
#: Pieces in output order with the place they had in the source, and after each document its own row.
SORTED = pa.schema([*list(PIECES)[:2], pa.field("part", pa.int32()), *list(PIECES)[2:], pa.field("output_sha256", pa.string())])


@dataclass(frozen=True)
class Infill:
    """How texts are transformed: the seed, and the shares in per cent of transformed texts and of suffix-first ones."""

    seed: int = 7
    transformed: int = 100
    suffix_first: int = 50

    def cut(self, doc_id: int | None, text: str) -> tuple[int, str, list[tuple[str, str]]]:
        """The number of units of a text, its form, and the parts of its output, each behind its mark."""
        ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord("\n")) + 1
        if text and not text.endswith("\n"):
            ends = np.append(ends, len(text))
        n = len(ends)
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or h3 % 100 >= self.transformed or any(mark in text for mark in MARKS):
            return n, PLAIN, [("", text)]
        form = "spm" if h4 % 100 < self.suffix_first else "psm"
        a, b = (int(ends[units - 1]) if units else 0 for units in sorted((h1 % (n + 1), h2 % (n + 1))))
        parts = {PREFIX: text[:a], MIDDLE: text[a:b], SUFFIX: text[b:]}
        return n, form, [(mark, parts[mark]) for mark in FORMS[form]]


def infill_pieces(docs: DataFrame, how: Infill = Infill()) -> DataFrame:
    """Cut every text of ``docs`` (doc_id, text) and return its output as pieces, sorted within partitions.

    All pieces of a document lie in one partition, in order of ``place``. Marks are
    pieces of their own. The first piece of a document has its doc_id, number of
    units ``n``, ``form``, and the characters in prefix and middle.

    Empty texts and those that hold a mark stay plain; null texts count as empty.
    Repeated rows and rows without an id are documents of their own. Other columns
    are left out. An empty table gives no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, 1):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    n, form, parts = how.cut(doc_id, text or "")
                    sizes = {mark: len(part) for mark, part in parts}
                    about = (doc_id, n, form, sizes.get(PREFIX), sizes.get(MIDDLE))
                    pieces = [p for mark, part in parts for p in (mark, *split(part)) if p] or [""]
                    for place, piece in enumerate(pieces):
                        rows.append((task, number, place, piece, *(about if place == 0 else (None,) * len(about))))
                    number += 1
                yield batch_of(rows, PIECES)

    cut_up = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, from_arrow_schema(PIECES))
    return cut_up.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def split(text: str) -> list[str]:
    """A text in pieces of bounded size."""
    return [text[i : i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS)]


def documents_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each document's key and its rows, read one after the other."""
    rows = (row for batch in batches for part in slices(batch, batch.schema.get_field_index("piece"))
            for row in zip(*(c.to_pylist() for c in part.columns)))
    return groupby(rows, key=itemgetter(0, 1))


def in_batches(rows: Iterable[tuple], schema: pa.Schema, column: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size, counted in characters of one column."""
    at, held, size = schema.get_field_index(column), [], 0
    for row in rows:
        held.append(row)
        size += len(row[at] or "") + 100
        if size > 1 << 22:
            yield batch_of(held, schema)
            held, size = [], 0
    if held:
        yield batch_of(held, schema)


def infill_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of each document joined to its ``output`` text, one row per document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, document in documents_of(batches):
                first = next(document)
                yield (*first[4:], first[3] + "".join(row[3] for row in document))

        return in_batches(rows(), TEXTS, "output")

    return pieces.mapInArrow(join, from_arrow_schema(TEXTS))


def infill_digests(pieces: DataFrame) -> DataFrame:
    """The SHA-256 of each document's output, and of the text that is rebuilt from it.

    Neither text is ever held whole. The output is read piece by piece; its marks and
    its form say which part of the source a piece belongs to. A second sort of the
    same partitions, without another shuffle, then puts the parts in source order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for key, document in documents_of(batches):
                output, part, about = hashlib.sha256(), 0, None
                for _, _, place, piece, *first in document:
                    about = about or first
                    output.update(piece.encode("utf-8"))
                    if about[2] != PLAIN and piece in MARKS:
                        part = (PREFIX, MIDDLE, SUFFIX).index(piece)
                    else:
                        yield (*key, part, place, piece, *[None] * len(about), None)
                yield (*key, len(MARKS), 0, None, *about, output.hexdigest())

        return in_batches(rows(), SORTED, "piece")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, document in documents_of(batches):
                restored = hashlib.sha256()
                for row in document:
                    if row[4] is None:
                        yield (*row[5:], restored.hexdigest())
                    else:
                        restored.update(row[4].encode("utf-8"))

        return in_batches(rows(), DIGESTS, "form")

    in_source_order = pieces.mapInArrow(read, from_arrow_schema(SORTED)).sortWithinPartitions(*KEY, "part", "place")
    return in_source_order.mapInArrow(restore, from_arrow_schema(DIGESTS))
