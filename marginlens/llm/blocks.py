"""Totals over a whole corpus, brought back to the documents that need them.

A block is what one task reads of a corpus, up to a bounded size. It names each of
its distinct keys (words, pairs of tokens) once, with the key's count in the block.
Counts are summed over all blocks, and every block gets the totals of its own keys
back. A key that is everywhere costs one row per block, not one per occurrence, and
no task or driver ever holds the keys of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginlens.llm.corpus import give_back_memory, slices, stored

#: Most bytes of text in a block, one longer text aside. Larger blocks repeat fewer keys but take more memory.
BLOCK_BYTES = 8 << 20


def block_schema(key: pa.DataType, documents: pa.Schema) -> pa.Schema:
    """Columns of a stored block: its keys by place with their counts, and its documents' columns."""
    keys = {"block": pa.int64(), "place": pa.int32(), "key": key, "count": pa.int64()}
    return pa.schema([*map(pa.field, keys, keys.values()), *documents])


def stored_blocks(
    docs: DataFrame, start: Callable[[], Callable[[pa.Table], Iterator[dict]]], schema: pa.Schema, job: str,
    most_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` (its text column second) encoded block by block and written to the shared folder.

    ``start`` runs once per task and returns the function that turns the documents of
    a block into column values; columns that it leaves out are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = start(), TaskContext.get().partitionId() << 32
        for held in blocks_of(batches, most_bytes):
            for values in encode(pa.Table.from_batches(held)):
                size = len(next(iter(values.values())))
                columns = {"block": np.full(size, number), **values}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
                    schema=schema,
                )
            number += 1
            give_back_memory()

    return stored(docs.mapInArrow(run, from_arrow_schema(schema)), job)


def blocks_of(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches gathered up to a size."""
    held, size = [], 0
    for whole in batches:
        for batch in slices(whole, 1):
            if held and size + batch.nbytes > most_bytes:
                yield held
                held, size = [], 0
            held.append(batch)
            size += batch.nbytes
    if held:
        yield held


def keys_of(blocks: DataFrame) -> DataFrame:
    """The distinct keys of every block."""
    return blocks.where("key IS NOT NULL").select("block", "place", "key", "count")


def key_totals(blocks: DataFrame) -> DataFrame:
    """``key`` and its ``total`` over all blocks."""
    return keys_of(blocks).groupBy("key").agg(F.sum("count").alias("total"))


def with_totals(
    blocks: DataFrame, totals: DataFrame, finish: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Run ``finish`` on the documents of each block and the columns of ``totals`` for its keys, in order of place."""
    names = [c for c in totals.columns if c != "key"]
    back = keys_of(blocks).join(totals, "key").select(F.col("block").alias("home"), "place", *names)
    documents = blocks.where("key IS NULL").drop("place", "key", "count")

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        give_back_memory()
        order = np.argsort(found["place"].to_numpy())
        return finish(own, {n: found[n].to_numpy()[order] for n in names})

    return documents.groupBy("block").cogroup(back.groupBy("home")).applyInArrow(run, from_arrow_schema(schema))


def packed(numbers: np.ndarray) -> bytes:
    """Integers as 32 bits each, all lowest bytes first: mostly small numbers then compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The integers that were packed."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()
