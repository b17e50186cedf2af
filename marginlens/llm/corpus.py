"""Reading corpus tables, and adding columns computed batch by batch from a text column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marginlens.session import run_folder
from marginlens.sources.tables import table_path

#: Most rows and bytes of text that a task works on at a time; one longer text is taken alone.
SLICE_ROWS = 2048
SLICE_BYTES = 4 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Corpus table ``name`` of ``folder`` as it is stored."""
    return spark.read.parquet(table_path(folder, name))


#: Folders of the tables written by ``stored`` inside each open ``passing_tables`` block.
_passing: list[list[str]] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside this block when it ends.

    Write what is to be kept before: results that were not yet computed need those tables.
    Blocks may be nested; ``stored(..., outlives=True)`` leaves a table to the outer one.
    """
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            store, inside = opened(path)
            if store.get_file_info(inside).type == fs.FileType.Directory:
                store.delete_dir(inside)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path.removeprefix("file:")))


def stored(df: DataFrame, job: str, outlives: bool = False) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and the planner knows their size.
    """
    path = run_folder(df.sparkSession, job)
    for block in _passing[::-1][outlives:][:1]:
        block.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def give_back_memory() -> None:
    """Return what Arrow keeps of finished batches, so that a worker between tasks holds little."""
    pa.default_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, bounded by rows and by the size of one text column."""
    sizes = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)).cumsum()
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = min(at + SLICE_ROWS, max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right"))))
        yield batch.slice(at, end - at)
        at = end


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns named, compared as Spark does, ignoring case."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def add_columns(
    df: DataFrame,
    column: str,
    added: str,
    start: Callable[[], Callable[[pa.Array], dict[str, Sequence]]],
) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL schema) computed from a text column.

    ``start`` runs once per task and returns the function that turns an array of
    texts into one sequence per added column. Rows stay where they are: nothing is
    shuffled. A column of ``df`` that has the name of an added one is replaced.
    """
    new = T._parse_datatype_string(added)
    # The values are read under a name of their own, as an added column may replace the source.
    source = df.withColumn("_value", df[column])
    kept = without(source, new.names + ["_value"]).columns
    out = to_arrow_schema(T.StructType([df.schema[c] for c in kept] + new.fields))
    new_arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for batch in slices(whole):
                made = compute(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(batch.columns[1:], out)]
                    + [pa.array(made[f.name], f.type) for f in new_arrow],
                    schema=out,
                )
            give_back_memory()

    return source.select("_value", *[f"`{c}`" for c in kept]).mapInArrow(
        run, T.StructType([df.schema[c] for c in kept] + new.fields)
    )
