"""Token ids as length-delimited binary records with checksums and an offset index.

A record is ``length`` (unsigned 64-bit), the masked checksum of those eight
bytes, the payload, and the payload's masked checksum; all integers are
little-endian. A payload is the document's id (signed 64-bit), the bytes of a token id
(2 if the document's ids allow it, else 4) and its token ids. Checksums are CRC-32, rotated and shifted so that a checksum
stored inside checksummed data does no harm.

Files hold documents in ascending id order, file after file. The index, a
Parquet table with one row per record, says where each record lies, for reads in
shuffled order. Only files that the index names belong to the set: a task that
is repeated writes a new file, and the lost one's is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from marginlens.llm.corpus import batch_of, opened, slices, stored
from marginlens.llm.tokens import packed, shared_encoder

#: Layouts of a record's head, a checksum, and the document id at the start of a payload.
HEAD, CHECKSUM, DOCUMENT = "<QI", "<I", "<qB"
HEAD_BYTES, CHECKSUM_BYTES, DOCUMENT_BYTES = map(struct.calcsize, (HEAD, CHECKSUM, DOCUMENT))
#: Stands for a document without an id, which sorts first.
NO_ID = -(2**63)
READ_BYTES = 4 << 20

INDEX = pa.schema({
    "part": pa.int32(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
})
SEQUENCES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})


def masked(data: bytes) -> int:
    """The masked CRC-32 of some bytes."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(CHECKSUM, masked(length)), payload, struct.pack(CHECKSUM, masked(payload))))


def unframed(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The payloads of a file, given its function to read n bytes; raises ValueError on damage."""
    while head := read(HEAD_BYTES):
        if len(head) < HEAD_BYTES or masked(head[:8]) != struct.unpack(HEAD, head)[1]:
            raise ValueError("damaged record length")
        length = struct.unpack(HEAD, head)[0]
        payload, end = read(length), read(CHECKSUM_BYTES)
        if len(payload) < length or len(end) < CHECKSUM_BYTES or masked(payload) != struct.unpack(CHECKSUM, end)[0]:
            raise ValueError("damaged record")
        yield payload


def to_payload(doc_id: int | None, tokens: bytes) -> bytes:
    """A document and its ids, given as packed unsigned 32-bit integers."""
    ids = np.frombuffer(tokens, "<u4")
    width = 2 if ids.max(initial=0) < 2**16 else 4
    return struct.pack(DOCUMENT, NO_ID if doc_id is None else doc_id, width) + ids.astype(f"<u{width}").tobytes()


def from_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    """The document's id and its token ids as unsigned 32-bit integers."""
    doc_id, width = struct.unpack_from(DOCUMENT, payload)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=DOCUMENT_BYTES).astype("<u4")


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2, word_wise: bool = True
) -> DataFrame:
    """Encode every text of ``docs``, write the record files and their index, and return the index.

    ``end_id`` is appended to each document. Null and empty texts give a record with
    that id alone. Documents that share an id follow one another, ordered by text;
    documents without an id come first. Other columns are left out. An empty table
    gives an empty index.
    """
    end = packed([] if end_id is None else [end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, out, offset = None, None, 0
        store, inside = opened(os.path.join(folder, "records"))
        store.create_dir(inside, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.rec"
        try:
            for whole in batches:
                for batch in slices(whole, 1):
                    encoder = encoder or shared_encoder(tokenizer, word_wise)
                    out = out or store.open_output_stream(f"{inside}/{name}")
                    rows = []
                    ids = batch.column(0).to_pylist()
                    for doc_id, tokens in zip(ids, encoder(batch.column(1).to_pylist())):
                        record = framed(to_payload(doc_id, tokens + end))
                        out.write(record)
                        rows.append((part, name, offset, len(record), doc_id, (len(tokens) + len(end)) // 4))
                        offset += len(record)
                    yield batch_of(rows, INDEX)
        finally:
            if out:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, from_arrow_schema(INDEX)).write.parquet(os.path.join(folder, "index"))
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of a record set: part, file, offset, length, doc_id, n_tokens."""
    return spark.read.schema(from_arrow_schema(INDEX)).parquet(os.path.join(folder, "index"))


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record back and return doc_id, start, n_tokens and ids_crc32.

    ``start`` is the number of ids before the document's in the whole set, and
    ``ids_crc32`` the checksum of its ids. A damaged record raises an error.
    """
    files = read_index(spark, folder).groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    # One row per file: few, however many documents there are.
    files = files.withColumn("start", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    files = stored(files, "record_files")
    count = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = opened(os.path.join(folder, "records"))
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns[1:])):
                rows = []
                with store.open_input_stream(f"{inside}/{name}", buffer_size=READ_BYTES) as file:
                    for payload in unframed(file.read):
                        doc_id, ids = from_payload(payload)
                        n = len(ids)
                        rows.append((doc_id, start, n, zlib.crc32(ids)))
                        start += n
                        if len(rows) == 10_000:
                            yield batch_of(rows, SEQUENCES)
                            rows = []
                if rows:
                    yield batch_of(rows, SEQUENCES)

    spread = files.select("part", "file", "start").repartitionByRange(count, "part")
    return spread.mapInArrow(read, from_arrow_schema(SEQUENCES))
