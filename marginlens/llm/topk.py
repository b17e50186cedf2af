"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length. A query's score so far gives
each bucket a local threshold: the least cosine at which one of its vectors could
still enter the result. Where that is high, single coordinates already rule most
vectors out; where it is low, only the shorter vectors of the bucket are skipped.
What remains is verified by exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from marginlens.llm.corpus import batch_of, stored

#: Vectors of a bucket, and queries of a block.
BUCKET_ROWS = 4096
#: Local cosine threshold from which coordinates are used for pruning.
COORDINATE_COSINE = 0.6
#: Coordinates looked at: those where the query is largest.
COORDINATES = 5
#: Room for rounding in bounds; the products themselves are exact.
SLACK = 1e-6
#: Buckets in one group that queries are sent to.
LANE_BUCKETS = 2

BLOCK = pa.schema({
    "dimension": pa.int32(), "lane": pa.int32(), "ids": pa.binary(), "vectors": pa.binary(), "longest": pa.float64(),
})
SCORES = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})


def packed_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of vectors (id, vector) of one dimension and similar length, the longest first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        number = 0

        def block(dimension: int) -> pa.RecordBatch:
            nonlocal number
            ids, parts = held.pop(dimension)
            matrix = np.array(parts, "<i8").reshape(len(ids), dimension)
            number += 1
            longest = float(np.sqrt((matrix.astype(float) ** 2).sum(1)).max())
            lane = (hash(ids[0]) + number) % 2**31  # dealt into groups once the number of blocks is known
            return batch_of([(dimension, lane, np.array(ids, "<i8").tobytes(), matrix.tobytes(), longest)], BLOCK)

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, parts = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                parts.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for dimension in list(held):
            yield block(dimension)

    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    ordered = vectors.select("id", "vector", length.alias("length")).repartitionByRange(F.desc("length"), "id")
    return ordered.sortWithinPartitions(F.desc("length"), "id").select("id", "vector").mapInArrow(pack, from_arrow_schema(BLOCK))


def matrix_of(ids: bytes, vectors: bytes, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors of a block."""
    names = np.frombuffer(ids, "<i8")
    return names, np.frombuffer(vectors, "<i8").reshape(len(names), dimension)


class Bucket:
    """Vectors of similar length, ready for pruned search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.longest = self.lengths[0]
        # Products below 2**53 are exact in doubles, which multiply much faster.
        self.floats = self.vectors.astype(float)
        self.unit = self.floats / np.maximum(self.lengths, 1e-300)[:, None]

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Places of all vectors whose product with ``query`` may reach ``least``."""
        if least <= 0 or length == 0:
            return slice(None) if least <= 0 else slice(0, 0)
        cosine = least / (length * max(self.longest, 1e-300)) - SLACK
        if cosine > 1:
            return slice(0, 0)
        end = np.searchsorted(-self.lengths, -(least / length) * (1 - SLACK), "right")
        if cosine < COORDINATE_COSINE:
            return slice(0, end)
        # A unit vector within this cosine of the query has each coordinate inside an interval.
        unit = query / length
        keep = np.ones(end, bool)
        for c in np.argsort(-np.abs(unit), kind="stable")[:COORDINATES]:
            spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[c] ** 2)))
            low = -1.0 if unit[c] <= -cosine else unit[c] * cosine - spread
            high = 1.0 if unit[c] >= cosine else unit[c] * cosine + spread
            part = self.unit[:end, c]
            keep &= (part >= low - SLACK) & (part <= high + SLACK)
        return np.flatnonzero(keep)

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the bucket's ``k`` best vectors that reach ``least``, without the query itself."""
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        at = self.candidates(query, length, least)
        if length * self.longest < 2.0**52:
            scores = (self.floats[at] @ query.astype(float)).astype(np.int64)
        elif length * self.longest < 2.0**62:
            scores = self.vectors[at] @ query
        else:
            # Sums may pass 64 bits on the way; one that ends beyond them raises OverflowError.
            products = self.vectors[at].astype(object) @ query.astype(object)
            scores = np.array(np.where(self.ids[at] == query_id, 0, products).tolist(), np.int64)
        ids = self.ids[at]
        right = (ids != query_id) & (scores >= least)
        ids, scores = ids[right], scores[right]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def searched(pairs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every bucket for every query, for rows that hold a block of queries and a bucket."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dimension, q_ids, q_vectors, least, ids, vectors = (c[i].as_py() for c in batch.columns)
                bucket = Bucket(*matrix_of(ids, vectors, dimension))
                names, queries = matrix_of(q_ids, q_vectors, dimension)
                limits = np.frombuffer(least, "<f8") if least else np.full(len(names), -np.inf)
                rows = []
                for name, query, limit in zip(names.tolist(), queries, limits):
                    found = bucket.search(name, query, k, limit)
                    rows += [(name, v, s) for v, s in zip(found[0].tolist(), found[1].tolist())]
                yield batch_of(rows, SCORES)

    return pairs.mapInArrow(search, from_arrow_schema(SCORES))


def with_limits(pairs: DataFrame, k: int) -> DataFrame:
    """Query blocks with each query's ``k``-th best score in the one bucket beside them."""
    schema = pa.schema([*BLOCK, ("least", pa.binary()), ("shortest_use", pa.float64())])

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dimension, lane, q_ids, q_vectors, longest, ids, vectors = (c[i].as_py() for c in batch.columns)
                bucket = Bucket(*matrix_of(ids, vectors, dimension))
                least, needed = [], []
                for name, query in zip(*matrix_of(q_ids, q_vectors, dimension)):
                    scores = bucket.search(int(name), query, k, -np.inf)[1]
                    least.append(float(scores[-1]) if len(scores) == k else -np.inf)
                    length = float(np.sqrt((query.astype(float) ** 2).sum()))
                    # Only vectors at least this long can reach the score.
                    needed.append(least[-1] / length * (1 - SLACK) if least[-1] > 0 else 0.0)
                row = (dimension, lane, q_ids, q_vectors, longest, np.array(least, "<f8").tobytes(), min(needed))
                yield batch_of([row], schema)

    return pairs.mapInArrow(limits, from_arrow_schema(schema))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int, lanes: int | None = None) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``id`` and ``vector``, an array of whole numbers. A query is never
    its own answer, and is compared with vectors of its own dimension. Equal scores go to the
    smaller id; a query with fewer than ``k`` other vectors gets them all. An id that
    comes with several vectors counts with the smallest. Vectors that are null or hold a
    null take no part, nor do rows without id. A score that doesn't fit 64 bits raises
    an error. Other columns are ignored.

    Queries are sent to ``lanes`` groups of buckets (by default as many as the number of
    vectors asks for), and a block of them meets a bucket only if its longest vector
    could enter one of their results.
    """

    def usable(table: DataFrame) -> DataFrame:
        whole = table.select("id", F.col("vector").cast("array<long>").alias("vector")).where(
            "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
        )
        return whole.groupBy("id").agg(F.min("vector").alias("vector"))

    buckets = stored(packed_blocks(usable(vectors), BUCKET_ROWS), "vector_buckets")
    lanes = lanes or max(1, -(-buckets.count() // LANE_BUCKETS))
    buckets = buckets.withColumn("lane", F.pmod("lane", F.lit(lanes)))
    blocks = packed_blocks(usable(queries), BUCKET_ROWS // 4)
    # One bucket per dimension, the one with the longest vectors, gives every query a first limit.
    first = buckets.withColumn("_place", F.row_number().over(Window.partitionBy("dimension").orderBy(F.desc("longest"), "ids")))
    first = first.where("_place = 1").select("dimension", F.col("ids").alias("bucket_ids"), F.col("vectors").alias("bucket"))
    limited = stored(with_limits(blocks.join(first, "dimension").select(*BLOCK.names, "bucket_ids", "bucket"), k), "vector_queries")
    sent = limited.select(
        "dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "least", "shortest_use",
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )
    # The size that Spark expects of ``sent`` leaves out the lanes, so it would broadcast far more than it means to.
    pairs = sent.join(buckets.hint("merge"), ["dimension", "lane"]).where("longest >= shortest_use")
    found = searched(pairs.select("dimension", "query_ids", "queries", "least", "ids", "vectors"), k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
