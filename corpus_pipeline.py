"""From raw documents to training data: judge, deduplicate, decontaminate, mix, and write token records.

``STAGES`` lists the steps in order. Each takes the documents that the one before
it kept; its result is written before the next one starts, so a lost executor costs
at most one stage's work. Tables that a stage needed on the way are removed then.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import decontamination, near_duplicates, quality, queries, records
from marginlens.llm.corpus import passing_tables, read_corpus, stored
from marginlens.session import run_folder


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the ``needed`` columns under their own names, and the columns that turn it back.

    A stage adds columns of its own; this way none of them replaces a column of the documents.
    """
    names = [c if c in needed else f"_column{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null and empty texts are judged by its prior, repeated rows each for itself."""
    labels = read_corpus(spark, folder, "labels").where(~queries.held_out(5, 0))
    plain, back = set_aside(docs, "text")
    scored = quality.score_quality(plain, quality.train_quality(labels, docs))
    return scored.where(F.col("quality_score") >= queries.QUALITY_THRESHOLD).select(*back)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less near-duplicates: of each group the row with the smallest id stays, one without an id only if none has any.

    Ids may be missing or repeated, so rows are told apart by a key that is written with them.
    """
    plain, back = set_aside(docs, "doc_id", "text")
    keyed = stored(plain.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    with passing_tables():
        groups = near_duplicates.group_near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
        # Only groups of several rows lose any.
        several = groups.where("doc_id <> component_id").select("component_id").distinct()
        members = groups.join(several, "component_id").select("component_id", F.col("doc_id").alias("_row")).join(keyed.select("_row", "doc_id"), "_row")
        rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
        kept = members.groupBy("component_id").agg(F.min(rank)["_row"].alias("_kept"))
        removed = stored(members.join(kept, "component_id").where("_row <> _kept").select("_row"), "removed_rows", outlives=True)
    return keyed.join(removed, "_row", "left_anti").select(*back)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text, null and empty texts among them; repeated rows are each judged."""
    plain, back = set_aside(docs, "text")
    found = decontamination.find_benchmark_passages(plain, read_corpus(spark, folder, "benchmark"))
    return found.where(~queries.contaminated()).select(*back)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the target weights; one that is used in several epochs comes several times.

    A missing language or source is a branch of its own. Rows that share an id are taken or left together.
    """
    plain, back = set_aside(docs, "doc_id", "text", "lang", "source")
    return queries.mixed_corpus(plain).select(*back)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token records of all documents, reported as read back from their files; null and empty texts are records of the end token."""
    out = run_folder(spark, "corpus_tokens")
    records.write_records(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return records.read_sequences(spark, out)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing to target weights", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = read_corpus(spark, folder, "documents")
    out = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(out, f"stage_{number}")
        with passing_tables():
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
