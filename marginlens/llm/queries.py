"""Corpus-preparation jobs over a folder of tables.

Each function takes ``(spark, folder)``, runs one operator of this package with its
production parameters over a whole table, and reduces what it finds to one
comparable row per document or query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import (
    alignment,
    decontamination,
    dialogues,
    infill,
    language,
    mixing,
    near_duplicates,
    quality,
    records,
    secrets,
    topk,
)
from marginlens.llm.corpus import read_corpus
from marginlens.session import run_folder

#: A text scoring at least this much is taken to be of class 1.
QUALITY_THRESHOLD = 0.3
#: Vectors returned for each query, and the rows that serve as queries: one id in so many.
BEST, QUERY_EVERY = 5, 50
#: Vector components are searched in steps of 1 / STEPS.
STEPS = 256
#: Weights of the mix: forms of text at the top, then languages; sources weigh the same.
MIX_WEIGHTS = {
    "long": 3.0, "medium": 5.0, "short": 2.0,
    **{f"{form}/{lang}": w for form in ("long", "medium", "short")
       for lang, w in (("en", 6.0), ("de", 1.5), ("fr", 1.5), ("es", 1.0))},
}
#: The share of a document's words inside benchmark windows from which it counts as contaminated: 1 in 20.
CONTAMINATED_ONE_IN = 20


def held_out(parts: int, part: int) -> Column:
    """True for the documents that no model may learn from: one in ``parts``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of their text that is."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def contaminated() -> Column:
    """Whether a document with ``n_hit`` of ``n_words`` words in benchmark windows is contaminated."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts by pattern, a digest of those spans, and all spans."""
    found = secrets.find_secrets(read_corpus(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != secrets.KINDS[3])
    return found.select(
        "doc_id",
        *[number(kind) for kind in secrets.KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into binary record files and report each document as read back from them."""
    out = run_folder(spark, "token_records")
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    records.write_records(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return records.read_sequences(spark, out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, judged by a classifier that learned from four fifths of the labels."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").where(~held_out(5, 0))
    scored = quality.score_quality(docs, quality.train_quality(labels, docs))
    score = F.col("quality_score")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged by frequencies learned from three quarters of them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train_language(docs.where(~held_out(4, 2)))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest inner product with each query vector, on components rounded down to whole steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_corpus(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return topk.search_top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0), BEST)


def text_form(text: Column) -> Column:
    """A rough domain by length: short notes, medium articles, long reads."""
    return F.when(F.length(text) >= 8000, "long").when(F.length(text) >= 1000, "medium").otherwise("short")


def word_count(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights by form, language and source."""
    levels = {"form": text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_to_weights(docs, levels, MIX_WEIGHTS, word_count(F.col("text")))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the weighted mix holds, and in which of its epochs."""
    return mixed_corpus(read_corpus(spark, folder, "documents")).select("doc_id", "lang", "source", "n_chars", "epoch")


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return dialogues.rotate_perspectives(read_corpus(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_corpus(spark, folder, "documents"))


def infill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text, and compare it with what is rebuilt from that text."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return infill.infill_digests(infill.infill_pieces(docs))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(docs, *files)
