"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0."""
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, f"src{i % 3}", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
