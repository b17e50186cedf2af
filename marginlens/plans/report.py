"""The analysis report: one nested JSON document with twelve sections.

The current fact is written once to the run folder and every section reads
that table, so the version choice (a shuffle of all lines) happens once
rather than once per section. Each section is reduced to a single row — a
struct, an array of structs sorted by its natural key, or a map — before the
sections are put side by side. Every array holds an already aggregated
result whose length is bounded by the number of weeks, categories,
segments, checks or a top-n limit, never by the number of lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.frames import side_by_side
from marginlens.operators import audit, basket, bridge, lever, overrides, portfolio, scenarios
from marginlens.plans.analysis import load_fact
from marginlens.session import run_folder
from marginlens.sources.schemas import TXN_LINES

SECTIONS = (
    "weekly_summary", "category_performance", "segment_performance", "margin_bridge",
    "category_bridge", "override_recommendations", "override_summary", "lever_impact",
    "scenarios", "data_integrity", "basket_summary", "metadata",
)


def _rows(df: DataFrame, name: str, *order: str) -> DataFrame:
    """All rows of a small result as one sorted array of structs."""
    key = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    body = F.struct(*[F.col(c) for c in df.columns])
    arr = F.transform(
        F.array_sort(F.collect_list(F.struct(key.alias("k"), body.alias("v")))), lambda x: x["v"]
    )
    return df.agg(F.coalesce(arr, F.array()).alias(name))


def _one(df: DataFrame, name: str) -> DataFrame:
    """A single-row result as one struct column."""
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias(name))


def _as_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """A small (key, value) result as one map column; a NULL key is written as the text 'null'."""
    entries = F.collect_list(F.struct(F.coalesce(F.col(key), F.lit("null")).alias("k"), F.col(value).alias("v")))
    return df.agg(F.map_from_entries(F.array_sort(entries)).alias(name))


def report_sections(fact: DataFrame, priced: DataFrame, data_source: str, analysis_period: str) -> DataFrame:
    """The twelve sections as one row of nested columns.

    ``priced`` holds the price recommendations for ``fact``, which several sections use.
    """
    recs = priced.drop("_annual_exact")
    summary = overrides.override_summary(recs)
    by_segment = _as_map(overrides.override_impact_by_segment(recs), "segment", "annual_gp_impact", "by_segment")
    by_category = _as_map(
        overrides.override_impact_by_category(recs), "category", "annual_gp_impact", "by_category"
    )
    override_summary = side_by_side([summary, by_segment, by_category]).select(
        F.struct(*summary.columns, "by_segment", "by_category").alias("override_summary")
    )
    periods = lever.lever_period_stats(fact)
    pre = periods.filter(F.col("period").startswith("Pre"))
    post = periods.filter(F.col("period").startswith("Post"))
    impact = lever.lever_customer_impact(fact)
    lever_impact = side_by_side(
        [
            _one(pre, "pre_period"),
            _one(post, "post_period"),
            _rows(lever.most_eroded_customers(impact), "customer_impact_top", "rank"),
            _rows(lever.lever_category_impact(fact), "category_impact", "gp_delta_per_week", "category"),
        ]
    ).select(F.struct("pre_period", "post_period", "customer_impact_top", "category_impact").alias("lever_impact"))
    baskets = basket.basket_summary(fact)
    top = _as_map(basket.top_categories(fact), "category", "net_sales", "top_categories")
    basket_summary = side_by_side([baskets, top]).select(
        F.struct(*baskets.columns, "top_categories").alias("basket_summary")
    )
    meta = portfolio.dataset_metadata(fact).select(
        F.lit(data_source).alias("data_source"), F.lit(analysis_period).alias("analysis_period"), "*"
    )
    parts = [
        _rows(portfolio.weekly_trend(fact), "weekly_summary", "week_number"),
        _rows(portfolio.category_performance(fact), "category_performance", "week_number", "category"),
        _rows(portfolio.segment_performance(fact), "segment_performance", "week_number", "segment"),
        _one(bridge.margin_bridge(fact), "margin_bridge"),
        _rows(bridge.category_bridge(fact), "category_bridge", "gp_delta", "category"),
        _rows(overrides.rank_top(priced, 50), "override_recommendations", "rank"),
        override_summary,
        lever_impact,
        _rows(scenarios.scenario_comparison(fact), "scenarios", "scenario"),
        _rows(audit.integrity_audit(fact), "data_integrity", "check"),
        basket_summary,
        _one(meta, "metadata"),
    ]
    return side_by_side(parts).select(*SECTIONS)


def write_report(sections: DataFrame, path: str) -> None:
    """Write the sections as one JSON document, keeping NULL fields as ``null``."""
    sections.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the report for the tables in ``folder``; return it read back."""
    out = run_folder(spark, "report_pack")
    fact_path = os.path.join(out, "current_fact")
    load_fact(spark, folder).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.schema(TXN_LINES).parquet(fact_path)
    first = config.FIRST_WEEK_START
    priced_path = os.path.join(out, "recommendations")
    overrides.recommend_prices(overrides.below_floor_pairs(fact)).write.parquet(priced_path)
    priced = spark.read.parquet(priced_path)
    sections = report_sections(fact, priced, folder, f"Weeks {config.PERIOD_A.first}-{config.PERIOD_B.last} from {first.isoformat()}")
    doc = os.path.join(out, "report")
    write_report(sections, doc)
    return spark.read.schema(sections.schema).json(doc)
