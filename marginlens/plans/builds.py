"""Jobs that build and write tables: catalog, customer dimension, fact, exports, streams.

Each function takes ``(spark, folder)``, writes its tables into a new run
folder under the cluster's shared checkpoint folder
(:func:`marginlens.session.run_folder`) and returns the written table read
back, so the result is what a downstream reader would see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import audit, catalog, history, pricing, reach, release, reviews
from marginlens.operators.overrides import PAIR_KEYS
from marginlens.operators.versions import version_order
from marginlens.plans.analysis import load_fact, load_lines, load_stored_fact
from marginlens.session import run_folder
from marginlens.sources import csv as csv_io
from marginlens.sources.schemas import FACT_COLUMNS, FACT_KEY, ORDER_LINES, TXN_LINES
from marginlens.sources.tables import read_table
from marginlens.streaming import drift, ingest
from marginlens.streaming.store import append_versions, read_latest

CATALOG_COLUMNS = [
    "product_id", "supplier_item", "contract_item", "brand", "description", "unit_of_measure",
    "base_cost", "category", "is_commodity", "source_row",
]
FACT_BUILD_COLUMNS = [
    "line_id", "transaction_id", "week_number", "week_start", "customer_id", "customer_name", "segment",
    "product_id", "description", "category", "brand", "is_commodity", "cases_ordered", "unit_cost",
    "list_price", "net_price", "has_override", "override_price", "net_sales", "cogs",
    "gross_profit_dollars", "gp_pct", "pricing_tier",
]


def catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Price sheet to product catalog; rows without a base cost go to a quarantine table."""
    out = run_folder(spark, "catalog_build")
    sheet = read_table(spark, folder, "price_sheet")
    rules = read_table(spark, folder, "category_rules")
    usable, quarantined = catalog.split_price_sheet(sheet)
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    catalog.product_catalog(usable, rules).write.mode("overwrite").parquet(os.path.join(out, "catalog"))
    return spark.read.parquet(os.path.join(out, "catalog")).select(*CATALOG_COLUMNS)


def customer_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts to customer dimension; accounts with a null or unknown segment are quarantined."""
    out = run_folder(spark, "customer_dimension_build")
    accounts = read_table(spark, folder, "accounts")
    policies = read_table(spark, folder, "segment_policies")
    _, quarantined = catalog.match_segments(accounts, policies)
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    dim = catalog.customer_dimension(accounts, policies)
    dim.write.mode("overwrite").parquet(os.path.join(out, "customers"))
    return spark.read.parquet(os.path.join(out, "customers"))


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Price the raw order feed into the fact, written partitioned by week; orphans quarantined."""
    out = run_folder(spark, "fact_build")
    orders = read_table(spark, folder, "order_lines")
    products = read_table(spark, folder, "product_master")
    customers = read_table(spark, folder, "customer_master")
    attached = pricing.attach_dimensions(pricing.latest_orders(orders), products, customers).persist()
    try:
        attached.filter(~F.col("_known")).select(*orders.columns).write.mode("overwrite").parquet(
            os.path.join(out, "quarantine")
        )
        fact = pricing.price_attached(attached.filter(F.col("_known")))
        # One set of evenly sized files per week, not one file per task and week.
        fact.hint("rebalance", "week_number").write.mode("overwrite").partitionBy("week_number").parquet(
            os.path.join(out, "fact")
        )
    finally:
        attached.unpersist()
    back = spark.read.parquet(os.path.join(out, "fact"))
    return back.withColumn("week_number", F.col("week_number").cast("int")).select(*FACT_BUILD_COLUMNS)


def price_book_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write next week's price list, and the prices that Sales has to review as a table of their own."""
    out = run_folder(spark, "price_book_build")
    reviews.price_book(load_fact(spark, folder)).write.parquet(os.path.join(out, "prices"))
    prices = spark.read.parquet(os.path.join(out, "prices"))
    prices.where("status = 'review'").write.parquet(os.path.join(out, "for_review"))
    return prices


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row load summary over the dimensions and the current fact."""
    return pricing.ingest_summary(
        read_table(spark, folder, "product_master"),
        read_table(spark, folder, "customer_master"),
        load_fact(spark, folder),
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current fact as a headed CSV folder and return it read back."""
    out = os.path.join(run_folder(spark, "csv_export"), "fact_csv")
    csv_io.write_csv(load_fact(spark, folder), out)
    return csv_io.read_csv(spark, out, TXN_LINES)


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add the loaded sales lines to a keyed table and return its current versions."""
    table = os.path.join(run_folder(spark, "fact_upsert"), "fact")
    order = version_order(TXN_LINES.names)
    append_versions(load_lines(spark, folder), table, FACT_KEY, order)
    return read_latest(spark, table, FACT_KEY, order, TXN_LINES).select(*FACT_COLUMNS)


def line_audit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag current lines failing line-level audits and write them to a quarantine table."""
    out = os.path.join(run_folder(spark, "line_audit_flags"), "quarantine")
    audit.line_audit_flags(load_fact(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fact_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate loaded lines: write failing rows with their check names, return counts per check."""
    out = os.path.join(run_folder(spark, "fact_validation"), "quarantine")
    flagged = audit.validation_flags(
        load_lines(spark, folder),
        read_table(spark, folder, "product_master"),
        read_table(spark, folder, "customer_master"),
    )
    flagged.filter(F.size("checks") > 0).write.mode("overwrite").parquet(out)
    failing = spark.read.parquet(out)
    return audit.validation_counts(failing)


def _lines_feed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.read_feed(spark, folder, TXN_LINES, table="txn_lines")


def txn_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales lines into the keyed fact table; return the table when caught up."""
    state = run_folder(spark, "txn_stream_ingest")
    ingest.ingest_lines(_lines_feed(spark, folder), state).awaitTermination()
    return ingest.fact_table(spark, state)


def weekly_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales lines and keep the weekly summary current; return it when caught up."""
    state = run_folder(spark, "weekly_summary_stream")
    ingest.weekly_summary_stream(_lines_feed(spark, folder), state).awaitTermination()
    return ingest.weekly_table(spark, state)


def margin_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales lines and append margin alerts; return the alert table when caught up."""
    state = run_folder(spark, "margin_alert_stream")
    ingest.margin_alerts(_lines_feed(spark, folder), state).awaitTermination()
    return ingest.alerts_table(spark, state)


def order_stream_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw order feed, price it and keep each line's latest version."""
    state = run_folder(spark, "order_stream_pricing")
    orders = ingest.read_feed(spark, folder, ORDER_LINES, table="order_lines")
    products = read_table(spark, folder, "product_master")
    customers = read_table(spark, folder, "customer_master")
    ingest.price_orders(orders, products, customers, state).awaitTermination()
    return ingest.priced_table(spark, state)


def override_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan which overrides to release within the volume limit, and write the chosen ones as a table of their own."""
    out = run_folder(spark, "override_plan")
    columns = (*FACT_KEY, *[c for c in PAIR_KEYS if c not in FACT_KEY], *release.MEASURES)
    release.override_plan(load_stored_fact(spark, folder, *columns)).write.parquet(os.path.join(out, "plan"))
    plan = spark.read.parquet(os.path.join(out, "plan"))
    plan.where("chosen").write.parquet(os.path.join(out, "release"))
    return plan


def reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row of sketches per week, and answer every span of weeks from that table."""
    out = run_folder(spark, "weekly_sketches")
    reach.weekly_sketches(load_lines(spark, folder)).write.parquet(out)
    return reach.reach_by_period(spark.read.parquet(out))


def line_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write all versions of the sales lines with the time they were in force."""
    out = run_folder(spark, "line_history")
    history.line_history(load_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def margin_drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales lines and return the margin drift alarms when caught up."""
    state = run_folder(spark, "margin_drift_stream")
    drift.margin_drift(_lines_feed(spark, folder), state).awaitTermination()
    return drift.drift_alarms(spark, state)
