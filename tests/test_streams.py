"""Version tables and streaming jobs: order, batch split, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marginlens.plans import builds
from marginlens.sources.schemas import  TABLES, TXN_LINES
from marginlens.sources.tables import read_table
from tests.compare import rows_of, same_value
from tests.fixtures import golden


def same_rows(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pa.columns)
    ra, rb = rows_of(pa, cols), rows_of(pb[cols], cols)
    assert len(ra) == len(rb)
    bad = [(x, y) for x, y in zip(ra, rb) if not all(same_value(p, q) for p, q in zip(x, y))]
    assert not bad, bad[:2]


@pytest.fixture(scope="module")
def lines(spark, odd):
    return read_table(spark, odd, "txn_lines")


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_by_arrival(lines, parts: int):
    """Loads in arrival order, as ``parts`` slices of the loaded_at range."""
    ranked = lines.withColumn("_slice", F.ntile(parts).over(Window.orderBy("loaded_at")))
    return [ranked.filter(F.col("_slice") == i + 1).drop("_slice") for i in range(parts)]


def _write_feed(batches, folder):
    for i, b in enumerate(batches):
        b.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))


def _feed(spark, folder, parts, schema=TXN_LINES):
    # One sub-folder per arriving file set; files are read one per micro-batch.
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(folder)
    )


def small_tables(spark):
    # Orders, a product and a customer made up for the test.
    made = {
        "order_lines": [{"line_id": i, "week_number": i, "customer_id": "C", "product_id": "P", "base_cases": 5, "received_at": dt.datetime(2026, 4, i)} for i in (1, 2, 3)],
        "product_master": [{"product_id": "P", "description": "Tomato Soup", "category": "Soup", "is_commodity": False, "base_cost": Decimal("10.00")}],
        "customer_master": [{"customer_id": "C", "customer_name": "Cafe", "segment": "Healthcare", "gp_target": 0.2}],
    }
    return {name: spark.createDataFrame(rows, TABLES[name]) for name, rows in made.items()} | {"txn_lines": golden(spark)}


@pytest.mark.parametrize("job", ["margin_alert_stream", "margin_drift_stream", "order_stream_pricing", "txn_stream_ingest", "weekly_summary_stream"])
def test_feeds_may_be_files_or_folders_of_files(spark, job):
    files, folders = scratch(), scratch()
    for name, table in small_tables(spark).items():
        pq.write_table(table.toArrow(), os.path.join(files, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(folders, f"{name}.parquet"))
    expected = getattr(builds, job)(spark, files)
    assert expected.count()
    same_rows(getattr(builds, job)(spark, folders), expected)


@pytest.mark.parametrize("job", ["margin_drift_stream", "order_stream_pricing", "txn_stream_ingest", "weekly_summary_stream"])
def test_streams_need_no_server_in_python(spark, job, monkeypatch):
    def refuse(gateway):
        raise OSError("no port may be opened")

    monkeypatch.setattr("pyspark.java_gateway.ensure_callback_server_started", refuse)
    folder = scratch()
    for name, table in small_tables(spark).items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert getattr(builds, job)(spark, folder).count()
