"""Reading the engine's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its fixed schema.

    Columns are selected and cast to the declared types so a file written with
    a slightly different physical type still yields the documented schema.
    Floating-point NaN is turned into NULL: in Spark ``NaN > x`` is true, which
    would silently pass threshold checks.
    """
    schema = TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.dataType.typeName() == "double":
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
