"""Running totals over a whole table in one order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import shared_folder


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` from the first row through each row, in ``order``.

    Rows are dealt into ranges of the order, one per partition. Each range needs only
    the sums of the ranges before it, a table with one row per partition, and adds up
    its own rows. ``order`` must leave no ties.
    """
    shared_folder(df.sparkSession)
    # Ranges are drawn from a sample, so they are fixed before they are used twice.
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    own = F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    joined = ranged.join(sums.select("_range", before.alias("_before")), "_range")
    return joined.withColumn(name, F.col("_before") + own).drop("_range", "_before")
