"""How many customers and products were active in any span of weeks, from stored sketches.

Distinct counts can't be added up over weeks, but sketches can be merged. One small
sketch per week and kind of id is stored; any span of weeks is then answered from
those rows, and a new week adds a row without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.frames import with_row_values

#: Size of a sketch as a power of two; 13 gives a standard error of about 1%.
SKETCH_SIZE = 13
KINDS = ("customers", "products", "pairs")


def weekly_sketches(lines: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per week with a sketch of its customers, its products and its customer-product pairs.

    Loaded lines can be passed as they are: repeats and restatements don't change what is distinct.
    """
    ids = {
        "customers": F.col("customer_id"),
        "products": F.col("product_id"),
        # The length keeps ("a", "bc") apart from ("ab", "c").
        "pairs": F.concat(F.length("customer_id"), F.lit(":"), "customer_id", "product_id"),
    }
    return lines.groupBy("week_number").agg(*[F.hll_sketch_agg(ids[k], F.lit(size)).alias(k) for k in KINDS])


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Approximate distinct customers, products and pairs for every span from a first to a last week.

    Each week is merged into the spans that reach it from every earlier first week, so
    the work grows with the calendar and not with the lines.
    """
    weeks = sketches.agg(F.collect_set("week_number").alias("first_weeks"))
    spans = with_row_values(sketches, weeks).withColumn("first_week", F.explode("first_weeks"))
    spans = spans.where(F.col("first_week") <= F.col("week_number"))
    growing = Window.partitionBy("first_week").orderBy("week_number").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "first_week",
        F.col("week_number").alias("last_week"),
        *[F.hll_sketch_estimate(F.hll_union_agg(k).over(growing)).alias(f"approx_{k}") for k in KINDS],
    )
