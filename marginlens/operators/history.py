"""Every version of each sales line with the time it was in force.

Loads correct earlier lines, so a report run today differs from the one that was sent
out. With the history stored, the fact can be read as it stood at any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.versions import latest_per_key
from marginlens.sources.schemas import FACT_KEY

VALUES = ["cases_ordered", "net_sales", "cogs"]


def line_history(lines: DataFrame) -> DataFrame:
    """One row per line and load time: its ``version`` number, the time it was in force, and its values.

    Rows of one line loaded at the same moment are one version: the one with most
    cases, then the largest sales, then the largest cost. ``valid_to`` is null for the
    version in force now; ``sales_change`` is null for the first.
    """
    loads = lines.select(*FACT_KEY, "loaded_at", *VALUES)
    versions = latest_per_key(loads, [*FACT_KEY, "loaded_at"], [F.col(c).desc_nulls_last() for c in VALUES])
    line = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")
    return versions.select(
        *FACT_KEY,
        F.row_number().over(line).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(line).alias("valid_to"),
        *VALUES,
        (F.col("net_sales") - F.lag("net_sales").over(line)).cast("decimal(18,2)").alias("sales_change"),
    )


def fact_at(history: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """The fact as it stood at each of ``moments``, told apart by the column ``as_of``.

    A load counts from the moment after it. The history is read once for all moments,
    and every row is copied only to those at which it was in force; nothing is shuffled.
    """
    asked = F.array(*[F.lit(m).cast("timestamp") for m in sorted(set(moments))])
    in_force = F.filter(asked, lambda t: (F.col("valid_from") < t) & (F.col("valid_to").isNull() | (F.col("valid_to") >= t)))
    return history.select(F.explode(in_force).alias("as_of"), *FACT_KEY, "version", *VALUES)


LINE_HISTORY_SQL = """
WITH v AS (
  SELECT week_number, customer_id, product_id, loaded_at, cases_ordered, net_sales, cogs FROM txn_lines
  QUALIFY row_number() OVER (PARTITION BY week_number, customer_id, product_id, loaded_at
    ORDER BY cases_ordered DESC, net_sales DESC, cogs DESC) = 1)
SELECT week_number, customer_id, product_id, row_number() OVER w::INT AS version, loaded_at valid_from,
  lead(loaded_at) OVER w valid_to, cases_ordered, net_sales, cogs, net_sales - lag(net_sales) OVER w sales_change
FROM v WINDOW w AS (PARTITION BY week_number, customer_id, product_id ORDER BY loaded_at)"""
