"""Choosing the current version of each sales line.

Sales lines are loaded several times: exact repeats, restatements with new
cases and money, and late arrivals. Every analysis works on the *current fact*:
one row per (week, customer, product), the version with the latest
``loaded_at``, then the most ``cases_ordered``, then the largest ``net_sales``.

The choice is a ``row_number`` over a window partitioned by the line key. The
key has many distinct values, so the shuffle spreads evenly even when one
customer holds a large share of rows, and Catalyst prunes the columns a
caller does not use below the window, down to the Parquet scan. Rows are sorted
after the shuffle only: an input partition can unpack to many times its size on
disk, and Spark would otherwise sort each one whole in memory. For the same reason
the shuffle is given its number of partitions: Spark would otherwise merge them up to a
size that is measured in compressed rows. It is ``spark.sql.shuffle.partitions``, or more
on a large table, so that a task's memory does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines of one pair are kept in one partition.
PAIR = ("customer_id", "product_id")
# Order of preference between versions of one line.
VERSION_ORDER = ("loaded_at", "cases_ordered", "net_sales")
# Further columns used only to make the choice between otherwise equal rows
# stable. They are narrow on purpose: every column named here is read by every
# analysis, so long text columns would defeat column pruning at the scan.
_TIE_BREAK = ("net_price", "unit_cost", "gross_profit_dollars", "transaction_id")

#: Rows per partition, on average, above which versions are chosen in more partitions than the session asks for.
PARTITION_ROWS = 250_000


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``key``: the first under ``order``.

    ``order`` lists sort expressions, most important first (use ``.desc()``
    for "latest" or "largest"). ``together`` names the columns of the key whose
    rows are kept in one partition, for later steps that group by them; all of
    the key if not given. The rows of ``df`` are counted first, which for a Parquet
    table takes no more than its files' footers.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    asked = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(asked, math.ceil(df.count() / PARTITION_ROWS))
    return df.repartition(partitions, *(together or key)).withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def version_order(columns: Sequence[str]) -> list[Column]:
    """Sort expressions ranking sales-line versions, best first."""
    order = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    order += [F.col(c).desc_nulls_last() for c in _TIE_BREAK if c in columns]
    return order


def current_fact(tx: DataFrame) -> DataFrame:
    """Reduce loaded sales lines to the current fact, one row per line key.

    Lines of a customer and product stay together, ordered by week, so analyses
    that follow such pairs over time need no shuffle or sort of their own.
    """
    return latest_per_key(tx, [*PAIR, "week_number"], version_order(tx.columns), PAIR)
