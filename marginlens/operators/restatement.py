"""What late and corrected loads changed after a week was closed.

Sales lines keep arriving after a week's figures were reported. Both states of a
line, at the close and now, come from one grouping by line key: the best version of
all rows, and the best of those loaded before the close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.numeric import count_true
from marginlens.operators.versions import VERSION_ORDER
from marginlens.sources.schemas import FACT_KEY

#: Days from a week's Monday to the moment at which it is closed.
CLOSE_DAYS = 10


def week_close_restatement(lines: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per week: lines, sales and profit at the close and now, with late and restated lines.

    ``lines`` are the loaded rows, with all versions. Repeats of a row change nothing.
    """
    first_close = config.FIRST_WEEK_START + dt.timedelta(days=close_days)
    closes = F.date_add(F.lit(first_close), F.col("week_number") * 7 - 7).cast("timestamp")
    version = F.struct(*VERSION_ORDER, "net_price", "unit_cost", "gross_profit_dollars", "cogs")
    states = lines.groupBy(*FACT_KEY).agg(
        F.max(version).alias("now"),
        F.max(F.when(F.col("loaded_at") < closes, version)).alias("closed"),
    )
    was_closed = F.col("closed").isNotNull()
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"closed.{c}")) for c in ("cases_ordered", "net_sales", "cogs")]

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    weeks = states.groupBy("week_number").agg(
        count_true(was_closed).alias("closed_lines"),
        F.count(F.lit(1)).alias("current_lines"),
        count_true(~was_closed).alias("late_lines"),
        count_true(was_closed & ~(same[0] & same[1] & same[2])).alias("restated_lines"),
        total("closed.net_sales").alias("closed_sales"),
        total("now.net_sales").alias("current_sales"),
        total("closed.gross_profit_dollars").alias("closed_gp"),
        total("now.gross_profit_dollars").alias("current_gp"),
    )
    return weeks.select(
        "week_number", "closed_lines", "current_lines", "late_lines", "restated_lines",
        *[
            c.cast("double").alias(name)
            for kind in ("sales", "gp")
            for c, name in (
                (F.col(f"closed_{kind}"), f"closed_{kind}"),
                (F.col(f"current_{kind}"), f"current_{kind}"),
                (F.col(f"current_{kind}") - F.col(f"closed_{kind}"), f"{kind}_change"),
            )
        ],
    )


WEEK_CLOSE_RESTATEMENT_SQL = """
WITH loads AS (SELECT *, loaded_at < TIMESTAMP '2026-03-12' + to_days(7 * (week_number - 1)) in_time FROM txn_lines),
n AS (SELECT * FROM loads QUALIFY row_number() OVER (
  PARTITION BY week_number, customer_id, product_id ORDER BY loaded_at DESC, cases_ordered DESC, net_sales DESC) = 1),
c AS (SELECT * FROM loads WHERE in_time QUALIFY row_number() OVER (
  PARTITION BY week_number, customer_id, product_id ORDER BY loaded_at DESC, cases_ordered DESC, net_sales DESC) = 1)
SELECT n.week_number, count(c.week_number) closed_lines, count(*) current_lines, count_if(c.week_number IS NULL) late_lines,
  count_if((c.cases_ordered, c.net_sales, c.cogs) <> (n.cases_ordered, n.net_sales, n.cogs) AND c.week_number IS NOT NULL) restated_lines,
  coalesce(sum(c.net_sales), 0)::DOUBLE closed_sales, sum(n.net_sales)::DOUBLE current_sales,
  (sum(n.net_sales) - coalesce(sum(c.net_sales), 0))::DOUBLE sales_change,
  coalesce(sum(c.gross_profit_dollars), 0)::DOUBLE closed_gp, sum(n.gross_profit_dollars)::DOUBLE current_gp,
  (sum(n.gross_profit_dollars) - coalesce(sum(c.gross_profit_dollars), 0))::DOUBLE gp_change
FROM n LEFT JOIN c ON n.week_number = c.week_number AND n.customer_id = c.customer_id AND n.product_id = c.product_id
GROUP BY n.week_number
"""
