"""Booked costs against the costs in force, and against the market.

Lines are summed per product and week before any cost is looked up, so a product
that everybody buys meets its cost history in a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.numeric import ratio
from marginlens.operators.audit import index_moves, indexed_products
from marginlens.operators.portfolio import CURRENT_FACT_SQL
from marginlens.operators.reviews import in_period, week_monday

#: Change of a commodity index from which its products' costs count as outdated.
INDEX_MOVE = 0.05


def cost_basis_reconciliation(fact: DataFrame, cost_updates: DataFrame) -> DataFrame:
    """Per product, cost and margin as booked and at the cost in force on each week's Monday.

    Weeks and cost changes of a product are put in one order of time; each week takes
    the last cost before it. Lines before a product's first cost are counted as
    ``uncosted_lines`` and left out of the sums.
    """
    weekly = fact.groupBy("product_id", "week_number").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("cases_ordered").alias("_cases"),
        F.sum("net_sales").alias("_sales"),
        F.sum("cogs").alias("_cogs"),
    )
    costs = cost_updates.groupBy("product_id", F.col("updated_on").alias("_day")).agg(F.max("new_cost").alias("_cost"))
    events = weekly.withColumn("_day", week_monday("week_number")).unionByName(costs, allowMissingColumns=True)
    # On one day, a cost change (no week number) comes before the week.
    so_far = Window.partitionBy("product_id").orderBy("_day", F.col("week_number").asc_nulls_first())
    in_force = F.last("_cost", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weeks = events.withColumn("_in_force", in_force).where("week_number IS NOT NULL")
    costed = F.col("_in_force").isNotNull()

    def total(value: Column | str) -> Column:
        return F.sum(F.when(costed, value if isinstance(value, Column) else F.col(value)))

    sums = weeks.groupBy("product_id").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.when(costed, 0).otherwise(F.col("_lines"))).alias("uncosted_lines"),
        total("_sales").alias("_net"),
        total("_cogs").alias("_booked"),
        total(F.col("_in_force") * F.col("_cases")).alias("_at_cost"),
    )
    return sums.select(
        "product_id", "lines", "uncosted_lines",
        F.col("_net").cast("double").alias("net_sales"),
        F.col("_booked").cast("double").alias("booked_cogs"),
        F.col("_at_cost").cast("double").alias("in_force_cogs"),
        (F.col("_at_cost") - F.col("_booked")).cast("double").alias("cogs_gap"),
        ratio(F.col("_net") - F.col("_booked"), "_net").alias("booked_gp_pct"),
        ratio(F.col("_net") - F.col("_at_cost"), "_net").alias("in_force_gp_pct"),
    )


def cost_recovery_scan(
    fact: DataFrame,
    cost_updates: DataFrame,
    index: DataFrame,
    as_of: dt.date = dt.date(2026, 6, 30),
    move: float = INDEX_MOVE,
    recent: config.Period = config.RECENT,
) -> DataFrame:
    """What recent sales would earn if commodity costs had followed their market index.

    Covers products whose index has moved more than ``move`` either way since their last
    cost update, with one row per customer who bought them in the ``recent`` weeks.
    """
    moved = index_moves(indexed_products(cost_updates), index, as_of).where(F.abs("index_move_pct") > move)
    sales = fact.where(in_period(recent)).groupBy("customer_id", "product_id").agg(
        F.sum("cases_ordered").cast("long").alias("cases"),
        F.sum("net_sales").cast("double").alias("net_sales"),
        F.sum("gross_profit_dollars").cast("double").alias("gp"),
    )
    at_index = sales.join(moved, "product_id").withColumn(
        "indexed_cost", F.col("last_cost").cast("double") * (1 + F.col("index_move_pct"))
    ).withColumn("indexed_gp", F.col("net_sales") - F.col("cases") * F.col("indexed_cost"))
    return at_index.select(
        "customer_id", "product_id", "index_name", "index_move_pct", "cases", "net_sales", "gp",
        "indexed_cost", "indexed_gp", (F.col("gp") - F.col("indexed_gp")).alias("gp_at_risk"),
    )


COST_BASIS_RECONCILIATION_SQL = f"""
WITH costs AS (SELECT product_id, updated_on, max(new_cost) cost FROM cost_updates GROUP BY ALL),
f AS (SELECT *, DATE '2026-03-02' + 7 * (week_number - 1) monday FROM ({CURRENT_FACT_SQL})),
l AS (SELECT f.*, c.cost FROM f ASOF LEFT JOIN costs c ON f.product_id = c.product_id AND f.monday >= c.updated_on),
s AS (SELECT product_id, count(*) lines, count_if(cost IS NULL) uncosted_lines,
  (sum(net_sales) FILTER (cost IS NOT NULL))::DOUBLE net, (sum(cogs) FILTER (cost IS NOT NULL))::DOUBLE booked,
  sum(cost * cases_ordered)::DOUBLE at_cost FROM l GROUP BY product_id)
SELECT product_id, lines, uncosted_lines, net net_sales, booked booked_cogs, at_cost in_force_cogs, at_cost - booked cogs_gap,
  (net - booked) / nullif(net, 0) booked_gp_pct, (net - at_cost) / nullif(net, 0) in_force_gp_pct
FROM s
"""

COST_RECOVERY_SCAN_SQL = f"""
WITH last_day AS (SELECT product_id, max(updated_on) updated_on FROM cost_updates GROUP BY ALL),
last_cost AS (SELECT product_id, updated_on, max(new_cost) cost FROM cost_updates JOIN last_day USING (product_id, updated_on) GROUP BY ALL),
named AS (SELECT product_id, index_name FROM cost_updates WHERE is_commodity AND index_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_on DESC, index_name) = 1),
d AS (SELECT index_name, index_date, avg(index_value) v FROM commodity_index WHERE index_value IS NOT NULL GROUP BY ALL),
p AS (SELECT c.*, n.index_name, DATE '2026-06-30' as_of FROM last_cost c JOIN named n USING (product_id)),
u AS (SELECT p.*, d.v then_value FROM p ASOF JOIN d ON p.index_name = d.index_name AND p.updated_on >= d.index_date),
m AS (SELECT u.*, d.v / then_value - 1 index_move_pct FROM u ASOF JOIN d ON u.index_name = d.index_name AND u.as_of >= d.index_date),
s AS (SELECT customer_id, product_id, sum(cases_ordered)::BIGINT cases, sum(net_sales)::DOUBLE net_sales, sum(gross_profit_dollars)::DOUBLE gp
  FROM ({CURRENT_FACT_SQL}) WHERE week_number BETWEEN 13 AND 16 GROUP BY ALL),
j AS (SELECT s.*, index_name, index_move_pct, cost::DOUBLE * (1 + index_move_pct) indexed_cost
  FROM s JOIN m USING (product_id) WHERE abs(index_move_pct) > 0.05)
SELECT customer_id, product_id, index_name, index_move_pct, cases, net_sales, gp, indexed_cost,
  net_sales - cases * indexed_cost indexed_gp, gp - (net_sales - cases * indexed_cost) gp_at_risk
FROM j
"""
