"""What became of past prices: volume after price rises, purchases that stopped, and a pricing plan replayed.

Every function takes the current fact. Lines of a customer and product are put in order
of weeks once; what follows works on those pairs or on sums of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.numeric import ratio
from marginlens.operators.audit import daily_index, indexed_products
from marginlens.operators.portfolio import CURRENT_FACT_SQL
from marginlens.operators.reviews import PAIR, in_period, with_master_segment

#: Weeks whose price changes are looked at, and the weeks compared before and after one.
EVENT_WEEKS, COMPARED_WEEKS = config.Period(5, 13), 4
NO_RISK = "None"
#: Weeks in which a purchase counted as regular, the least weeks with a line, and the weeks without any.
REGULAR, REGULAR_WEEKS, SILENT = config.Period(5, 12), 4, config.Period(13, 16)
#: The hold-and-trigger plan: first week after the cost rise, and the rises released if the index stays high.
HOLD = config.PERIOD_B
TRIGGERED_RISES = ((config.Period(11, 14), 0.025), (config.Period(15, 16), 0.04))
#: The index is compared between these Mondays.
TRIGGER_FROM, TRIGGER_TO = dt.date(2026, 4, 13), dt.date(2026, 5, 11)


def _risk(increase_below: Column, tiers: tuple, field: int, none: object) -> Column:
    """A value of the risk tier of a price change; ``increase_below`` is true where the price didn't rise."""
    found = F.when(increase_below, F.lit(none))
    for bound, *values in tiers:
        value = F.lit(values[field])
        if bound is None:
            return found.otherwise(value)
        # Compared as decimals, so that a rise of exactly 2% is not below 2%.
        found = found.when(F.col("net_price") * 100 < F.col("_before") * F.lit(round(100 + 100 * bound)), value)
    return found


def volume_loss_backtest(
    fact: DataFrame, customers: DataFrame, events: config.Period = EVENT_WEEKS, weeks: int = COMPARED_WEEKS
) -> DataFrame:
    """Volume lost after past price rises per segment and risk tier, beside what recommendations assume.

    A price change is a line with an earlier one of the same customer and product. Its
    cases in the four weeks before are compared with those of its week and the next
    three. ``excess_loss`` is what was lost beyond lines whose price didn't rise.
    """
    pair = Window.partitionBy(*PAIR).orderBy("week_number")
    lines = fact.select(*PAIR, "week_number", "net_price", "cases_ordered").withColumns({
        "_before": F.lag("net_price").over(pair),
        "_cases_before": F.sum("cases_ordered").over(pair.rangeBetween(-weeks, -1)),
        "_cases_after": F.sum("cases_ordered").over(pair.rangeBetween(0, weeks - 1)),
    })
    changes = lines.where(in_period(events) & (F.col("_before") != 0))
    unchanged = F.col("net_price") <= F.col("_before")
    rated = with_master_segment(changes, customers).withColumns({
        "volume_risk": _risk(unchanged, config.RISK_TIERS, 0, NO_RISK),
        "assumed_loss": _risk(unchanged, config.RISK_TIERS, 2, 0.0).cast("double"),
    })
    found = rated.groupBy("segment", "volume_risk", "assumed_loss").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("_cases_before"), F.lit(0)).cast("long").alias("cases_before"),
        F.sum("_cases_after").cast("long").alias("cases_after"),
    ).withColumn("actual_loss", 1 - ratio("cases_after", "cases_before"))
    # At most one row per tier in each segment.
    usual = F.max(F.when(F.col("volume_risk") == NO_RISK, F.col("actual_loss"))).over(Window.partitionBy("segment"))
    return found.withColumn("excess_loss", F.col("actual_loss") - usual)


def lapsed_purchases(
    fact: DataFrame, products: DataFrame, regular: config.Period = REGULAR, silent: config.Period = SILENT, least_weeks: int = REGULAR_WEEKS
) -> DataFrame:
    """Products that customers bought regularly and then dropped, and whether the volume stayed in the category.

    ``outcome`` is ``moved`` if the customer's weekly cases in the product's category
    didn't fall, else ``lost``. Products outside the product table form one category.
    """
    before, after = in_period(regular), in_period(silent)
    line = F.struct("week_number", "net_price")
    pairs = fact.groupBy(*PAIR).agg(
        F.countDistinct(F.when(before, F.col("week_number"))).alias("_weeks"),
        F.count_if(after).alias("_later"),
        F.max("week_number").alias("last_week"),
        *[F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias(name) for name, when, c in (
            ("_cases", before, "cases_ordered"), ("_gp", before, "gross_profit_dollars"), ("_cases_later", after, "cases_ordered"),
        )],
        F.max(line)["net_price"].alias("_last_price"),
        F.min(F.when(before, line))["net_price"].alias("_first_price"),
    )
    placed = pairs.join(products.select("product_id", "category"), "product_id", "left")
    category = Window.partitionBy("customer_id", "category")
    change = F.sum("_cases_later").over(category) / silent.weeks - F.sum("_cases").over(category) / regular.weeks
    lapsed = placed.withColumn("category_change", change.cast("double")).where((F.col("_weeks") >= least_weeks) & (F.col("_later") == 0))
    return lapsed.select(
        *PAIR,
        "last_week",
        (F.col("_cases") / regular.weeks).cast("double").alias("weekly_cases"),
        (F.col("_gp").cast("double") / regular.weeks).alias("weekly_gp"),
        (ratio("_last_price", "_first_price") - 1).alias("price_change"),
        "category_change",
        F.when(F.col("category_change") >= 0, "moved").otherwise("lost").alias("outcome"),
    )


def hold_trigger_replay(fact: DataFrame, cost_updates: DataFrame, index: DataFrame, hold: config.Period = HOLD) -> DataFrame:
    """What commodity sales since the cost rise would have earned under the hold-and-trigger plan.

    Prices stay at each customer's and product's last one before the rise; if the
    product's index is still as high as at the start, they go up in steps. Volumes stay
    as they were. One row per customer and index.
    """
    pair = Window.partitionBy(*PAIR).orderBy("week_number").rowsBetween(Window.unboundedPreceding, 0)
    held = F.last(F.when(F.col("week_number") < hold.first, F.col("net_price")), ignorenulls=True).over(pair)
    lines = fact.withColumn("_held", held).where(in_period(hold) & F.col("is_commodity") & F.col("_held").isNotNull())
    values = daily_index(index, TRIGGER_TO).groupBy("index_name").agg(
        *[F.max(F.when(F.col("day") == F.lit(day), F.col("value"))).alias(name) for name, day in (("_from", TRIGGER_FROM), ("_to", TRIGGER_TO))]
    )
    named = indexed_products(cost_updates).select("product_id", "index_name").join(values, "index_name", "left")
    joined = lines.join(named, "product_id").withColumn("elevated", F.coalesce(F.col("_to") >= F.col("_from"), F.lit(False)))
    rise = F.lit(0.0)
    for weeks, step in TRIGGERED_RISES:
        rise = F.when(F.col("elevated") & in_period(weeks), F.lit(step)).otherwise(rise)
    planned = F.sum(F.col("_held").cast("double") * (1 + rise) * F.col("cases_ordered"))
    sums = joined.groupBy("customer_id", "index_name", "elevated").agg(
        F.sum("cases_ordered").cast("long").alias("cases"),
        F.sum("net_sales").cast("double").alias("actual_sales"),
        F.sum("gross_profit_dollars").cast("double").alias("actual_gp"),
        planned.alias("planned_sales"),
        (planned - F.sum("cogs").cast("double")).alias("planned_gp"),
    )
    return sums.withColumn("gp_change", F.col("planned_gp") - F.col("actual_gp"))


VOLUME_LOSS_BACKTEST_SQL = f"""
WITH f AS ({CURRENT_FACT_SQL}),
e AS (
  SELECT customer_id, week_number, net_price / nullif(lag(net_price) OVER p, 0) - 1 increase, net_price, lag(net_price) OVER p old,
    sum(cases_ordered) OVER (p RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING) b, sum(cases_ordered) OVER (p RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING) a
  FROM f WINDOW p AS (PARTITION BY customer_id, product_id ORDER BY week_number)),
r AS (SELECT *, CASE WHEN net_price <= old THEN 'None' WHEN net_price < old * 1.02 THEN 'Low' WHEN net_price < old * 1.05 THEN 'Medium'
    WHEN net_price < old * 1.10 THEN 'Medium-High' ELSE 'High' END volume_risk
  FROM e WHERE week_number BETWEEN 5 AND 13 AND old <> 0),
g AS (SELECT segment, volume_risk, count(*) events, coalesce(sum(b), 0)::BIGINT cases_before, sum(a)::BIGINT cases_after,
    1 - sum(a)::DOUBLE / nullif(coalesce(sum(b), 0), 0) actual_loss
  FROM r LEFT JOIN (SELECT customer_id, segment FROM customer_master) USING (customer_id) GROUP BY ALL)
SELECT segment, volume_risk, CASE volume_risk WHEN 'None' THEN 0 WHEN 'Low' THEN 0.01 WHEN 'Medium' THEN 0.04 WHEN 'Medium-High' THEN 0.08 ELSE 0.15 END::DOUBLE assumed_loss,
  events, cases_before, cases_after, actual_loss,
  actual_loss - max(actual_loss) FILTER (volume_risk = 'None') OVER (PARTITION BY segment) excess_loss
FROM g"""

LAPSED_PURCHASES_SQL = f"""
WITH f AS (SELECT f.*, m.category AS master FROM ({CURRENT_FACT_SQL}) f LEFT JOIN product_master m ON f.product_id = m.product_id),
c AS (SELECT customer_id, master, coalesce(sum(cases_ordered) FILTER (week_number >= 13), 0) / 4
    - coalesce(sum(cases_ordered) FILTER (week_number BETWEEN 5 AND 12), 0) / 8 change FROM f GROUP BY ALL),
p AS (SELECT customer_id, product_id, any_value(master) master, max(week_number) last_week,
    (sum(cases_ordered) FILTER (week_number BETWEEN 5 AND 12))::DOUBLE / 8 weekly_cases,
    (sum(gross_profit_dollars) FILTER (week_number BETWEEN 5 AND 12))::DOUBLE / 8 weekly_gp,
    arg_max(net_price, week_number)::DOUBLE / nullif((arg_min(net_price, week_number) FILTER (week_number >= 5))::DOUBLE, 0) - 1 price_change
  FROM f GROUP BY customer_id, product_id
  HAVING count(*) FILTER (week_number BETWEEN 5 AND 12) >= 4 AND max(week_number) < 13)
SELECT p.customer_id, product_id, last_week, weekly_cases, weekly_gp, price_change, change category_change,
  CASE WHEN change >= 0 THEN 'moved' ELSE 'lost' END outcome
FROM p JOIN c ON p.customer_id = c.customer_id AND p.master IS NOT DISTINCT FROM c.master"""

HOLD_TRIGGER_REPLAY_SQL = f"""
WITH f AS ({CURRENT_FACT_SQL}),
held AS (SELECT customer_id, product_id, arg_max(net_price, week_number)::DOUBLE price FROM f WHERE week_number <= 6 GROUP BY ALL),
named AS (SELECT product_id, index_name FROM cost_updates WHERE is_commodity AND index_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_on DESC, index_name) = 1),
d AS (SELECT index_name, index_date, avg(index_value) v FROM commodity_index WHERE index_value IS NOT NULL GROUP BY ALL),
i AS (SELECT index_name, coalesce(arg_max(v, index_date) FILTER (index_date <= DATE '2026-05-11')
    >= arg_max(v, index_date) FILTER (index_date <= DATE '2026-04-13'), false) elevated FROM d GROUP BY ALL),
l AS (SELECT f.*, index_name, coalesce(elevated, false) elevated,
    price * (1 + CASE WHEN NOT coalesce(elevated, false) OR week_number < 11 THEN 0 WHEN week_number < 15 THEN 0.025 ELSE 0.04 END::DOUBLE) * cases_ordered planned
  FROM f JOIN held USING (customer_id, product_id) JOIN named USING (product_id) LEFT JOIN i USING (index_name)
  WHERE week_number >= 7 AND is_commodity)
SELECT customer_id, index_name, elevated, sum(cases_ordered)::BIGINT cases, sum(net_sales)::DOUBLE actual_sales,
  sum(gross_profit_dollars)::DOUBLE actual_gp, sum(planned) planned_sales, sum(planned) - sum(cogs)::DOUBLE planned_gp,
  sum(planned) - sum(cogs)::DOUBLE - sum(gross_profit_dollars)::DOUBLE gp_change
FROM l GROUP BY ALL"""
