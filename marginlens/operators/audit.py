"""Data integrity audits of priced sales lines.

Line checks are filters over the current fact. Product checks aggregate
moments per product; standard deviations that are compared with a threshold
are computed exactly from integer cents. The summary computes every count in
one pass: per-product partial counts, then one global aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.frames import with_row_values
from marginlens.functions.numeric import (
    cents_variance_parts,
    count_true,
    exact_mean,
    ratio,
    std_below,
    std_from_cent_parts,
)
from marginlens.sources.schemas import FACT_KEY

KEY = FACT_KEY
HIGH_MARGIN = 0.50
VARIANCE_LIMIT = 0.15
STALE_FROM_WEEK = 9
STALE_LIMIT_CENTS = 1


def audit_negative_margin(fact: DataFrame) -> DataFrame:
    """CRITICAL: lines whose stored ``gp_pct`` is below zero."""
    return fact.filter(F.col("gp_pct") < 0).select(
        *KEY, "net_price", "unit_cost", "gross_profit_dollars", "gp_pct"
    )


def audit_below_cost(fact: DataFrame) -> DataFrame:
    """CRITICAL: lines priced strictly below their unit cost (decimal comparison)."""
    return fact.filter(F.col("net_price") < F.col("unit_cost")).select(
        *KEY, "net_price", "unit_cost", "gross_profit_dollars"
    )


def audit_high_margin(fact: DataFrame, limit: float = HIGH_MARGIN) -> DataFrame:
    """WARNING: lines whose stored ``gp_pct`` is strictly above ``limit``."""
    return fact.filter(F.col("gp_pct") > limit).select(*KEY, "net_price", "unit_cost", "gp_pct")


def audit_overrides(fact: DataFrame) -> DataFrame:
    """INFO: overridden lines, with the override rate over all current lines.

    The rate is a global aggregate attached to every row as a scalar value.
    """
    rate = fact.agg(ratio(count_true(F.col("has_override")), F.count(F.lit(1))).alias("override_rate"))
    lines = fact.filter(F.col("has_override")).select(*KEY, "net_price", "override_price")
    return with_row_values(lines, rate)


def _price_moments(fact: DataFrame) -> DataFrame:
    n, sx, sxx = cents_variance_parts("net_price")
    return fact.groupBy("product_id").agg(
        n.alias("_n"), sx.alias("_sx"), sxx.alias("_sxx"), exact_mean("net_price").alias("mean_price")
    )


def audit_price_variance(fact: DataFrame, limit: float = VARIANCE_LIMIT) -> DataFrame:
    """WARNING: products whose price coefficient of variation exceeds ``limit``."""
    m = _price_moments(fact)
    m = m.withColumn("std_price", std_from_cent_parts(F.col("_n"), F.col("_sx"), F.col("_sxx")))
    m = m.withColumn("cv", ratio("std_price", "mean_price"))
    return m.filter(F.col("cv") > limit).select(
        "product_id", F.col("_n").cast("long").alias("lines"), "mean_price", "std_price", "cv"
    )


def audit_stale_prices(
    fact: DataFrame,
    from_week: int = STALE_FROM_WEEK,
    limit_cents: int = STALE_LIMIT_CENTS,
) -> DataFrame:
    """INFO: products with two or more recent lines whose price std is below the limit.

    Customers are pooled. The test is exact in cents, so a std of exactly one
    cent is not flagged.
    """
    m = _price_moments(fact.filter(F.col("week_number") >= from_week))
    m = m.filter((F.col("_n") >= 2) & std_below(F.col("_n"), F.col("_sx"), F.col("_sxx"), limit_cents))
    return m.select(
        "product_id",
        F.col("_n").cast("long").alias("lines"),
        std_from_cent_parts(F.col("_n"), F.col("_sx"), F.col("_sxx")).alias("std_price"),
    )


def audit_counts(
    fact: DataFrame,
    high_margin: float = HIGH_MARGIN,
    variance_limit: float = VARIANCE_LIMIT,
    stale_from_week: int = STALE_FROM_WEEK,
    stale_limit_cents: int = STALE_LIMIT_CENTS,
) -> DataFrame:
    """One row holding every audit count and the figures their details quote.

    One aggregation per product (line-check counts plus price moments, all
    weeks and recent weeks), then one global aggregation over products.
    """
    x = F.col("net_price")
    xc = (x * F.lit(100)).cast("long").cast("decimal(38,0)")
    recent = F.col("week_number") >= stale_from_week
    neg = F.col("gp_pct") < 0
    below = F.col("net_price") < F.col("unit_cost")
    p = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(neg).alias("_neg"),
        F.sum(F.when(neg, F.col("gross_profit_dollars"))).alias("_neg_gp"),
        F.count_if(below).alias("_below"),
        F.sum(F.when(below, F.col("gross_profit_dollars"))).alias("_below_gp"),
        F.count_if(F.col("gp_pct") > high_margin).alias("_high"),
        F.count_if(F.col("has_override")).alias("_ovr"),
        F.count(xc).alias("_n"),
        F.sum(xc).alias("_sx"),
        F.sum(xc * xc).alias("_sxx"),
        F.sum(x).alias("_sum_price"),
        F.count(F.when(recent, xc)).alias("_rn"),
        F.sum(F.when(recent, xc)).alias("_rsx"),
        F.sum(F.when(recent, xc * xc)).alias("_rsxx"),
    )
    std = std_from_cent_parts(F.col("_n"), F.col("_sx"), F.col("_sxx"))
    cv = ratio(std, ratio("_sum_price", "_n"))
    stale = (F.col("_rn") >= 2) & std_below(F.col("_rn"), F.col("_rsx"), F.col("_rsxx"), stale_limit_cents)
    return p.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negative_margin"),
        count_true(F.col("_neg") > 0).alias("negative_margin_products"),
        F.coalesce(F.sum("_neg_gp"), F.lit(0)).cast("double").alias("negative_margin_gp"),
        F.coalesce(F.sum("_below"), F.lit(0)).cast("long").alias("below_cost"),
        F.abs(F.coalesce(F.sum("_below_gp"), F.lit(0))).cast("double").alias("below_cost_leakage"),
        F.coalesce(F.sum("_high"), F.lit(0)).cast("long").alias("high_margin"),
        F.coalesce(F.sum("_ovr"), F.lit(0)).cast("long").alias("overrides"),
        count_true(cv > variance_limit).alias("price_variance"),
        count_true(stale).alias("stale_prices"),
    )


def _money(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(c, 2))


def _check_rows(counts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """All six checks as rows of (check, severity, count, detail, action).

    ``carry`` names columns of the one-row ``counts`` repeated on every row.
    """
    def text(pattern: str, *values: Column | str) -> Column:
        return F.format_string(pattern, *[F.col(v) if isinstance(v, str) else v for v in values])

    share = F.format_number(ratio("overrides", "lines") * 100, 1)
    rows = [
        (
            "negative_margin", "CRITICAL", "negative_margin",
            text("gp_pct < 0 on %d lines of %d products, summing to %s profit",
                 "negative_margin", "negative_margin_products", _money(F.col("negative_margin_gp"))),
            "Compare unit_cost with the latest supplier cost, then reprice or stop selling",
        ),
        (
            "below_cost", "CRITICAL", "below_cost",
            text("net_price < unit_cost on %d lines, %s lost in total", "below_cost", _money(F.col("below_cost_leakage"))),
            "Trace how these prices were set and correct them before the next order cycle",
        ),
        (
            "high_margin", "WARNING", "high_margin",
            text("gp_pct above the plausible limit on %d lines", "high_margin"),
            "Confirm unit_cost on these lines; a missing or outdated cost inflates gp_pct",
        ),
        (
            "overrides", "INFO", "overrides",
            text("has_override on %d of %d lines (%s%%)", "overrides", "lines", share),
            "List open overrides by age and end those without an owner",
        ),
        (
            "price_variance", "WARNING", "price_variance",
            text("net_price spread over mean above the limit for %d products", "price_variance"),
            "Rank customers by price for each product and explain the extremes",
        ),
        (
            "stale_prices", "INFO", "stale_prices",
            text("net_price standard deviation below the limit since the recent weeks began for %d products", "stale_prices"),
            "Check whether their costs moved meanwhile",
        ),
    ]
    structs = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(sev).alias("severity"),
            F.col(cnt).cast("long").alias("count"),
            detail.alias("detail"),
            F.lit(action).alias("action"),
        )
        for check, sev, cnt, detail, action in rows
    ]
    return counts.select(F.inline(F.array(*structs)), *carry)


def integrity_audit(fact: DataFrame) -> DataFrame:
    """Summary rows of the six checks; the first five only when their count is positive."""
    c = _check_rows(audit_counts(fact))
    return c.filter((F.col("count") > 0) | (F.col("check") == "stale_prices"))


def audit_scorecard(fact: DataFrame) -> DataFrame:
    """One row: checks passed (count 0 or INFO), warnings, criticals and lines scanned."""
    # The line count rides on every check row, so one pass over the fact
    # gives the whole scorecard.
    c = _check_rows(audit_counts(fact), carry=["lines"])
    return c.agg(
        F.count(F.lit(1)).cast("long").alias("checks_total"),
        count_true((F.col("count") == 0) | (F.col("severity") == "INFO")).alias("checks_passed"),
        count_true((F.col("severity") == "WARNING") & (F.col("count") > 0)).alias("warnings"),
        count_true((F.col("severity") == "CRITICAL") & (F.col("count") > 0)).alias("criticals"),
        F.max("lines").alias("lines_scanned"),
    )


def audit_duplicate_prices(tx: DataFrame) -> DataFrame:
    """Line keys held by more than one loaded row, with versions and exact repeats.

    Exact repeats are counted first, inside each input partition before any shuffle,
    so a row that is repeated very often is moved only once per partition.
    """
    cols = tx.columns
    rows = tx.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    g = rows.groupBy(*KEY).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("_distinct_rows"),
        F.countDistinct(F.struct("cases_ordered", "net_sales", "net_price", "loaded_at")).cast("long").alias("versions"),
    )
    return g.filter(F.col("rows") > 1).select(
        *KEY, "rows", "versions", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats")
    )


def daily_index(index: DataFrame, as_of: dt.date) -> DataFrame:
    """Index value for every (index, day) up to ``as_of``, carried forward.

    A day's value is the mean of its non-null values; a day without one takes
    the latest earlier day's. The result has one row per index and calendar
    day, so lookups become equi-joins on (index_name, day) instead of range
    joins. Its size is bounded by the number of indexes times the days covered.
    """
    d = index.filter(F.col("index_value").isNotNull() & (F.col("index_date") <= F.lit(as_of))).groupBy(
        "index_name", "index_date"
    ).agg(F.avg("index_value").alias("value"))
    w = Window.partitionBy("index_name").orderBy("index_date")
    end = F.coalesce(F.lead("index_date").over(w), F.date_add(F.lit(as_of), 1))
    spans = d.select("index_name", "index_date", "value", F.date_sub(end, 1).alias("_until"))
    return spans.select(
        "index_name",
        F.explode(F.sequence("index_date", "_until")).alias("day"),
        "value",
    )


def indexed_products(cost_updates: DataFrame) -> DataFrame:
    """Products that follow a commodity index: index_name, last_updated_on and last_cost.

    The latest row that names an index decides it (the first by name, if several do
    on one day). The latest row of any kind is the last re-cost, at the highest cost of that day.
    """
    indexed = F.col("is_commodity") & F.col("index_name").isNotNull()
    latest = cost_updates.groupBy("product_id").agg(
        F.min(F.when(indexed, F.struct((-F.unix_date("updated_on")).alias("_age"), "index_name"))).alias("_indexed"),
        F.max(F.struct("updated_on", "new_cost")).alias("_last"),
    )
    return latest.filter(F.col("_indexed").isNotNull()).select(
        "product_id",
        F.col("_indexed.index_name").alias("index_name"),
        F.col("_last.updated_on").alias("last_updated_on"),
        F.col("_last.new_cost").alias("last_cost"),
    )


def index_moves(products: DataFrame, index: DataFrame, as_of: dt.date) -> DataFrame:
    """``products`` with the value of their index at the last re-cost and at ``as_of``, and its move between.

    The index value on a date is the latest non-null value on or before it.
    Products without one on either date are left out.
    """
    daily = daily_index(index, as_of)
    at_update = daily.select(
        "index_name", F.col("day").alias("last_updated_on"), F.col("value").alias("index_at_update")
    )
    at_as_of = daily.filter(F.col("day") == F.lit(as_of)).select(
        "index_name", F.col("value").alias("index_as_of")
    )
    j = products.join(at_update, ["index_name", "last_updated_on"], "inner").join(at_as_of, "index_name", "inner")
    return j.withColumn("index_move_pct", ratio("index_as_of", "index_at_update") - F.lit(1.0))


def audit_cost_refresh_lag(
    cost_updates: DataFrame,
    index: DataFrame,
    as_of: dt.date = dt.date(2026, 6, 30),
    days: int = 14,
    move: float = 0.02,
) -> DataFrame:
    """Commodity products not re-costed for over ``days`` whose index moved over ``move``."""
    products = indexed_products(cost_updates)
    stale = products.filter(F.datediff(F.lit(as_of), F.col("last_updated_on")) > days)
    return index_moves(stale, index, as_of).filter(F.abs(F.col("index_move_pct")) > move).select(
        "product_id", "index_name", "last_updated_on", "index_at_update", "index_as_of", "index_move_pct"
    )


LINE_CHECKS = (
    "negative_margin", "below_cost", "high_margin", "override",
    "override_price_missing", "null_dimension",
)


def line_audit_flags(fact: DataFrame, high_margin: float = HIGH_MARGIN) -> DataFrame:
    """Every current line failing a line-level check, with the sorted check names."""
    conds = {
        "negative_margin": F.col("gp_pct") < 0,
        "below_cost": F.col("net_price") < F.col("unit_cost"),
        "high_margin": F.col("gp_pct") > high_margin,
        "override": F.col("has_override"),
        "override_price_missing": F.col("has_override") & F.col("override_price").isNull(),
        "null_dimension": F.col("segment").isNull() | F.col("category").isNull(),
    }
    flags = F.array_sort(
        F.filter(
            F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()]),
            lambda x: x.isNotNull(),
        )
    )
    return fact.select(*KEY, flags.alias("flags")).filter(F.size("flags") > 0)


VALIDATION_CHECKS = (
    "null_segment", "null_category", "unknown_product", "unknown_customer", "repeated_row",
    "superseded", "week_out_of_range", "week_start_mismatch", "sales_mismatch",
)


def validation_flags(
    tx: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    first_week_start: dt.date = config.FIRST_WEEK_START,
    weeks: int = 16,
) -> DataFrame:
    """Every loaded row with an array of the validation checks it fails.

    Known ids come from left joins to the dimension keys; Spark broadcasts a
    dimension only when its measured size is under the broadcast threshold.
    Exact repeats are collapsed with their count before the lines of a key meet,
    and spread out again, numbered, at the end.
    """
    cols = tx.columns
    pk = products.select(F.col("product_id"), F.lit(True).alias("_known_product")).distinct()
    ck = customers.select(F.col("customer_id"), F.lit(True).alias("_known_customer")).distinct()
    df = tx.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    df = df.withColumn("_latest", F.max("loaded_at").over(Window.partitionBy(*KEY)))
    df = df.join(pk, "product_id", "left").join(ck, "customer_id", "left")
    df = df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    expected_start = F.date_add(F.lit(first_week_start), (F.col("week_number") - 1) * 7)
    conds = {
        "null_segment": F.col("segment").isNull(),
        "null_category": F.col("category").isNull(),
        "unknown_product": F.col("_known_product").isNull(),
        "unknown_customer": F.col("_known_customer").isNull(),
        "repeated_row": F.col("_copy") > 1,
        "superseded": F.col("_latest") > F.col("loaded_at"),
        "week_out_of_range": ~F.col("week_number").between(1, weeks) | F.col("week_number").isNull(),
        "week_start_mismatch": ~F.col("week_start").eqNullSafe(expected_start),
        "sales_mismatch": ~F.col("gross_profit_dollars").eqNullSafe(F.col("net_sales") - F.col("cogs")),
    }
    flags = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()]), lambda x: x.isNotNull()
    )
    return df.select(*cols, flags.alias("checks"))


def validation_counts(flagged: DataFrame) -> DataFrame:
    """One row per validation check (all nine) with the number of rows failing it."""
    counts = flagged.agg(
        *[count_true(F.array_contains("checks", name)).alias(name) for name in VALIDATION_CHECKS]
    )
    structs = [F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in VALIDATION_CHECKS]
    return counts.select(F.inline(F.array(*structs)))


def _sqls() -> dict[str, str]:
    from marginlens.operators.portfolio import CURRENT_FACT_SQL

    head = f"WITH fact AS ({CURRENT_FACT_SQL})\n"
    return {
        "audit_negative_margin": head + "SELECT week_number, customer_id, product_id, net_price, unit_cost, "
        "gross_profit_dollars, gp_pct FROM fact WHERE gp_pct < 0",
        "audit_below_cost": head + "SELECT week_number, customer_id, product_id, net_price, unit_cost, "
        "gross_profit_dollars FROM fact WHERE net_price < unit_cost",
        "audit_high_margin": head + "SELECT week_number, customer_id, product_id, net_price, unit_cost, gp_pct "
        "FROM fact WHERE gp_pct > 0.5",
        "audit_overrides": head + "SELECT week_number, customer_id, product_id, net_price, override_price, "
        "(SELECT count_if(has_override)::DOUBLE / count(*) FROM fact) override_rate FROM fact WHERE has_override",
        "audit_price_variance": head + """
, m AS (SELECT product_id, count(*)::BIGINT lines, sum(net_price)::DOUBLE / count(*) mean_price,
        stddev_samp(net_price::DOUBLE) std_price FROM fact GROUP BY product_id)
SELECT *, std_price / nullif(mean_price, 0) cv FROM m WHERE std_price / nullif(mean_price, 0) > 0.15""",
        "audit_stale_prices": head + """
, m AS (SELECT product_id, count(*)::BIGINT n, sum((net_price * 100)::BIGINT)::HUGEINT sx,
        sum(((net_price * 100)::BIGINT)::HUGEINT * ((net_price * 100)::BIGINT)) sxx
        FROM fact WHERE week_number >= 9 GROUP BY product_id)
SELECT product_id, n lines, sqrt((n * sxx - sx * sx)::DOUBLE / (n * (n - 1))) / 100 std_price
FROM m WHERE n >= 2 AND n * sxx - sx * sx < n * (n - 1)""",
        "audit_duplicate_prices": """
WITH d AS (SELECT *, count(*) _copies FROM txn_lines GROUP BY ALL)
SELECT week_number, customer_id, product_id, sum(_copies)::BIGINT rows,
  count(DISTINCT (cases_ordered, net_sales, net_price, loaded_at))::BIGINT versions,
  (sum(_copies) - count(*))::BIGINT exact_repeats
FROM d GROUP BY week_number, customer_id, product_id HAVING sum(_copies) > 1""",
        "line_audit_flags": head + """
SELECT week_number, customer_id, product_id, list_sort(list_filter([
  CASE WHEN gp_pct < 0 THEN 'negative_margin' END, CASE WHEN net_price < unit_cost THEN 'below_cost' END,
  CASE WHEN gp_pct > 0.5 THEN 'high_margin' END, CASE WHEN has_override THEN 'override' END,
  CASE WHEN has_override AND override_price IS NULL THEN 'override_price_missing' END,
  CASE WHEN segment IS NULL OR category IS NULL THEN 'null_dimension' END], lambda x: x IS NOT NULL)) flags
FROM fact WHERE gp_pct < 0 OR net_price < unit_cost OR gp_pct > 0.5 OR has_override OR segment IS NULL OR category IS NULL""",
        "audit_cost_refresh_lag": """
WITH latest AS (
  SELECT product_id,
    arg_min(index_name, (-epoch(updated_on), index_name)) FILTER (is_commodity AND index_name IS NOT NULL) index_name,
    max(updated_on) last_updated_on
  FROM cost_updates GROUP BY product_id),
p AS (SELECT * FROM latest WHERE index_name IS NOT NULL
      AND date_diff('day', last_updated_on, DATE '2026-06-30') > 14),
d AS (SELECT index_name, index_date, avg(index_value) v FROM commodity_index
      WHERE index_value IS NOT NULL GROUP BY ALL),
j AS (SELECT p.*,
  (SELECT arg_max(v, index_date) FROM d WHERE d.index_name = p.index_name AND d.index_date <= p.last_updated_on) index_at_update,
  (SELECT arg_max(v, index_date) FROM d WHERE d.index_name = p.index_name AND d.index_date <= DATE '2026-06-30') index_as_of
  FROM p)
SELECT product_id, index_name, last_updated_on, index_at_update, index_as_of, index_as_of / index_at_update - 1 index_move_pct
FROM j WHERE abs(index_as_of / index_at_update - 1) > 0.02""",
    }


SQL = _sqls()
AUDIT_NEGATIVE_MARGIN_SQL = SQL["audit_negative_margin"]
AUDIT_BELOW_COST_SQL = SQL["audit_below_cost"]
AUDIT_HIGH_MARGIN_SQL = SQL["audit_high_margin"]
AUDIT_OVERRIDES_SQL = SQL["audit_overrides"]
AUDIT_PRICE_VARIANCE_SQL = SQL["audit_price_variance"]
AUDIT_STALE_PRICES_SQL = SQL["audit_stale_prices"]
AUDIT_DUPLICATE_PRICES_SQL = SQL["audit_duplicate_prices"]
LINE_AUDIT_FLAGS_SQL = SQL["line_audit_flags"]
AUDIT_COST_REFRESH_LAG_SQL = SQL["audit_cost_refresh_lag"]


FACT_VALIDATION_SQL = """
WITH pm AS (SELECT DISTINCT product_id FROM product_master),
cm AS (SELECT DISTINCT customer_id FROM customer_master),
t AS (SELECT *, max(loaded_at) OVER (PARTITION BY week_number, customer_id, product_id) _latest FROM txn_lines),
copies AS (SELECT *, count(*) _c FROM txn_lines GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM (VALUES
  ('null_segment', (SELECT count_if(segment IS NULL) FROM txn_lines)),
  ('null_category', (SELECT count_if(category IS NULL) FROM txn_lines)),
  ('unknown_product', (SELECT count(*) FROM txn_lines WHERE product_id NOT IN (SELECT product_id FROM pm) OR product_id IS NULL)),
  ('unknown_customer', (SELECT count(*) FROM txn_lines WHERE customer_id NOT IN (SELECT customer_id FROM cm) OR customer_id IS NULL)),
  ('repeated_row', (SELECT coalesce(sum(_c - 1), 0) FROM copies)),
  ('superseded', (SELECT count_if(_latest > loaded_at) FROM t)),
  ('week_out_of_range', (SELECT count_if(week_number IS NULL OR week_number NOT BETWEEN 1 AND 16) FROM txn_lines)),
  ('week_start_mismatch', (SELECT count_if(week_start IS DISTINCT FROM DATE '2026-03-02' + 7 * (week_number - 1)) FROM txn_lines)),
  ('sales_mismatch', (SELECT count_if(gross_profit_dollars IS DISTINCT FROM net_sales - cogs) FROM txn_lines))
) v("check", "rows")
"""


def _scorecard_sql() -> str:
    from marginlens.operators.portfolio import CURRENT_FACT_SQL

    return f"""
WITH fact AS ({CURRENT_FACT_SQL}),
p AS (
  SELECT product_id, count(*) n, sum((net_price * 100)::BIGINT)::HUGEINT sx,
    sum(((net_price * 100)::BIGINT)::HUGEINT * ((net_price * 100)::BIGINT)) sxx, sum(net_price)::DOUBLE s,
    count_if(week_number >= 9) rn,
    sum((net_price * 100)::BIGINT) FILTER (week_number >= 9)::HUGEINT rsx,
    sum(((net_price * 100)::BIGINT)::HUGEINT * ((net_price * 100)::BIGINT)) FILTER (week_number >= 9) rsxx
  FROM fact GROUP BY product_id),
c AS (
  SELECT
    (SELECT count_if(gp_pct < 0) FROM fact) neg, (SELECT count_if(net_price < unit_cost) FROM fact) below,
    (SELECT count_if(gp_pct > 0.5) FROM fact) high,
    (SELECT count_if(sqrt((n * sxx - sx * sx)::DOUBLE / nullif(n * (n - 1), 0)) / 100 / (s / n) > 0.15) FROM p) var)
SELECT 6::BIGINT checks_total,
  (2 + (neg = 0)::INT + (below = 0)::INT + (high = 0)::INT + (var = 0)::INT)::BIGINT checks_passed,
  ((high > 0)::INT + (var > 0)::INT)::BIGINT warnings,
  ((neg > 0)::INT + (below > 0)::INT)::BIGINT criticals,
  (SELECT count(*) FROM fact)::BIGINT lines_scanned
FROM c
"""


AUDIT_SCORECARD_SQL = _scorecard_sql()
