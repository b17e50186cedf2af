"""What-if pricing scenarios on recent commodity lines.

All three scenarios share one formula with a price change ``r`` and a volume
change ``v``: sales = sum(price (1 + r) cases (1 + v)), cogs = sum(cogs (1 + v)),
volume = sum(cases (1 + v)). Lines are first reduced to exact decimal totals
per segment (one map-side-combined aggregation); the rates are then applied
to at most one row per segment, so the scenarios cost one scan of the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens import config
from marginlens.functions.numeric import ratio, round_half_even

NAME_A = "A: Full Pass-Through"
NAME_B = "B: Targeted Overrides"
NAME_C = "C: Temporary Hold + Trigger Plan"

_OUTPUT = [
    "scenario", "projected_sales", "projected_cogs", "projected_gp", "projected_gp_pct",
    "projected_volume", "volume_change_pct", "gp_vs_baseline", "risk_level",
]


def recent_commodity(fact: DataFrame, from_week: int = config.RECENT.first) -> DataFrame:
    """Commodity lines from ``from_week`` on: the scenarios' input."""
    return fact.filter(F.col("is_commodity") & (F.col("week_number") >= from_week))


def segment_totals(lines: DataFrame) -> DataFrame:
    """Exact decimal totals per segment: price x cases, sales, cogs, gp and cases."""
    return lines.groupBy("segment").agg(
        F.sum(F.col("net_price") * F.col("cases_ordered")).alias("_rev"),
        F.sum("net_sales").alias("_sales"),
        F.sum("cogs").alias("_cogs"),
        F.sum("gross_profit_dollars").alias("_gp"),
        F.sum("cases_ordered").alias("_cases"),
    )


def scenario_baseline(fact: DataFrame, from_week: int = config.RECENT.first) -> DataFrame:
    """Sales, cogs, GP, cases and GP% of recent commodity lines. Not rounded."""
    b = recent_commodity(fact, from_week).agg(
        F.sum("net_sales").alias("_s"),
        F.sum("cogs").alias("_c"),
        F.sum("gross_profit_dollars").alias("_g"),
        F.sum("cases_ordered").cast("long").alias("base_cases"),
    )
    return b.select(
        F.col("_s").cast("double").alias("base_sales"),
        F.col("_c").cast("double").alias("base_cogs"),
        F.col("_g").cast("double").alias("base_gp"),
        "base_cases",
        ratio("_g", "_s").alias("base_gp_pct"),
    )


def recent_totals(
    fact: DataFrame, from_week: int = config.RECENT.first, rates: Sequence[tuple[str, float, float]] | None = None
) -> DataFrame:
    """One row of totals over recent commodity lines, from which every scenario follows.

    With ``rates``, the row also has the totals after each segment's own price and
    volume change. The rate table has one row per segment; it is joined to the
    per-segment totals, never to the lines.
    """
    totals = segment_totals(recent_commodity(fact, from_week))
    sums = [F.sum(c).cast("double").alias(c) for c in ("_rev", "_sales", "_cogs", "_gp", "_cases")]
    if rates is None:
        return totals.agg(*sums)
    r, left = F.col("price_change"), F.lit(1.0) + F.col("volume_change")
    changed = {
        "_rated_sales": F.col("_rev").cast("double") * (F.lit(1.0) + r) * left,
        "_rated_cogs": F.col("_cogs").cast("double") * left,
        "_rated_cases": F.col("_cases").cast("double") * left,
    }
    joined = totals.join(F.broadcast(rates_frame(fact.sparkSession, rates)), on="segment", how="left")
    return joined.agg(*sums, *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in changed.items()])


def _scenario(
    name: str, risk: str, sales: Column, cogs: Column, cases: Column, volume_change: Column, gp_pct_guard: bool = True
) -> Column:
    """A scenario's output columns as one struct."""
    gp = sales - cogs
    gp_pct = round_half_even(ratio(gp, sales), 4)
    if gp_pct_guard:
        gp_pct = F.when(sales > 0, gp_pct).otherwise(F.lit(0.0))
    values = [
        F.lit(name), round_half_even(sales, 2), round_half_even(cogs, 2), round_half_even(gp, 2), gp_pct,
        round_half_even(cases, 0), volume_change, round_half_even(gp - F.col("_gp"), 2), F.lit(risk),
    ]
    return F.struct(*[v.alias(c) for c, v in zip(_OUTPUT, values)])


def _pass_through(price_change: float, volume_change: float) -> Column:
    f = F.lit(1.0 + volume_change)
    sales = F.col("_rev") * F.lit(1.0 + price_change) * f
    return _scenario(NAME_A, "Medium", sales, F.col("_cogs") * f, F.col("_cases") * f, F.lit(float(volume_change)), gp_pct_guard=False)


def _targeted() -> Column:
    change = round_half_even(ratio("_rated_cases", "_cases") - F.lit(1.0), 4)
    return _scenario(NAME_B, "Low-Medium", F.col("_rated_sales"), F.col("_rated_cogs"), F.col("_rated_cases"), change)


def _hold(volume_change: float) -> Column:
    sales, cogs, cases = (F.col(c) * F.lit(1.0 + volume_change) for c in ("_sales", "_cogs", "_cases"))
    return _scenario(NAME_C, "High (short-term GP drag)", sales, cogs, cases, F.lit(float(volume_change)))


def scenario_pass_through(
    fact: DataFrame,
    price_change: float = 0.04,
    volume_change: float = -0.06,
    from_week: int = config.RECENT.first,
) -> DataFrame:
    """Scenario A: one price rise for every recent commodity line, some volume lost."""
    return recent_totals(fact, from_week).select(_pass_through(price_change, volume_change).alias("s")).select("s.*")


def rates_frame(spark: SparkSession, rates: Sequence[tuple[str, float, float]]) -> DataFrame:
    """A small DataFrame of (segment, price_change, volume_change)."""
    schema = T.StructType(
        [
            T.StructField("segment", T.StringType()),
            T.StructField("price_change", T.DoubleType()),
            T.StructField("volume_change", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(s, float(r), float(v)) for s, r, v in rates], schema)


def scenario_targeted(
    fact: DataFrame,
    rates: Sequence[tuple[str, float, float]] = config.SEGMENT_RATES,
    from_week: int = config.RECENT.first,
) -> DataFrame:
    """Scenario B: a price and volume change per segment, then totalled.

    Lines of a segment without a rate add nothing to the projection but stay
    in the baseline.
    """
    return recent_totals(fact, from_week, rates).select(_targeted().alias("s")).select("s.*")


def scenario_hold(
    fact: DataFrame,
    volume_change: float = 0.03,
    from_week: int = config.RECENT.first,
) -> DataFrame:
    """Scenario C: hold prices and gain volume; scales the stored sales and cogs."""
    return recent_totals(fact, from_week).select(_hold(volume_change).alias("s")).select("s.*")


def _signed(change: float) -> str:
    return f"{change * 100:+.1f}%"


def scenario_comparison(
    fact: DataFrame,
    from_week: int = config.RECENT.first,
    price_change: float = 0.04,
    volume_change: float = -0.06,
    rates: Sequence[tuple[str, float, float]] = config.SEGMENT_RATES,
    hold_volume_change: float = 0.03,
) -> DataFrame:
    """The three scenarios side by side, from one scan; their texts state the price and volume changes used."""
    losses = [v for _, _, v in rates]
    spread = f"{_signed(min(losses))} to {_signed(max(losses))}" if losses else "no change"
    parts = [
        (
            _pass_through(price_change, volume_change),
            f"One price change for all recent commodity lines; cases assumed to change by {_signed(volume_change)}.",
            f"net_price {_signed(price_change)} on every commodity line",
            f"Customers whose volume falls by less than {_signed(volume_change)}",
        ),
        (
            _targeted(),
            f"A price change for each segment; cases assumed to change by {spread} depending on the segment.",
            "net_price by segment: " + ", ".join(f"{segment} {_signed(r)}" for segment, r, _ in rates),
            "Segments that respond to prices in different ways",
        ),
        (
            _hold(hold_volume_change),
            f"Prices stay as they are; cases assumed to change by {_signed(hold_volume_change)}.",
            f"net_price {_signed(0.0)} on every commodity line",
            "Weeks in which keeping volume matters more than profit",
        ),
    ]
    rows = [
        F.struct(scenario.alias("s"), F.lit(description).alias("description"), F.lit(action).alias("price_action"), F.lit(best).alias("best_for"))
        for scenario, description, action, best in parts
    ]
    side_by_side = recent_totals(fact, from_week, rates).select(F.inline(F.array(*rows)))
    return side_by_side.select("s.scenario", "description", "price_action", *[f"s.{c}" for c in _OUTPUT[1:]], "best_for")


def _sqls() -> dict[str, str]:
    from marginlens.operators.portfolio import CURRENT_FACT_SQL

    head = f"WITH fact AS ({CURRENT_FACT_SQL}),\nc AS (SELECT * FROM fact WHERE is_commodity AND week_number >= 13)\n"
    a = head + """
, t AS (SELECT sum(net_price * cases_ordered)::DOUBLE * 1.04 * 0.94 ps, sum(cogs)::DOUBLE * 0.94 pc,
        sum(cases_ordered)::DOUBLE * 0.94 pv, sum(gross_profit_dollars)::DOUBLE bg FROM c)
SELECT 'A: Full Pass-Through' scenario, round_even(ps, 2) projected_sales, round_even(pc, 2) projected_cogs,
  round_even(ps - pc, 2) projected_gp, round_even((ps - pc) / nullif(ps, 0), 4) projected_gp_pct,
  round_even(pv, 0) projected_volume, -0.06 volume_change_pct, round_even(ps - pc - bg, 2) gp_vs_baseline,
  'Medium' risk_level FROM t"""
    b = head + """
, r(segment, pr, vr) AS (VALUES ('Healthcare', 0.035, -0.02), ('Senior Living', 0.030, -0.03),
   ('Restaurant/FSR', 0.020, -0.05), ('K-12 Education', 0.015, -0.08), ('Corrections/Government', 0.010, -0.10)),
s AS (SELECT segment, sum(net_price * cases_ordered)::DOUBLE rev, sum(cogs)::DOUBLE cg,
      sum(gross_profit_dollars)::DOUBLE gp, sum(cases_ordered)::DOUBLE cs FROM c GROUP BY segment),
t AS (SELECT coalesce(sum(rev * (1 + pr) * (1 + vr)), 0) ps, coalesce(sum(cg * (1 + vr)), 0) pc,
      coalesce(sum(cs * (1 + vr)), 0) pv, sum(gp) bg, sum(cs) bc FROM s LEFT JOIN r USING (segment))
SELECT 'B: Targeted Overrides' scenario, round_even(ps, 2) projected_sales, round_even(pc, 2) projected_cogs,
  round_even(ps - pc, 2) projected_gp, CASE WHEN ps > 0 THEN round_even((ps - pc) / ps, 4) ELSE 0 END projected_gp_pct,
  round_even(pv, 0) projected_volume, round_even(pv / nullif(bc, 0) - 1, 4) volume_change_pct,
  round_even(ps - pc - bg, 2) gp_vs_baseline, 'Low-Medium' risk_level FROM t"""
    c = head + """
, t AS (SELECT sum(net_sales)::DOUBLE * 1.03 ps, sum(cogs)::DOUBLE * 1.03 pc, sum(cases_ordered)::DOUBLE * 1.03 pv,
        sum(gross_profit_dollars)::DOUBLE bg FROM c)
SELECT 'C: Temporary Hold + Trigger Plan' scenario, round_even(ps, 2) projected_sales, round_even(pc, 2) projected_cogs,
  round_even(ps - pc, 2) projected_gp, CASE WHEN ps > 0 THEN round_even((ps - pc) / ps, 4) ELSE 0 END projected_gp_pct,
  round_even(pv, 0) projected_volume, 0.03 volume_change_pct, round_even(ps - pc - bg, 2) gp_vs_baseline,
  'High (short-term GP drag)' risk_level FROM t"""
    base = head + """
SELECT sum(net_sales)::DOUBLE base_sales, sum(cogs)::DOUBLE base_cogs, sum(gross_profit_dollars)::DOUBLE base_gp,
  sum(cases_ordered)::BIGINT base_cases, sum(gross_profit_dollars)::DOUBLE / nullif(sum(net_sales)::DOUBLE, 0) base_gp_pct
FROM c"""
    return {"scenario_baseline": base, "scenario_pass_through": a, "scenario_targeted": b, "scenario_hold": c}


SQL = _sqls()
SCENARIO_BASELINE_SQL = SQL["scenario_baseline"]
SCENARIO_PASS_THROUGH_SQL = SQL["scenario_pass_through"]
SCENARIO_TARGETED_SQL = SQL["scenario_targeted"]
SCENARIO_HOLD_SQL = SQL["scenario_hold"]
