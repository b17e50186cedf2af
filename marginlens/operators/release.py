"""Which price overrides to release now, given how much volume may be lost.

Every recommended override gains profit and is expected to cost some cases. The best
selection within a limit of lost cases takes overrides by their gain per lost case
until the limit is reached, so the search is one order over all candidates and a
running total of what they lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.numeric import ratio, round_half_even
from marginlens.functions.running import with_running_total
from marginlens.operators.overrides import PAIR_KEYS, below_floor_pairs, with_projections
from marginlens.operators.portfolio import CURRENT_FACT_SQL

#: Cases that may be lost in a week, as a share of the weekly cases of recent weeks.
VOLUME_LIMIT = 0.01
#: Weeks counted as recent.
RECENT_WEEKS = 4
#: What the plan reads of a sales line besides its keys.
MEASURES = ("net_price", "unit_cost", "cases_ordered", "net_sales", "cogs", "gross_profit_dollars")


def volume_limit(fact: DataFrame, share: float = VOLUME_LIMIT) -> float:
    """The weekly cases that may be lost."""
    recent = fact.filter(F.col("week_number") >= config.RECENT.first)
    cases = recent.agg(F.sum("cases_ordered").alias("cases")).first()["cases"]
    return share * int(cases or 0) / RECENT_WEEKS


def override_plan(fact: DataFrame, share: float = VOLUME_LIMIT, gp_floor: float = config.GP_FLOOR) -> DataFrame:
    """Every override with a gain, in order of gain per lost case, and whether it is ``chosen``.

    Overrides without a loss come first; ties go by the pair's keys. ``lost_so_far`` is
    what an override and all before it are expected to lose, in cases per week.
    """
    limit = volume_limit(fact, share)
    gains = with_projections(below_floor_pairs(fact, gp_floor), gp_floor).where("_uplift > 0").select(
        *PAIR_KEYS,
        F.col("_uplift").alias("weekly_gain"),
        (F.col("_weekly") * F.col("est_volume_loss_pct")).cast("double").alias("lost_cases"),
    )
    gains = gains.withColumn("gain_per_case", round_half_even(ratio("weekly_gain", "lost_cases"), 6))
    order = [F.col("gain_per_case").desc_nulls_first(), *[F.col(k).asc_nulls_first() for k in PAIR_KEYS]]
    planned = with_running_total(gains, order, "lost_cases", "lost_so_far")
    return planned.withColumn("chosen", F.col("lost_so_far") <= limit)


OVERRIDE_PLAN_SQL = f"""
WITH fact AS ({CURRENT_FACT_SQL}),
g AS (
  SELECT {", ".join(PAIR_KEYS)}, sum(net_price)::DOUBLE / count(*) price, sum(unit_cost)::DOUBLE / count(*) cost,
    sum(cases_ordered)::DOUBLE / count(DISTINCT week_number) weekly,
    sum(gross_profit_dollars)::DOUBLE / count(DISTINCT week_number) gp
  FROM fact WHERE week_number >= {config.RECENT.first} GROUP BY ALL
  HAVING sum(gross_profit_dollars)::DOUBLE / nullif(sum(net_sales)::DOUBLE, 0) < {config.GP_FLOOR}),
r AS (SELECT *, cost / {1 - config.GP_FLOOR} required, (cost / {1 - config.GP_FLOOR} - price) / nullif(price, 0) increase FROM g),
l AS (SELECT *, CASE WHEN increase < 0.02 THEN 0.01 WHEN increase < 0.05 THEN 0.04 WHEN increase < 0.10 THEN 0.08 ELSE 0.15 END loss FROM r),
c AS (
  SELECT *, weekly * (1 - loss) * (required - cost) - gp weekly_gain, (weekly * loss)::DOUBLE lost_cases FROM l
  WHERE weekly * (1 - loss) * (required - cost) - gp > 0),
o AS (SELECT *, round_even(weekly_gain / nullif(lost_cases, 0), 6) gain_per_case FROM c)
SELECT {", ".join(PAIR_KEYS)}, weekly_gain, lost_cases, gain_per_case,
  sum(lost_cases) OVER w lost_so_far,
  sum(lost_cases) OVER w <= {VOLUME_LIMIT} * (SELECT sum(cases_ordered) FROM fact WHERE week_number >= {config.RECENT.first}) / {RECENT_WEEKS} chosen
FROM o WINDOW w AS (ORDER BY gain_per_case DESC NULLS FIRST, {", ".join(f"{k} NULLS FIRST" for k in PAIR_KEYS)} ROWS UNBOUNDED PRECEDING)"""
