"""Price sensitivity: how customers' volumes respond to price changes.

Week-to-week changes come from ``lag`` over a window partitioned by
(customer, product); a pair has at most one line per week, so every window
partition is small even when one customer holds a large share of the lines.
Correlations, p-values and fits are built-in aggregates and expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.numeric import (
    cents_variance_parts,
    correlation_p_value,
    pearson,
    ratio,
    round_half_even,
    std_below,
)
from marginlens.operators.overrides import PAIR_KEYS, override_recommendations

PAIR = ["customer_id", "product_id"]


def price_sensitivity(
    fact: DataFrame,
    min_rows: int = 4,
    min_std_cents: int = 1,
    min_changes: int = 3,
) -> DataFrame:
    """Per (customer, product): correlation of price and volume changes, p-value,
    elasticity proxy and a sensitivity label.

    A pair qualifies with at least ``min_rows`` lines, a price std of at least
    one cent (tested exactly in cents) and ``min_changes`` changes. Changes are
    between consecutive ordered weeks, gaps ignored. The label uses the
    unrounded correlation: below -0.3 High, below -0.1 Medium, else Low (an
    undefined correlation is Low).
    """
    w = Window.partitionBy(*PAIR).orderBy("week_number")
    price = F.col("net_price").cast("double")
    cases = F.col("cases_ordered").cast("double")
    d = fact.select(
        *PAIR,
        "net_price",
        F.try_divide(price, F.lag(price).over(w)) - F.lit(1.0),
        F.try_divide(cases, F.lag(cases).over(w)) - F.lit(1.0),
    ).toDF(*PAIR, "net_price", "dp", "dv")
    both = F.col("dp").isNotNull() & F.col("dv").isNotNull()
    dp = F.when(both, F.col("dp"))
    dv = F.when(both, F.col("dv"))
    n, sx, sxx = cents_variance_parts("net_price")
    g = d.groupBy(*PAIR).agg(
        n.alias("_n"),
        sx.alias("_sx"),
        sxx.alias("_sxx"),
        F.count(dp).alias("_changes"),
        pearson(dp, dv).alias("_r"),
        F.avg(dp).alias("_mdp"),
        F.avg(dv).alias("_mdv"),
    )
    g = g.filter(
        (F.col("_n") >= min_rows)
        & ~std_below(F.col("_n"), F.col("_sx"), F.col("_sxx"), min_std_cents)
        & (F.col("_changes") >= min_changes)
    )
    raw_e = F.when(F.abs(F.col("_mdp")) > 0.001, F.try_divide(F.col("_mdv"), F.col("_mdp"))).otherwise(
        F.lit(0.0)
    )
    clipped = F.when(raw_e.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw_e, F.lit(-5.0)), F.lit(5.0)))
    label = F.when(F.col("_r") < -0.3, "High").when(F.col("_r") < -0.1, "Medium").otherwise("Low")
    return g.select(
        *PAIR,
        round_half_even("_r", 3).alias("price_vol_corr"),
        round_half_even(correlation_p_value(F.col("_r"), F.col("_changes")), 4).alias("p_value"),
        round_half_even(clipped, 3).alias("elasticity_proxy"),
        label.alias("sensitivity_label"),
    )


def price_change_events(fact: DataFrame) -> DataFrame:
    """Each line whose net price differs from the pair's previous ordered week."""
    w = Window.partitionBy(*PAIR).orderBy("week_number")
    d = fact.select(
        *PAIR,
        "week_number",
        "net_price",
        "cases_ordered",
        F.lag("week_number").over(w).alias("previous_week"),
        F.lag("net_price").over(w).alias("previous_price"),
    )
    d = d.filter(F.col("previous_price").isNotNull() & (F.col("net_price") != F.col("previous_price")))
    return d.select(
        *PAIR,
        "week_number",
        "previous_week",
        "previous_price",
        "net_price",
        (ratio("net_price", "previous_price") - F.lit(1.0)).alias("change_pct"),
        "cases_ordered",
    )


def segment_elasticity_fit(fact: DataFrame, min_lines: int = 30) -> DataFrame:
    """Within-product log-log elasticity of cases on net price per segment and category.

    The fit ``ln(cases) = a_product + b ln(price)`` is solved from sufficient
    statistics: per (segment, category, product) counts and sums of x, y, x^2,
    xy, y^2 (all combined map-side), reduced to within-product centred sums,
    then added up per (segment, category). ``b`` is Sxy / Sxx and ``r2`` is
    Sxy^2 / (Sxx Syy). No group is ever gathered into one task, so a hot
    product or segment costs the same as any other.
    """
    f = fact.filter(F.col("net_price") > 0).select(
        "segment",
        "category",
        "product_id",
        F.log(F.col("net_price").cast("double")).alias("x"),
        F.log(F.col("cases_ordered").cast("double")).alias("y"),
        "net_price",
    )
    p = f.groupBy("segment", "category", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        (F.max("net_price") > F.min("net_price")).alias("varies"),
    )
    c = p.select(
        "segment",
        "category",
        "n",
        "varies",
        F.when(F.col("varies"), F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).otherwise(F.lit(0.0)).alias("cxx"),
        F.when(F.col("varies"), F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")).otherwise(F.lit(0.0)).alias("cxy"),
        F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / F.col("n"), F.lit(0.0)).alias("cyy"),
    )
    g = c.groupBy("segment", "category").agg(
        F.sum("n").cast("long").alias("lines"),
        F.max(F.col("varies").cast("int")).alias("_varies"),
        F.sum("cxx").alias("_sxx"),
        F.sum("cxy").alias("_sxy"),
        F.sum("cyy").alias("_syy"),
    ).filter(F.col("lines") >= min_lines)
    ok = (F.col("_varies") == 1) & (F.col("_sxx") > 0)
    return g.select(
        "segment",
        "category",
        "lines",
        F.when(ok, F.col("_sxy") / F.col("_sxx")).alias("elasticity"),
        F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def recommendations_with_sensitivity(fact: DataFrame) -> DataFrame:
    """Override recommendations with each pair's measured price sensitivity.

    A left join on (customer, product) against one row per qualifying pair, so
    no recommendation is added or lost.
    """
    recs = override_recommendations(fact).select(
        *PAIR_KEYS, "recommended_price", "projected_annual_gp_impact", "volume_risk"
    )
    sens = price_sensitivity(fact).select(*PAIR, "price_vol_corr", "elasticity_proxy", "sensitivity_label")
    return recs.join(sens, PAIR, "left").select(
        *PAIR_KEYS,
        "recommended_price",
        "projected_annual_gp_impact",
        "volume_risk",
        "price_vol_corr",
        "elasticity_proxy",
        "sensitivity_label",
    )


def _sqls() -> dict[str, str]:
    from marginlens.operators.portfolio import CURRENT_FACT_SQL

    head = f"WITH fact AS ({CURRENT_FACT_SQL})\n"
    return {
        "price_change_events": head + """
, l AS (SELECT customer_id, product_id, week_number, net_price, cases_ordered,
    lag(week_number) OVER w previous_week, lag(net_price) OVER w previous_price
  FROM fact WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY week_number))
SELECT customer_id, product_id, week_number, previous_week, previous_price, net_price,
  net_price::DOUBLE / nullif(previous_price::DOUBLE, 0) - 1 change_pct, cases_ordered
FROM l WHERE previous_price IS NOT NULL AND net_price <> previous_price""",
    }


SQL = _sqls()
PRICE_CHANGE_EVENTS_SQL = SQL["price_change_events"]
