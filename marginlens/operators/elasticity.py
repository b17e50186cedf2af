"""Price elasticities for every customer and product, steadied by the category.

A pair with few price changes says little on its own. Its elasticity is therefore
drawn towards that of its category: the less its own changes determine it, and the
less pairs of the category differ beyond chance, the more. Both spreads are estimated
from sums per pair (a two-level model with one slope per pair), so lines are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.portfolio import CURRENT_FACT_SQL

PAIR = ["customer_id", "product_id"]


def pair_changes(fact: DataFrame) -> DataFrame:
    """Per pair the number of its changes from line to line, and their sums of squares and products.

    ``x`` and ``y`` are logarithms of the price and of the cases over those of the
    line before; weeks without a line are passed over. Lines without a price or
    cases above 0 take no part.
    """
    ordered = Window.partitionBy(*PAIR).orderBy("week_number")
    usable = fact.where((F.col("net_price") > 0) & (F.col("cases_ordered") > 0))

    def change(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.log(value / F.lag(value).over(ordered))

    moved = usable.select(*PAIR, change("net_price").alias("x"), change("cases_ordered").alias("y"))
    return moved.groupBy(*PAIR).agg(
        F.count("x").alias("changes"),
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(name) for name, v in
          {"xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y"), "yy": F.col("y") * F.col("y")}.items()],
    )


def category_model(pairs: DataFrame) -> DataFrame:
    """Per category its common elasticity ``c``, the noise ``v`` of a change, and the spread ``t`` between pairs.

    ``t`` is null where it can't be told from noise: with fewer than two pairs that had
    price changes, or with only one change each.
    """
    s, b = F.col("xx"), F.col("own_elasticity")
    sums = pairs.groupBy("category").agg(
        F.count_if(s > 0).alias("m"),
        F.sum(F.when(s > 0, F.col("changes"))).alias("n"),
        F.sum("xx").alias("S"),
        F.sum(F.when(s > 0, F.col("xy"))).alias("xy"),
        F.sum(s * s).alias("ss"),
        F.sum(s * b * b).alias("sbb"),
        F.sum(F.greatest(F.lit(0.0), F.col("yy") - b * F.col("xy"))).alias("rest"),
    )
    c = F.coalesce(F.try_divide("xy", "S"), F.lit(0.0))
    v = F.try_divide("rest", F.col("n") - F.col("m"))
    # sum(s (b - c)^2) from the sums, as c is the mean of b weighted by s.
    between = F.greatest(F.lit(0.0), F.col("sbb") - c * F.col("xy"))
    t = F.greatest(F.lit(0.0), F.try_divide(between - (F.col("m") - 1) * v, F.col("S") - F.try_divide("ss", "S")))
    enough = (F.col("m") >= 2) & (F.col("n") > F.col("m"))
    return sums.select("category", c.alias("c"), v.alias("v"), F.when(enough, t).alias("t"))


def pair_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer-product pair with its own, its category's, and its steadied elasticity.

    Categories come from the product table; products that it lacks form one group.
    Pairs without a price change take the category's elasticity.
    """
    categories = products.select("product_id", "category")
    pairs = pair_changes(fact).withColumn("own_elasticity", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")))
    pairs = pairs.join(categories, "product_id", "left")
    model = category_model(pairs)
    # One row per category; no category is a group of its own.
    joined = pairs.join(model.withColumnRenamed("category", "of"), F.col("category").eqNullSafe(F.col("of")))
    trusted = F.col("t") * F.col("xx")
    share = F.coalesce(F.try_divide(trusted, trusted + F.col("v")), F.lit(0.0))
    return joined.select(
        *PAIR,
        "changes",
        "own_elasticity",
        F.col("c").alias("category_elasticity"),
        (F.col("c") + F.coalesce((F.col("own_elasticity") - F.col("c")) * share, F.lit(0.0))).alias("elasticity"),
    )


PAIR_ELASTICITY_SQL = f"""
WITH fact AS ({CURRENT_FACT_SQL}),
moves AS (
  SELECT customer_id, product_id, ln(net_price::DOUBLE / lag(net_price::DOUBLE) OVER w) x,
    ln(cases_ordered::DOUBLE / lag(cases_ordered::DOUBLE) OVER w) y
  FROM fact WHERE net_price > 0 AND cases_ordered > 0
  WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY week_number)),
own AS (
  SELECT customer_id, product_id, count(x) changes, coalesce(sum(x * x), 0) s,
    CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END b
  FROM moves GROUP BY ALL),
p AS (SELECT own.*, category FROM own LEFT JOIN product_master USING (product_id)),
residuals AS (SELECT category, sum((y - b * x) ** 2) r FROM moves JOIN p USING (customer_id, product_id) WHERE s > 0 GROUP BY category),
sums AS (SELECT category, count(*) m, sum(changes) n, sum(s) ss, sum(s * b) sb, sum(s * s) s2 FROM p WHERE s > 0 GROUP BY category),
c AS (SELECT DISTINCT p.category, coalesce(m, 0) m, n, ss, s2, coalesce(sb / ss, 0) c, r / nullif(n - m, 0) v
  FROM p LEFT JOIN sums ON p.category IS NOT DISTINCT FROM sums.category LEFT JOIN residuals r ON p.category IS NOT DISTINCT FROM r.category),
t AS (SELECT c.category, any_value(m) m, any_value(n) n, any_value(c) c, any_value(v) v,
    greatest(0, (sum(s * (b - c) ** 2) - (any_value(m) - 1) * any_value(v)) / nullif(any_value(ss) - any_value(s2) / any_value(ss), 0)) t
  FROM c LEFT JOIN (SELECT * FROM p WHERE s > 0) p ON p.category IS NOT DISTINCT FROM c.category GROUP BY c.category)
SELECT customer_id, product_id, changes, b own_elasticity, c category_elasticity,
  CASE WHEN b IS NULL OR m < 2 OR n = m OR coalesce(t, 0) = 0 THEN c ELSE c + (b - c) * t * s / (t * s + v) END elasticity
FROM p JOIN t ON p.category IS NOT DISTINCT FROM t.category"""
