"""Product catalog and customer dimension preparation.

Category rules are data: an ordered (position, keyword, category) table, matched
with the products by an equi-join on the first characters of the keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens import config
from marginlens.functions.frames import with_row_values


def with_rule_category(
    df: DataFrame,
    rules: DataFrame,
    text_col: str = "description",
    out_col: str = "category",
    default: str = "Other",
) -> DataFrame:
    """Set ``out_col`` to the category of the lowest-position rule whose keyword,
    upper-cased, is a substring of the upper-cased text; ``default`` if none.

    Substrings inside words count, so an early short keyword can hide a later
    longer one. Every distinct text is cut into pieces as long as the shortest
    keyword; those meet the keywords that start with them, and true matches stay.
    """
    words = rules.where(F.col("keyword").isNotNull()).select(
        F.upper("keyword").alias("_keyword"), F.struct("position", F.upper("keyword").alias("keyword"), "category").alias("_rule")
    )
    shortest = words.agg(F.coalesce(F.min(F.length("_keyword")), F.lit(0)).alias("_shortest"))
    words = with_row_values(words, shortest).withColumn("_piece", F.expr("left(_keyword, _shortest)"))
    texts = df.select(F.upper(F.col(text_col)).alias("_text")).where("_text IS NOT NULL").distinct()
    starts = F.expr("sequence(1, greatest(1, length(_text) - _shortest + 1))")
    pieces = with_row_values(texts, shortest).select(
        "_text", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substr("_text", i, F.col("_shortest"))))).alias("_piece")
    )
    matches = pieces.join(words, "_piece").where(F.contains("_text", "_keyword"))
    best = matches.groupBy("_text").agg(F.min("_rule")["category"].alias("_rule_category"))
    joined = df.join(best, F.upper(F.col(text_col)) == F.col("_text"), "left")
    return joined.withColumn(out_col, F.coalesce("_rule_category", F.lit(default))).drop("_text", "_rule_category")


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when the upper-cased ``text`` contains any of ``keywords``."""
    up = F.upper(text)
    out = F.lit(False)
    for k in keywords:
        out = out | up.contains(k.upper())
    return out


def classify_category(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Re-classify catalog products and report where the result differs from the stored values."""
    df = with_rule_category(products, rules, "description", "new_category")
    df = df.withColumn("new_is_commodity", contains_any(F.col("description"), config.COMMODITY_KEYWORDS))
    changed = ~F.col("new_category").eqNullSafe(F.col("category")) | ~F.col("new_is_commodity").eqNullSafe(
        F.col("is_commodity")
    )
    return df.select(
        "product_id", "category", "new_category", "is_commodity", "new_is_commodity", changed.alias("changed")
    )


def product_id_for(item: Column) -> Column:
    """``SKU-`` and the item number zero-padded to at least 7 digits (longer numbers keep every digit)."""
    return F.format_string("SKU-%07d", item)


def split_price_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows): a row without a base cost takes no further part."""
    return sheet.filter(F.col("base_cost").isNotNull()), sheet.filter(F.col("base_cost").isNull())


def product_catalog(sheet: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the catalog from usable price-sheet rows.

    Keeps the row with the lowest ``source_row`` per (item number, description)
    (descriptions compared exactly), classifies its category, flags
    commodities and assigns the product id.
    """
    first = sheet.groupBy("supplier_item", "description").agg(
        F.min_by(F.struct(*[c for c in sheet.columns]), F.col("source_row")).alias("r")
    ).select("r.*")
    cat = with_rule_category(first, rules, "description", "category")
    return cat.select(
        product_id_for(F.col("supplier_item")).alias("product_id"),
        "supplier_item",
        "contract_item",
        "brand",
        "description",
        "unit_of_measure",
        "base_cost",
        "category",
        contains_any(F.col("description"), config.COMMODITY_KEYWORDS).alias("is_commodity"),
        "source_row",
    )


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def match_segments(accounts: DataFrame, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched, quarantined) accounts; a segment matches after trimming and ignoring case."""
    p = policies.select(
        _norm(F.col("segment")).alias("_seg_key"),
        F.col("position").alias("_position"),
        F.col("segment").alias("_policy_segment"),
        "prefix",
        F.col("volume_multiplier").alias("_vm"),
        F.col("price_sensitivity").alias("_ps"),
        "gp_target",
        "basket_breadth",
    )
    a = accounts.withColumn("_seg_key", _norm(F.col("segment")))
    # No broadcast hint: the policy table is input data, so the planner and
    # adaptive execution broadcast it only when its measured size is small.
    joined = a.join(p, "_seg_key", "left")
    matched = joined.filter(F.col("_position").isNotNull())
    quarantined = joined.filter(F.col("_position").isNull()).select(*accounts.columns)
    return matched, quarantined


def global_sequence(df: DataFrame, group_col: str, order_col: str, bucket_rows: int = 100_000) -> DataFrame:
    """Number rows 1, 2, ... in (``group_col``, ``order_col``) order, without a global sort.

    Rows fall into buckets of ``order_col // bucket_rows`` within each group.
    Counts per (group, bucket) form a small table whose running total gives
    each bucket's offset; rows are then numbered inside their bucket. No task
    ever holds more than one bucket, even when a single group holds a large
    share of the rows. ``order_col`` must be a unique integer within a group.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_rows)))
    counts = b.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        group_col,
        "_bucket",
        (
            F.sum("_cnt").over(
                Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(order_col))
    return (
        b.join(offsets, [group_col, "_bucket"], "inner")
        .withColumn("_seq", F.col("_offset") + within)
        .drop("_bucket", "_offset")
    )


def customer_dimension(
    accounts: DataFrame,
    policies: DataFrame,
    first_id: int = 1001,
) -> DataFrame:
    """Customer rows from matched accounts and their segment policy.

    Accounts are ordered by policy position, then ``source_row``; the k-th gets
    ``{prefix}-{first_id - 1 + k}``, one sequence across all segments. Volume
    and sensitivity are the policy value times the account's factor.
    """
    matched, _ = match_segments(accounts, policies)
    seq = global_sequence(matched, "_position", "source_row")
    return seq.select(
        "source_row",
        F.concat(F.col("prefix"), F.lit("-"), (F.col("_seq") + F.lit(first_id - 1)).cast("string")).alias(
            "customer_id"
        ),
        "customer_name",
        F.col("_policy_segment").alias("segment"),
        (F.col("_vm") * F.col("volume_factor")).alias("volume_multiplier"),
        (F.col("_ps") * F.col("sensitivity_factor")).alias("price_sensitivity"),
        "gp_target",
        "basket_breadth",
        "account_tier",
        "credit_rating",
        "annual_revenue_est",
    )


def _commodity_sql(col: str) -> str:
    return "(" + " OR ".join(f"contains(upper({col}), '{k}')" for k in config.COMMODITY_KEYWORDS) + ")"


CLASSIFY_CATEGORY_SQL = f"""
WITH m AS (
  SELECT p.product_id, arg_min(r.category, r.position) c
  FROM product_master p JOIN category_rules r ON contains(upper(p.description), upper(r.keyword))
  GROUP BY p.product_id)
SELECT p.product_id, p.category, coalesce(m.c, 'Other') new_category, p.is_commodity,
  {_commodity_sql('p.description')} new_is_commodity,
  (coalesce(m.c, 'Other') IS DISTINCT FROM p.category) OR ({_commodity_sql('p.description')} IS DISTINCT FROM p.is_commodity) changed
FROM product_master p LEFT JOIN m USING (product_id)
"""

CATALOG_BUILD_SQL = f"""
WITH s AS (SELECT * FROM price_sheet WHERE base_cost IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_item, description ORDER BY source_row) rn FROM s) WHERE rn = 1),
m AS (
  SELECT k.source_row, arg_min(r.category, r.position) c
  FROM k JOIN category_rules r ON contains(upper(k.description), upper(r.keyword)) GROUP BY k.source_row)
SELECT 'SKU-' || lpad(supplier_item::VARCHAR, greatest(7, length(supplier_item::VARCHAR))::INTEGER, '0') product_id,
  supplier_item, contract_item, brand, description, unit_of_measure, base_cost,
  coalesce(m.c, 'Other') category, {_commodity_sql('description')} is_commodity, k.source_row
FROM k LEFT JOIN m USING (source_row)
"""

CUSTOMER_DIMENSION_BUILD_SQL = """
WITH j AS (
  SELECT a.*, p.position, p.segment pseg, p.prefix, p.volume_multiplier vm, p.price_sensitivity ps, p.gp_target, p.basket_breadth
  FROM accounts a JOIN segment_policies p ON lower(trim(a.segment)) = lower(trim(p.segment))),
n AS (SELECT *, row_number() OVER (ORDER BY position, source_row) k FROM j)
SELECT source_row, prefix || '-' || (1000 + k)::VARCHAR customer_id, customer_name, pseg segment,
  vm * volume_factor volume_multiplier, ps * sensitivity_factor price_sensitivity, gp_target, basket_breadth,
  account_tier, credit_rating, annual_revenue_est
FROM n
"""
