"""Fixed schemas of the tables the engine reads and writes.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and loads: money is always ``decimal(18,2)`` so sums are exact,
weeks are ``int`` and counts are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TXN_LINES = _schema(
    ("transaction_id", T.StringType()),
    ("week_number", T.IntegerType()),
    ("week_start", T.DateType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("product_id", T.StringType()),
    ("description", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("is_commodity", T.BooleanType()),
    ("cases_ordered", T.LongType()),
    ("unit_cost", MONEY),
    ("list_price", MONEY),
    ("net_price", MONEY),
    ("has_override", T.BooleanType()),
    ("override_price", MONEY),
    ("net_sales", MONEY),
    ("cogs", MONEY),
    ("gross_profit_dollars", MONEY),
    ("gp_pct", T.DoubleType()),
    ("pricing_tier", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

ORDER_LINES = _schema(
    ("line_id", T.LongType()),
    ("week_number", T.IntegerType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("base_cases", T.LongType()),
    ("discount", T.DoubleType()),
    ("override_price", MONEY),
    ("received_at", T.TimestampType()),
)

PRODUCT_MASTER = _schema(
    ("product_id", T.StringType()),
    ("supplier_item", T.LongType()),
    ("contract_item", T.IntegerType()),
    ("brand", T.StringType()),
    ("description", T.StringType()),
    ("unit_of_measure", T.StringType()),
    ("base_cost", MONEY),
    ("category", T.StringType()),
    ("is_commodity", T.BooleanType()),
    ("pricing_tier", T.StringType()),
)

CUSTOMER_MASTER = _schema(
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("volume_multiplier", T.DoubleType()),
    ("price_sensitivity", T.DoubleType()),
    ("gp_target", T.DoubleType()),
    ("basket_breadth", T.DoubleType()),
    ("account_tier", T.StringType()),
    ("credit_rating", T.StringType()),
    ("annual_revenue_est", MONEY),
)

PRICE_SHEET = _schema(
    ("source_row", T.LongType()),
    ("contract_item", T.IntegerType()),
    ("supplier_item", T.LongType()),
    ("brand", T.StringType()),
    ("description", T.StringType()),
    ("unit_of_measure", T.StringType()),
    ("base_cost", MONEY),
    ("sheet_date", T.DateType()),
)

ACCOUNTS = _schema(
    ("source_row", T.LongType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("volume_factor", T.DoubleType()),
    ("sensitivity_factor", T.DoubleType()),
    ("account_tier", T.StringType()),
    ("credit_rating", T.StringType()),
    ("annual_revenue_est", MONEY),
)

COST_UPDATES = _schema(
    ("product_id", T.StringType()),
    ("is_commodity", T.BooleanType()),
    ("index_name", T.StringType()),
    ("updated_on", T.DateType()),
    ("new_cost", MONEY),
)

COMMODITY_INDEX = _schema(
    ("index_name", T.StringType()),
    ("index_date", T.DateType()),
    ("index_value", T.DoubleType()),
)

CATEGORY_RULES = _schema(
    ("position", T.IntegerType()),
    ("keyword", T.StringType()),
    ("category", T.StringType()),
)

SEGMENT_POLICIES = _schema(
    ("position", T.IntegerType()),
    ("segment", T.StringType()),
    ("prefix", T.StringType()),
    ("volume_multiplier", T.DoubleType()),
    ("price_sensitivity", T.DoubleType()),
    ("gp_target", T.DoubleType()),
    ("basket_breadth", T.DoubleType()),
)

TABLES: dict[str, T.StructType] = {
    "txn_lines": TXN_LINES,
    "order_lines": ORDER_LINES,
    "product_master": PRODUCT_MASTER,
    "customer_master": CUSTOMER_MASTER,
    "price_sheet": PRICE_SHEET,
    "accounts": ACCOUNTS,
    "cost_updates": COST_UPDATES,
    "commodity_index": COMMODITY_INDEX,
    "category_rules": CATEGORY_RULES,
    "segment_policies": SEGMENT_POLICIES,
}

FACT_KEY = ["week_number", "customer_id", "product_id"]
FACT_COLUMNS = [f.name for f in TXN_LINES.fields]
