"""Small hand-built sales lines for golden and edge tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginlens.sources.schemas import TXN_LINES

CUSTOMERS = {"C1": ("Clinic One", "Healthcare"), "C2": ("District Two", "K-12 Education")}
PRODUCTS = {
    "X": ("CHICKEN BREAST", "Protein", True),
    "Y": ("PRETZEL", "Snacks", False),
    "Z": ("TRAIL MIX", "Snacks", False),
}

# (week, customer, product, cases, unit_cost, net_price, has_override)
GOLDEN = [
    (1, "C1", "X", 10, "8.00", "10.00", False),
    (1, "C2", "X", 6, "8.00", "10.00", False),
    (1, "C2", "Y", 4, "4.00", "5.00", False),
    (2, "C1", "X", 8, "8.00", "11.00", False),
    (2, "C2", "Y", 4, "4.00", "9.00", False),
    (13, "C1", "X", 12, "9.00", "10.00", True),
    (13, "C2", "X", 5, "9.00", "8.50", True),
    (13, "C2", "Y", 4, "4.00", "4.80", False),
    (14, "C1", "X", 9, "9.00", "10.50", False),
    (14, "C1", "Z", 3, "20.00", "23.50", False),
    (14, "C2", "Y", 4, "4.00", "4.80", False),
    (16, "C2", "Z", 2, "20.00", "22.00", False),
]


def line(week, customer, product, cases, cost, price, override, loaded=None, segment=..., category=..., name=None):
    cname, seg = CUSTOMERS[customer]
    desc, cat, commodity = PRODUCTS[product]
    cost_d, price_d = Decimal(cost), Decimal(price)
    sales = (price_d * cases).quantize(Decimal("0.01"))
    cogs = (cost_d * cases).quantize(Decimal("0.01"))
    gp = sales - cogs
    gp_pct = round(float(gp) / float(sales), 4) if sales > 0 else 0.0
    return (
        f"{week:02d}{customer}{product}".ljust(12, "0")[:12],
        week,
        dt.date(2026, 3, 2) + dt.timedelta(days=7 * (week - 1)),
        customer,
        name if name is not None else cname,
        seg if segment is ... else segment,
        product,
        desc,
        cat if category is ... else category,
        "BRAND",
        commodity,
        cases,
        cost_d,
        price_d,
        price_d,
        override,
        price_d if override else None,
        sales,
        cogs,
        gp,
        gp_pct,
        "Tier 1 - Core",
        loaded or dt.datetime(2026, 6, 1, 12, 0, 0),
    )


def frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([line(*r) if not isinstance(r, tuple) or len(r) == 7 else r for r in rows], TXN_LINES)


def golden(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([line(*r) for r in GOLDEN], TXN_LINES)
