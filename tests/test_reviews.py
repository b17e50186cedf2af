"""Price, cost and volume reviews against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marginlens.operators import costs, outcomes, restatement
from marginlens.sources.schemas import COMMODITY_INDEX, COST_UPDATES, TXN_LINES
from tests.fixtures import line


def fact(spark, *rows):
    """Lines of (week, customer, product, cases, cost, price, has_override, loaded_at)."""
    return spark.createDataFrame([line(*r) for r in rows], TXN_LINES)


def customers(spark, **segments):
    return spark.createDataFrame(list(segments.items()), "customer_id string, segment string")


def updates(spark, *rows):
    return spark.createDataFrame([(p, True, i, dt.date.fromisoformat(day), Decimal(cost)) for p, i, day, cost in rows], COST_UPDATES)


def index(spark, *rows):
    return spark.createDataFrame([(i, dt.date.fromisoformat(day), v) for i, day, v in rows], COMMODITY_INDEX)


def test_week_close_restatement(spark):
    # Week 1 starts on March 2 and closes at the start of March 12.
    at = [dt.datetime(2026, 3, 11, 23, 59, 59), dt.datetime(2026, 3, 12), dt.datetime(2026, 4, 1)]
    lines = fact(
        spark,
        (1, "C1", "X", 5, "8.00", "10.00", False, at[0]), (1, "C1", "X", 7, "8.00", "10.00", False, at[2]),  # restated
        (1, "C1", "Y", 1, "4.00", "5.00", False, at[1]),  # a moment late
        (1, "C2", "X", 2, "8.00", "10.00", False, at[0]), (1, "C2", "X", 2, "8.00", "10.00", False, at[2]),  # sent again
    )
    row = restatement.week_close_restatement(lines).first()
    assert tuple(row)[1:8] == (2, 3, 1, 1, 70.0, 95.0, 25.0)


def test_cost_in_force_on_a_monday(spark):
    # Week 2 starts on March 9: a cost of that day is in force, one of the next day isn't yet.
    lines = fact(spark, (1, "C1", "X", 10, "8.00", "10.00", False), (2, "C1", "X", 10, "8.00", "10.00", False))
    costs_of = updates(spark, ("X", "beef", "2026-03-09", "9.00"), ("X", "beef", "2026-03-09", "8.50"), ("X", "beef", "2026-03-10", "5.00"))
    row = costs.cost_basis_reconciliation(lines, costs_of).first()
    assert (row["lines"], row["uncosted_lines"], row["net_sales"], row["in_force_cogs"], row["cogs_gap"]) == (2, 1, 100.0, 90.0, 10.0)


def test_cost_recovery_scan(spark):
    lines = fact(spark, (13, "C1", "X", 10, "8.00", "10.00", False), (12, "C1", "X", 99, "8.00", "10.00", False), (14, "C1", "Y", 1, "4.00", "5.00", False))
    costs_of = updates(spark, ("X", "beef", "2026-05-01", "8.00"), ("Y", "corn", "2026-05-01", "4.00"))
    # Beef rose by 10%, its value carried forward over days without one; corn by exactly 5%.
    market = index(spark, ("beef", "2026-04-28", 100.0), ("beef", "2026-06-20", 110.0), ("beef", "2026-06-25", None), ("corn", "2026-05-01", 64.0), ("corn", "2026-06-30", 67.2))
    (row,) = costs.cost_recovery_scan(lines, costs_of, market).where("index_name = 'beef'").collect()
    assert (row["cases"], row["gp"]) == (10, 20.0)
    assert (row["indexed_cost"], row["indexed_gp"], row["gp_at_risk"]) == pytest.approx((8.8, 12.0, 8.0))


def test_volume_loss_backtest(spark):
    lines = fact(
        spark,
        (4, "C1", "X", 10, "5.00", "10.00", False), (5, "C1", "X", 8, "5.00", "10.20", False),  # exactly 2% is medium
        (8, "C1", "X", 20, "5.00", "10.20", False), (14, "C1", "X", 1, "5.00", "99.00", False),  # unchanged; too late
        (5, "C2", "X", 10, "5.00", "10.00", False), (13, "C2", "X", 4, "5.00", "11.00", False),  # no line before; nothing in four weeks
    )
    found = {(r["segment"], r["volume_risk"]): r for r in outcomes.volume_loss_backtest(lines, customers(spark, C1="K")).collect()}
    assert set(found) == {("K", "Medium"), ("K", "None"), (None, "High")}
    medium, none, high = found["K", "Medium"], found["K", "None"], found[None, "High"]
    assert (medium["cases_before"], medium["cases_after"], medium["assumed_loss"]) == (10, 28, 0.04)
    assert (none["cases_before"], none["cases_after"], none["excess_loss"]) == (18, 20, 0.0)
    assert medium["excess_loss"] == pytest.approx((1 - 2.8) - (1 - 20 / 18))
    assert (high["cases_before"], high["cases_after"], high["actual_loss"], high["excess_loss"]) == (0, 4, None, None)


def test_lapsed_purchases(spark):
    rows = [(w, "C1", "X", 8, "5.00", f"{w}.00", False) for w in (3, 5, 6, 7, 9)]
    rows += [(w, "C1", "Y", 2, "3.00", "4.00", False) for w in (10, 13, 16)]
    rows += [(w, "C2", "X", 8, "5.00", "9.00", False) for w in (5, 6, 7)]
    products = spark.createDataFrame([("X", "one"), ("Y", "two")], "product_id string, category string")
    (row,) = outcomes.lapsed_purchases(fact(spark, *rows), products).collect()
    assert (row["customer_id"], row["product_id"], row["last_week"], row["weekly_cases"], row["outcome"]) == ("C1", "X", 9, 4.0, "lost")
    assert (row["price_change"], row["category_change"]) == pytest.approx((9 / 5 - 1, -4.0))
    # Outside the product table all are one category: 34 cases in eight weeks, then 17 in four.
    more = fact(spark, *rows, (14, "C1", "Z", 13, "3.00", "4.00", False))
    (row,) = outcomes.lapsed_purchases(more, products.where("false")).collect()
    assert (row["category_change"], row["outcome"]) == (0.0, "moved")


def test_hold_trigger_replay(spark):
    rows = [(2, "C1", "X", 9, "5.00", "9.00", False), (5, "C1", "X", 9, "5.00", "10.00", False)]
    rows += [(w, "C1", "X", 10, "6.00", "11.00", False) for w in (7, 11, 16)] + [(7, "C2", "X", 10, "6.00", "11.00", False)]
    named = updates(spark, ("X", "beef", "2026-01-01", "5.00"))
    high = index(spark, ("beef", "2026-04-10", 100.0), ("beef", "2026-05-11", 100.0), ("beef", "2026-05-12", 1.0))
    (row,) = outcomes.hold_trigger_replay(fact(spark, *rows), named, high).collect()
    assert (row["elevated"], row["cases"], row["actual_sales"], row["actual_gp"]) == (True, 30, 330.0, 150.0)
    assert (row["planned_sales"], row["planned_gp"], row["gp_change"]) == pytest.approx((100 + 102.5 + 104, 126.5, -23.5))
    (row,) = outcomes.hold_trigger_replay(fact(spark, *rows), named, index(spark, ("beef", "2026-05-11", 100.0))).collect()
    assert (row["elevated"], row["planned_sales"]) == (False, 300.0)
