"""Edge cases: thresholds, empty input, NULL keys, text matching, CSV round trips, plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginlens.operators import audit, catalog, scenarios, sensitivity
from marginlens.config import Period
from marginlens.operators.versions import current_fact
from marginlens.sources import csv as csv_io
from marginlens.sources.schemas import TXN_LINES
from tests.fixtures import golden, line


def fact_of(spark, rows):
    return spark.createDataFrame([line(*r) for r in rows], TXN_LINES)


def test_sensitivity_needs_four_lines_and_a_moving_price(spark):
    three = [(w, "C1", "X", 10 + w, "8.00", p, False) for w, p in ((1, "10.00"), (2, "11.00"), (3, "12.00"))]
    flat = [(w, "C2", "X", 10 + w, "8.00", "10.00", False) for w in (1, 2, 3, 4, 5)]
    # One cent apart on every line: the std is below one cent.
    tiny = [(w, "C1", "Y", 5, "4.00", p, False) for w, p in ((1, "5.00"), (2, "5.01"), (3, "5.00"), (4, "5.01"))]
    assert sensitivity.price_sensitivity(fact_of(spark, three + flat + tiny)).count() == 0


def test_small_mean_price_change_gives_zero_elasticity(spark):
    rows = [(w, "C1", "X", c, "8.00", p, False) for w, c, p in ((1, 10, "10.00"), (2, 12, "10.50"), (3, 9, "10.00"), (4, 11, "10.50"), (5, 10, "10.00"))]
    r = sensitivity.price_sensitivity(fact_of(spark, rows)).first()
    # Changes +5%, -4.76%, +5%, -4.76%: mean 0.0012 > 0.001, so the ratio is used;
    # dropping the last line leaves a mean change of 0.0175.
    assert r.elasticity_proxy != 0
    rows2 = [(w, "C1", "X", c, "8.00", p, False) for w, c, p in ((1, 10, "10.00"), (2, 12, "10.01"), (3, 9, "10.00"), (4, 11, "10.01"), (5, 10, "10.00"))]
    assert sensitivity.price_sensitivity(fact_of(spark, rows2)).count() == 0
    rows3 = [(w, "C1", "X", c, "8.00", p, False) for w, c, p in ((1, 10, "10.00"), (2, 12, "10.20"), (3, 9, "10.00"), (4, 11, "10.20"), (5, 10, "10.00"))]
    r3 = sensitivity.price_sensitivity(fact_of(spark, rows3)).first()
    assert r3.elasticity_proxy == 0.0


def test_margins_exactly_zero_or_half_are_not_flagged(spark):
    rows = [(1, "C1", "Y", 1, "5.00", "5.00", False), (1, "C2", "Y", 1, "5.00", "10.00", False)]
    df = fact_of(spark, rows)
    assert audit.audit_negative_margin(df).count() == 0
    assert audit.audit_high_margin(df).count() == 0


def test_clean_data_reports_only_stale_prices(spark):
    rows = [(w, "C1", "Y", 4, "4.00", "5.00", False) for w in (9, 10, 11)]
    checks = audit.integrity_audit(fact_of(spark, rows)).collect()
    assert [(c.check, c["count"]) for c in checks] == [("stale_prices", 1)]
    rows = [(w, "C1", "Y", 4, "4.00", p, False) for w, p in ((9, "5.00"), (10, "5.50"))]
    checks = audit.integrity_audit(fact_of(spark, rows)).collect()
    assert [(c.check, c["count"]) for c in checks] == [("stale_prices", 0)]


def test_stale_threshold_is_exact_in_cents(spark):
    # Prices 5.00 and 5.01*: std exactly 0.00707 (< 0.01) is stale; 5.00/5.02 has std 0.01414.
    a = [(9, "C1", "Y", 1, "4.00", "5.00", False), (10, "C1", "Y", 1, "4.00", "5.01", False)]
    assert audit.audit_stale_prices(fact_of(spark, a)).count() == 1
    # Four lines 5.00, 5.00, 5.02, 5.02: sample variance 0.000133.. > 0.0001.
    b = [(w, "C1", "Y", 1, "4.00", p, False) for w, p in ((9, "5.00"), (10, "5.00"), (11, "5.02"), (12, "5.02"))]
    assert audit.audit_stale_prices(fact_of(spark, b)).count() == 0


def test_segment_without_rate_stays_in_baseline_only(spark):
    df = golden(spark)
    only_c1 = [("Healthcare", 0.035, -0.02)]
    b = scenarios.scenario_targeted(df, only_c1).first()
    base = scenarios.scenario_baseline(df).first()
    c1 = df.filter((F.col("customer_id") == "C1") & F.col("is_commodity") & (F.col("week_number") >= 13))
    rev = sum(float(r.net_price) * r.cases_ordered for r in c1.collect())
    assert b.projected_sales == round(rev * 1.035 * 0.98, 2)
    assert b.gp_vs_baseline == pytest.approx(b.projected_gp - base.base_gp, abs=0.01)


def test_keyword_rules_match_inside_words_and_in_order(spark):
    rules = spark.createDataFrame(
        [(1, "CREAM", "Dairy"), (2, "ICE CREAM", "Frozen Desserts"), (3, "PEAR", "Canned Fruit"), (4, "Jalapeño", "Condiments")],
        "position int, keyword string, category string",
    )
    products = spark.createDataFrame(
        [("P1", "SPEAR MINT"), ("P2", "ice cream cup"), ("P3", "NAPKIN"), ("P4", "SAUCE JALAPEÑO"), ("P5", None)],
        "product_id string, description string",
    )
    got = {r.product_id: r.category for r in catalog.with_rule_category(products, rules).collect()}
    assert got == {"P1": "Canned Fruit", "P2": "Dairy", "P3": "Other", "P4": "Condiments", "P5": "Other"}


def test_product_id_keeps_long_item_numbers(spark):
    df = spark.createDataFrame([(1234,), (12345678,)], "n long")
    assert [r[0] for r in df.select(catalog.product_id_for(F.col("n"))).collect()] == ["SKU-0001234", "SKU-12345678"]


def test_customer_ids_run_across_segments(spark):
    policies = spark.createDataFrame(
        [(2, "Senior Living", "SL", 1.0, 1.0, 0.2, 0.5), (1, "Healthcare", "HC", 2.0, 0.5, 0.21, 0.7)],
        "position int, segment string, prefix string, volume_multiplier double, price_sensitivity double, gp_target double, basket_breadth double",
    )
    # Made-up accounts for the test, including padded, lower-case, unknown and missing segments.
    accounts = spark.createDataFrame(
        [
            (5, "A", " senior living ", 1.5, 2.0, "Local", None, Decimal("1.00")),
            (3, "B", "Healthcare", 1.0, 1.0, "Local", "A", Decimal("1.00")),
            (9, "C", "HEALTHCARE", 1.0, 1.0, "Local", "B", Decimal("1.00")),
            (4, "D", "Hospitality", 1.0, 1.0, "Local", "B", Decimal("1.00")),
            (6, "E", None, 1.0, 1.0, "Local", "B", Decimal("1.00")),
        ],
        "source_row long, customer_name string, segment string, volume_factor double, sensitivity_factor double, "
        "account_tier string, credit_rating string, annual_revenue_est decimal(18,2)",
    )
    got = {r.source_row: (r.customer_id, r.segment, r.volume_multiplier) for r in catalog.customer_dimension(accounts, policies).collect()}
    assert got == {3: ("HC-1001", "Healthcare", 2.0), 9: ("HC-1002", "Healthcare", 2.0), 5: ("SL-1003", "Senior Living", 1.5)}
    # Tiny buckets force several offsets without changing the ids.
    matched, _ = catalog.match_segments(accounts, policies)
    seq = {r.source_row: r._seq for r in catalog.global_sequence(matched, "_position", "source_row", bucket_rows=2).collect()}
    assert seq == {3: 1, 9: 2, 5: 3}


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up lines whose text holds commas, quotes, inch marks, padding and accents.
    rows = [
        line(1, "C1", "X", 3, "8.00", "10.00", True, name='  Café "Uno", 12" '),
        line(2, "C2", "Y", 4, "4.00", "5.00", False, segment=None, category=None, name=""),
    ]
    df = spark.createDataFrame(rows, TXN_LINES).withColumn("description", F.lit('BOX, 10" "SPECIAL"\tTRAY  '))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, TXN_LINES)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p).read() for p in __import__("glob").glob(path + "/*.csv"))
    assert "True" in text and "False" in text


def test_versions_pick_latest_then_most_cases_then_largest_sales(spark):
    t0, t1 = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    rows = [
        line(3, "C1", "X", 5, "8.00", "10.00", False, loaded=t0),
        line(3, "C1", "X", 4, "8.00", "10.00", False, loaded=t1),
        line(3, "C1", "X", 6, "8.00", "10.00", False, loaded=t1),
        line(3, "C1", "X", 6, "8.00", "10.00", False, loaded=t1),
    ]
    got = current_fact(spark.createDataFrame(rows, TXN_LINES)).collect()
    assert len(got) == 1 and got[0].cases_ordered == 6 and got[0].loaded_at == t1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    from marginlens.plans import analysis as A

    for name in ("weekly_summary", "override_recommendations", "price_sensitivity", "margin_bridge", "integrity_audit"):
        plan = _plan(getattr(A, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    ws = _plan(A.weekly_summary(spark, sf001))
    assert "description" not in ws and "customer_name" not in ws
    recs = _plan(A.override_recommendations(spark, sf001))
    assert "PushedFilters: [IsNotNull(week_number), GreaterThanOrEqual(week_number,13)]" in recs
