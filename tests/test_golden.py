"""Golden values on the 12-line fixture: every risk tier, reason and coded audit check."""

from __future__ import annotations

import pytest

from marginlens.operators import audit, scenarios, sensitivity
from tests.fixtures import golden


@pytest.fixture(scope="module")
def fact(spark):
    return golden(spark)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_price_sensitivity(fact):
    rows = {(r.customer_id, r.product_id): r for r in sensitivity.price_sensitivity(fact).collect()}
    assert set(rows) == {("C1", "X"), ("C2", "Y")}
    x = rows[("C1", "X")]
    assert (x.price_vol_corr, x.elasticity_proxy, x.p_value, x.sensitivity_label) == (-0.951, 0.846, 0.2005, "High")
    y = rows[("C2", "Y")]
    assert (y.price_vol_corr, y.elasticity_proxy, y.p_value, y.sensitivity_label) == (None, 0.0, None, "Low")


def test_scenarios(fact):
    b = scenarios.scenario_baseline(fact).collect()[0]
    assert (b.base_sales, b.base_cogs, b.base_gp, b.base_cases) == (257.0, 234.0, 23.0, 26)
    rows = by(scenarios.scenario_comparison(fact).collect(), "scenario")
    assert rows[scenarios.NAME_A].gp_vs_baseline == 8.28
    assert rows[scenarios.NAME_B].gp_vs_baseline == 7.63
    assert rows[scenarios.NAME_C].gp_vs_baseline == 0.69


def test_uniform_rates_equal_pass_through(fact):
    rates = [(s, 0.04, -0.06) for s in ("Healthcare", "K-12 Education")]
    a = scenarios.scenario_pass_through(fact).collect()[0]
    b = scenarios.scenario_targeted(fact, rates).collect()[0]
    for c in ("projected_sales", "projected_cogs", "projected_gp", "projected_gp_pct", "projected_volume", "gp_vs_baseline"):
        assert a[c] == pytest.approx(b[c], abs=0.01)


def test_audits(fact):
    assert audit.audit_negative_margin(fact).count() == 1
    below = audit.audit_below_cost(fact).collect()
    assert len(below) == 1 and float(below[0].gross_profit_dollars) == -2.5
    assert audit.audit_high_margin(fact).count() == 1
    assert audit.audit_overrides(fact).count() == 2
    assert [r.product_id for r in audit.audit_price_variance(fact).collect()] == ["Y"]
    assert [r.product_id for r in audit.audit_stale_prices(fact).collect()] == ["Y"]
    checks = by(audit.integrity_audit(fact).collect(), "check")
    assert {k: v["count"] for k, v in checks.items()} == {
        "negative_margin": 1, "below_cost": 1, "high_margin": 1, "overrides": 2, "price_variance": 1, "stale_prices": 1,
    }
    assert "2.50" in checks["below_cost"].detail
    card = audit.audit_scorecard(fact).collect()[0]
    assert (card.checks_total, card.checks_passed, card.warnings, card.criticals, card.lines_scanned) == (6, 2, 2, 2, 12)
