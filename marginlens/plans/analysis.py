"""Analysis jobs: read the tables in a folder, build the current fact, run one analysis.

Each function takes ``(spark, folder)`` and returns a DataFrame. Most are lazy;
those that use the fact several times, or size their work first, run jobs of their own.
``folder`` holds one Parquet table per name (``txn_lines.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import (
    audit,
    basket,
    bridge,
    catalog,
    copurchase,
    costs,
    crosssell,
    elasticity,
    lever,
    lookalikes,
    outcomes,
    overrides,
    portfolio,
    restatement,
    reviews,
    scenarios,
    scorecards,
    segmentation,
    sensitivity,
    substitutes,
)
from marginlens.operators.versions import current_fact
from marginlens.session import run_folder
from marginlens.sources.schemas import FACT_KEY
from marginlens.sources.tables import read_table


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded sales lines as delivered (repeats and restatements included)."""
    return read_table(spark, folder, "txn_lines")


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The current fact: one row per (week, customer, product), latest version."""
    return current_fact(load_lines(spark, folder))


def load_stored_fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current fact written as a table first, for jobs that use it several times.

    Versions are chosen once, and each use reads only its own columns. ``columns``
    names those to write; without any, all are.
    """
    fact = load_fact(spark, folder).select(*(columns or "*"))
    path = run_folder(spark, "current_fact")
    fact.write.parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


#: What the scorecards and recommendations read of the fact.
SCORECARD_COLUMNS = (
    *overrides.PAIR_KEYS, "week_number", "cases_ordered", "unit_cost", "net_price", "net_sales", "cogs", "gross_profit_dollars"
)


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.weekly_summary(load_fact(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.weekly_trend(load_fact(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.category_performance(load_fact(spark, folder))


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.segment_performance(load_fact(spark, folder))


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.portfolio_kpis(load_fact(spark, folder))


def dataset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.dataset_metadata(load_fact(spark, folder))


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.weekly_rollup(load_fact(spark, folder))


def approx_weekly_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.approx_weekly_distinct(load_lines(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.approx_price_quantiles(load_fact(spark, folder))


def product_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.product_bridge(load_fact(spark, folder))


def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.margin_bridge(load_fact(spark, folder))


def category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.category_bridge(load_fact(spark, folder))


def bridge_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.bridge_waterfall(load_fact(spark, folder))


def below_floor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.below_floor_pairs(load_fact(spark, folder))


def override_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.override_recommendations(load_fact(spark, folder))


def top_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.top_overrides(load_fact(spark, folder))


def override_summary(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.override_summary(overrides.override_recommendations(load_fact(spark, folder)))


def override_impact_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.override_impact_by_segment(overrides.override_recommendations(load_fact(spark, folder)))


def override_impact_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return overrides.override_impact_by_category(overrides.override_recommendations(load_fact(spark, folder)))


def price_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.price_sensitivity(load_fact(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.price_change_events(load_fact(spark, folder))


def segment_elasticity_fit(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.segment_elasticity_fit(load_fact(spark, folder))


def recommendations_with_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return sensitivity.recommendations_with_sensitivity(load_stored_fact(spark, folder, *SCORECARD_COLUMNS))


def lever_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return lever.lever_period_stats(load_fact(spark, folder))


def lever_customer_impact(spark: SparkSession, folder: str) -> DataFrame:
    return lever.lever_customer_impact(load_fact(spark, folder))


def lever_category_impact(spark: SparkSession, folder: str) -> DataFrame:
    return lever.lever_category_impact(load_fact(spark, folder))


def most_eroded_customers(spark: SparkSession, folder: str) -> DataFrame:
    return lever.most_eroded_customers(lever.lever_customer_impact(load_fact(spark, folder)))


def cost_change_point(spark: SparkSession, folder: str) -> DataFrame:
    return lever.cost_change_point(load_fact(spark, folder))


def scenario_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_baseline(load_fact(spark, folder))


def scenario_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_pass_through(load_fact(spark, folder))


def scenario_targeted(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_targeted(load_fact(spark, folder))


def scenario_hold(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_hold(load_fact(spark, folder))


def scenario_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return scenarios.scenario_comparison(load_fact(spark, folder))


def audit_negative_margin(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_negative_margin(load_fact(spark, folder))


def audit_below_cost(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_below_cost(load_fact(spark, folder))


def audit_high_margin(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_high_margin(load_fact(spark, folder))


def audit_overrides(spark: SparkSession, folder: str) -> DataFrame:
    columns = (*audit.KEY, "net_price", "override_price", "has_override")
    return audit.audit_overrides(load_stored_fact(spark, folder, *columns))


def audit_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_price_variance(load_fact(spark, folder))


def audit_stale_prices(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_stale_prices(load_fact(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.integrity_audit(load_fact(spark, folder))


def audit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_scorecard(load_fact(spark, folder))


def audit_duplicate_prices(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_duplicate_prices(load_lines(spark, folder))


def audit_cost_refresh_lag(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_cost_refresh_lag(
        read_table(spark, folder, "cost_updates"), read_table(spark, folder, "commodity_index")
    )


def customer_basket(spark: SparkSession, folder: str) -> DataFrame:
    return basket.customer_basket(load_fact(spark, folder))


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return basket.category_mix(load_fact(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return basket.top_categories(load_fact(spark, folder))


def commodity_share(spark: SparkSession, folder: str) -> DataFrame:
    return basket.commodity_share(load_fact(spark, folder))


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return basket.basket_summary(load_fact(spark, folder))


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.customer_scorecard(load_stored_fact(spark, folder, *SCORECARD_COLUMNS))


def category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.category_scorecard(load_stored_fact(spark, folder, *SCORECARD_COLUMNS))


def classify_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.classify_category(
        read_table(spark, folder, "product_master"), read_table(spark, folder, "category_rules")
    )


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.customer_clusters(load_fact(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.volume_forecast(load_fact(spark, folder))


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase.co_purchase_pairs(load_fact(spark, folder))


def cross_sell_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per customer; the purchases and the product pairs are stored first, as both are read twice."""
    fact = load_stored_fact(spark, folder, *FACT_KEY)
    path = run_folder(spark, "co_purchase_pairs")
    copurchase.co_purchase_pairs(fact).write.parquet(path)
    return crosssell.cross_sell_candidates(fact, spark.read.parquet(path))


def week_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return restatement.week_close_restatement(load_lines(spark, folder))


def cost_basis_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return costs.cost_basis_reconciliation(load_fact(spark, folder), read_table(spark, folder, "cost_updates"))


def cost_recovery_scan(spark: SparkSession, folder: str) -> DataFrame:
    return costs.cost_recovery_scan(
        load_fact(spark, folder), read_table(spark, folder, "cost_updates"), read_table(spark, folder, "commodity_index")
    )


def peer_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.peer_price_gaps(load_fact(spark, folder), read_table(spark, folder, "customer_master"))


def override_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.override_expiry(load_fact(spark, folder))


def volume_response_watch(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.volume_response_watch(load_fact(spark, folder), read_table(spark, folder, "customer_master"))


def pair_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return elasticity.pair_elasticity(load_fact(spark, folder), read_table(spark, folder, "product_master"))


def substitute_products(spark: SparkSession, folder: str) -> DataFrame:
    return substitutes.substitute_products(load_fact(spark, folder), read_table(spark, folder, "product_master"))


def catalog_lookalike_groups(spark: SparkSession, folder: str) -> DataFrame:
    return lookalikes.lookalike_groups(read_table(spark, folder, "price_sheet"))


def volume_loss_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.volume_loss_backtest(load_fact(spark, folder), read_table(spark, folder, "customer_master"))


def lapsed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.lapsed_purchases(load_fact(spark, folder), read_table(spark, folder, "product_master"))


def hold_trigger_replay(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.hold_trigger_replay(
        load_fact(spark, folder), read_table(spark, folder, "cost_updates"), read_table(spark, folder, "commodity_index")
    )
