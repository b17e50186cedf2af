"""Line history and sketches: past states of the fact, and distinct counts of spans of weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marginlens.operators.history import VALUES, fact_at, line_history
from marginlens.operators.reach import reach_by_period, weekly_sketches
from marginlens.operators.versions import current_fact
from marginlens.plans import builds
from marginlens.sources.schemas import FACT_KEY, TXN_LINES
from marginlens.sources.tables import read_table
from tests.fixtures import line


def test_versions_and_intervals_by_hand(spark):
    day = [dt.datetime(2026, 6, d) for d in range(1, 5)]
    first, second = line(1, "C1", "X", 5, "8.00", "10.00", False, day[0]), line(1, "C1", "X", 7, "8.00", "10.00", False, day[2])
    smaller = line(1, "C1", "X", 6, "8.00", "10.00", False, day[2])
    rows = [second, first, first, smaller, line(2, "C1", "X", 1, "8.00", "10.00", False, day[1])]
    history = line_history(spark.createDataFrame(rows, TXN_LINES)).orderBy(*FACT_KEY, "version")
    assert [(r["week_number"], r["version"], r["valid_from"], r["valid_to"], r["cases_ordered"], r["sales_change"]) for r in history.collect()] == [
        (1, 1, day[0], day[2], 5, None), (1, 2, day[2], None, 7, 20), (2, 1, day[1], None, 1, None),
    ]
    # A load counts from the moment after it.
    states = fact_at(history, [day[0], day[1], day[2], day[3], day[3]]).groupBy("as_of").agg(F.sum("cases_ordered"))
    assert {tuple(r) for r in states.collect()} == {(day[1], 5), (day[2], 6), (day[3], 8)}


def test_past_facts_equal_choosing_versions_for_each_moment(spark, odd):
    lines = read_table(spark, odd, "txn_lines")
    history = builds.line_history_build(spark, odd)
    span = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    moments = [span[0] + (span[1] - span[0]) * i / 4 for i in range(6)]
    found = fact_at(history, moments)
    for moment in moments:
        expected = current_fact(lines.where(F.col("loaded_at") < F.lit(moment))).select(*FACT_KEY, *VALUES[:2])
        state = found.where(F.col("as_of") == F.lit(moment)).select(*FACT_KEY, *VALUES[:2])
        assert state.exceptAll(expected).isEmpty() and expected.exceptAll(state).isEmpty()


def test_spans_of_weeks_within_the_allowed_error(spark, sf001):
    lines = read_table(spark, sf001, "txn_lines")
    found = builds.reach_by_period(spark, sf001).collect()
    weeks = [r[0] for r in lines.select("week_number").distinct().collect()]
    assert len(found) == len(weeks) * (len(weeks) + 1) // 2
    exact = lines.groupBy("week_number").agg(
        F.collect_set("customer_id"), F.collect_set("product_id"), F.collect_set(F.concat_ws("|", "customer_id", "product_id"))
    )
    sets = {r[0]: [set(s) for s in r[1:]] for r in exact.collect()}
    for r in found:
        for i, kind in enumerate(("customers", "products", "pairs")):
            n = len(set().union(*[sets[w][i] for w in weeks if r["first_week"] <= w <= r["last_week"]]))
            assert abs(r[f"approx_{kind}"] - n) <= max(2, 0.05 * n)


def test_a_new_week_leaves_other_sketches_alone(spark):
    rows = [line(w, "C1", p, 1, "8.00", "10.00", False) for w, p in ((1, "X"), (1, "Y"), (3, "Z"))]
    old = weekly_sketches(spark.createDataFrame(rows, TXN_LINES))
    both = old.unionByName(weekly_sketches(spark.createDataFrame([line(4, "C2", "X", 1, "8.00", "10.00", False)], TXN_LINES)))
    assert {tuple(r) for r in reach_by_period(both).collect()} == {
        (1, 1, 1, 2, 2), (1, 3, 1, 3, 3), (1, 4, 2, 3, 4), (3, 3, 1, 1, 1), (3, 4, 2, 2, 2), (4, 4, 1, 1, 1),
    }
    assert reach_by_period(weekly_sketches(spark.createDataFrame([], TXN_LINES))).count() == 0
