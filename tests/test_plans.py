"""Plan shape of every analysis job: JVM-only expressions, no unpartitioned window over lines."""

from __future__ import annotations

import inspect
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginlens.operators.versions import PARTITION_ROWS, latest_per_key
from marginlens.plans import analysis as A

JOBS = sorted(
    name for name, fn in inspect.getmembers(A, inspect.isfunction)
    if fn.__module__ == A.__name__ and not name.startswith("load_") and name != "customer_clusters"
)
REDUCERS = ("HashAggregateExec", "SortAggregateExec", "ObjectHashAggregateExec", "TakeOrderedAndProjectExec", "GlobalLimitExec")


def _tree(nodes, i=0):
    node = nodes[i]
    children, j = [], i + 1
    for _ in range(node.get("num-children", 0)):
        child, j = _tree(nodes, j)
        children.append(child)
    return {"cls": node["class"].rsplit(".", 1)[-1], "node": node, "children": children}, j


def _walk(t):
    yield t
    for c in t["children"]:
        yield from _walk(c)


def _plan(df):
    return _tree(json.loads(df._jdf.queryExecution().sparkPlan().toJSON()))[0]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf001, name):
    tree = _plan(getattr(A, name)(spark, sf001))
    classes = [t["cls"] for t in _walk(tree)]
    assert not any("EvalPython" in c for c in classes), name
    for t in _walk(tree):
        if t["cls"] == "WindowExec" and not t["node"].get("partitionSpec"):
            below = [s["cls"] for s in _walk(t)]
            assert any(r in below for r in REDUCERS), f"{name}: unpartitioned window over unaggregated rows"


def test_old_versions_are_dropped_before_the_shuffle(spark, sf001):
    tree = _plan(A.load_fact(spark, sf001))
    assert [t["cls"] for t in _walk(tree)].count("WindowGroupLimitExec") == 2
    # Before the shuffle nothing is sorted: that would take memory for a whole input partition.
    # The shuffle that old versions no longer reach is that of the analysis that follows.
    planned = A.load_fact(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in planned and "Sort [" not in planned[planned.index("Exchange hashpartitioning(") :]


def test_versions_are_sorted_in_as_many_parts_as_the_session_asks_for(spark):
    # Merged partitions would be sorted whole in one task each.
    latest = latest_per_key(spark.range(1000), ["id"], [F.col("id")])
    assert latest.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_versions_of_a_large_table_are_sorted_in_more_parts(spark):
    # A task's memory would otherwise grow with the table.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) + 2
    latest = latest_per_key(spark.range(parts * PARTITION_ROWS), ["id"], [F.col("id")])
    assert latest.select(F.spark_partition_id()).distinct().count() == parts


@pytest.mark.parametrize("job", ["below_floor_pairs", "price_sensitivity"])
def test_pairs_are_grouped_where_versions_are_chosen(spark, sf001, job):
    # The only shuffle is the one whose partitions are not merged.
    planned = getattr(A, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange ") == planned.count("REPARTITION_BY_NUM") == 1


def test_lines_of_a_customer_and_product_are_shuffled_and_sorted_once(spark, sf001):
    fact = A.load_fact(spark, sf001)
    pair = Window.partitionBy("customer_id", "product_id").orderBy("week_number")
    planned = fact.select(F.lag("net_price").over(pair))._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange ") == 1 and planned.count("Sort [") == 1
