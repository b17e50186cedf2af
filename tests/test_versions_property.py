"""The current fact equals a brute-force pick over random loads with repeats, restatements and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.operators.versions import current_fact
from marginlens.sources.schemas import FACT_COLUMNS, TXN_LINES
from tests.fixtures import line

# Made-up loads: few keys, few load times and few case counts, so that versions
# collide on every level of the ordering.
load = st.tuples(
    st.integers(1, 3),                      # week
    st.sampled_from(["C1", "C2"]),          # customer
    st.sampled_from(["X", "Y"]),            # product
    st.integers(1, 3),                      # cases
    st.sampled_from(["8.00", "9.00"]),      # unit cost
    st.sampled_from(["10.00", "10.50"]),    # net price
    st.integers(0, 2),                      # load hour
    st.booleans(),                          # exact repeat of the row
)


def best(rows):
    pick = {}
    for r in rows:
        key = (r[1], r[3], r[6])
        rank = (r[22], r[11], r[17])
        if key not in pick or rank > pick[key][0]:
            pick[key] = (rank, r)
    return pick


@settings(max_examples=25, deadline=None)
@given(st.lists(load, min_size=1, max_size=30))
def test_current_fact_matches_brute_force(spark, loads):
    rows = []
    for week, cust, prod, cases, cost, price, hour, repeat in loads:
        r = line(week, cust, prod, cases, cost, price, False, loaded=dt.datetime(2026, 6, 1, hour))
        rows.append(r)
        if repeat:
            rows.append(r)
    got = current_fact(spark.createDataFrame(rows, TXN_LINES)).collect()
    want = best(rows)
    assert len(got) == len(want)
    for g in got:
        rank, w = want[(g.week_number, g.customer_id, g.product_id)]
        assert (g.loaded_at, g.cases_ordered, g.net_sales) == rank
        # Rows equal on the three version columns may still differ in price; the pick is the
        # higher net price, so the result does not depend on arrival order.
        same_rank = [r for r in rows if (r[1], r[3], r[6]) == (g.week_number, g.customer_id, g.product_id)
                     and (r[22], r[11], r[17]) == rank]
        assert g.net_price == max(r[14] for r in same_rank)
    assert all(isinstance(v, Decimal) for v in (got[0].net_sales, got[0].unit_cost))
    assert list(got[0].asDict()) == FACT_COLUMNS
