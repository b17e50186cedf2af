"""Lookalike products against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import pytest

from marginlens.functions.links import connected
from marginlens.operators.lookalikes import lookalike_groups
from marginlens.plans import analysis
from marginlens.sources.tables import read_table

SHEET = "source_row long, supplier_item long, description string, brand string, unit_of_measure string, base_cost decimal(18,2)"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows):
    """source_row to group, size and spread; rows are (source_row, item, description, brand, unit, cost)."""
    kept = {}
    for r in sorted(rows):
        if r[5] is not None:
            kept.setdefault((r[1], r[2]), r)
    items = [(*r, re.sub(" +", " ", r[2]).strip(" ").upper()) for r in kept.values()]
    group = {r[0]: r[0] for r in items}
    for a in items:
        for b in items:
            if a[0] < b[0] and a[3:5] == b[3:5] and abs(len(a[6]) - len(b[6])) <= 2 and group[a[0]] != group[b[0]] and edits(a[6], b[6]) <= 2:
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    costs = {}
    for r in items:
        costs.setdefault(group[r[0]], []).append(float(r[5]))
    return {r[0]: (g := group[r[0]], len(c := costs[g]), max(c) / min(c) - 1 if min(c) else None) for r in items}


def check(found, rows):
    expected = all_pairs(rows)
    found = {r["source_row"]: (r["group_id"], r["group_size"], r["cost_spread"]) for r in found.collect()}
    assert found.keys() == expected.keys()
    for k, (group, size, spread) in expected.items():
        assert found[k][:2] == (group, size)
        assert found[k][2] == (None if spread is None else pytest.approx(spread))
    return expected


@pytest.mark.parametrize("seed", range(4))
def test_every_pair_within_two_edits_is_found(spark, seed):
    draw = random.Random(seed)

    def respelt(text):
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "x", "é", "  ", "🙂"]) + text[at + draw.randint(0, 1) :]
        return text

    bases = ["".join(draw.choices("abc é", k=draw.choice([0, 1, 2, 3, 5, 8, 13, 40]))) for _ in range(25)]
    texts = [respelt(draw.choice(bases)) for _ in range(220)]
    rows = [
        (i, draw.randrange(150), t, draw.choice("BB2"), "CS", draw.choice([None, Decimal("0.00"), Decimal("4.00"), Decimal("5.00")] + [Decimal("8.00")] * 9))
        for i, t in enumerate(texts)
    ]
    expected = check(lookalike_groups(spark.createDataFrame(rows, SHEET)), rows)
    assert max(size for _, size, _ in expected.values()) > 3


def test_the_price_sheet(spark, odd):
    sheet = read_table(spark, odd, "price_sheet")
    rows = sheet.select("source_row", "supplier_item", "description", "brand", "unit_of_measure", "base_cost").collect()
    check(analysis.catalog_lookalike_groups(spark, odd), [tuple(r) for r in rows])


def test_long_chains_are_one_group(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(200, 150), (150, 300)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {**{i: 1 for i in range(1, 71)}, 150: 150, 200: 150, 300: 150}
    assert connected(spark.createDataFrame([], "x long, y long")).count() == 0
