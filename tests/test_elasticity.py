"""Elasticities and substitutes against plain calculations on small tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marginlens.operators.elasticity import pair_elasticity

FACT = "customer_id string, product_id string, week_number int, net_price double, cases_ordered double"


def market(spark, seed, customers=8, weeks=14, noise=0.3, slopes=(-2.0, -1.0)):
    """Made-up weekly lines of products in two categories; cases follow each pair's own elasticity."""
    draw = random.Random(seed)
    products = {f"p{i}": ("fresh", "dry", None)[i % 3 if i < 8 else 0] for i in range(9)}
    rows, truth = [], {}
    for c in range(customers):
        for i, p in enumerate(products):
            slope = truth[f"c{c}", p] = draw.gauss(slopes[i % 2], 0.4)
            for w in range(1, weeks + 1):
                if draw.random() < 0.85:
                    price = draw.choice([8.0, 9.0, 10.0, 11.0])
                    rows.append((f"c{c}", p, w, price, round(100 * price**slope * math.exp(draw.gauss(0, noise)) * 50) + 1.0))
    rows += [("c0", "p0", 40, 0.0, 5.0), ("c0", "p0", 41, 9.0, 0.0), ("new", "p1", 3, 9.0, 4.0), ("new", "lost", 3, 9.0, 4.0)]
    table = spark.createDataFrame(list(products.items()), "product_id string, category string")
    return spark.createDataFrame(rows, FACT), table, rows, products, truth


def moves_of(rows, in_a_row):
    held = defaultdict(list)
    for c, p, w, price, cases in sorted(rows, key=lambda r: r[2]):
        if price > 0 and cases > 0:
            held[c, p].append((w, price, cases))
    for key, lines in held.items():
        for (v, p0, q0), (w, p1, q1) in zip(lines, lines[1:]):
            if w == v + 1 or not in_a_row:
                yield key, w, math.log(p1 / p0), math.log(q1 / q0)


def test_pair_elasticities_by_the_formula(spark):
    fact, table, rows, products, _ = market(spark, 1)
    moves = defaultdict(list)
    for key, _, x, y in moves_of(rows, in_a_row=False):
        moves[key].append((x, y))
    pairs = {(c, p): np.array(moves[c, p]).reshape(-1, 2) for c, p, _, price, cases in rows if price > 0 and cases > 0}
    expected = {}
    for category in ("fresh", "dry", None):
        own = {k: m for k, m in pairs.items() if products.get(k[1]) == category}
        s = {k: (m[:, 0] ** 2).sum() for k, m in own.items()}
        b = {k: (m[:, 0] * m[:, 1]).sum() / s[k] for k, m in own.items() if s[k] > 0}
        S, m, n = sum(s.values()), len(b), sum(len(own[k]) for k in b)
        c = sum(s[k] * b[k] for k in b) / S
        v = sum(((own[k][:, 1] - b[k] * own[k][:, 0]) ** 2).sum() for k in b) / (n - m)
        t = max(0, (sum(s[k] * (b[k] - c) ** 2 for k in b) - (m - 1) * v) / (S - sum(x**2 for x in s.values()) / S))
        for k in own:
            steady = c + (b[k] - c) * t * s[k] / (t * s[k] + v) if k in b else c
            expected[k] = (len(own[k]), b.get(k), c, steady)
    found = {(r[0], r[1]): tuple(r)[2:] for r in pair_elasticity(fact, table).collect()}
    assert found.keys() == expected.keys()
    for k, values in expected.items():
        assert all(a == b if b is None else a == pytest.approx(b, rel=1e-9, abs=1e-9) for a, b in zip(found[k], values))


def test_steadied_elasticities_are_closer_to_the_truth(spark):
    fact, table, _, _, truth = market(spark, 2, customers=40, weeks=5, slopes=(-1.5, -1.5))
    rows = [r for r in pair_elasticity(fact, table).collect() if r["own_elasticity"] is not None and (r[0], r[1]) in truth]
    own, steady = (sum((r[c] - truth[r[0], r[1]]) ** 2 for r in rows) for c in ("own_elasticity", "elasticity"))
    assert len(rows) > 200 and steady < 0.7 * own


def test_too_little_to_tell_pairs_apart(spark):
    rows = [("a", "p", w, price, 10.0 * w) for w, price in ((1, 9.0), (2, 10.0))] + [("b", "p", 1, 9.0, 5.0)]
    table = spark.createDataFrame([("p", "fresh")], "product_id string, category string")
    found = {r["customer_id"]: r for r in pair_elasticity(spark.createDataFrame(rows, FACT), table).collect()}
    slope = math.log(2) / math.log(10 / 9)
    assert found["a"]["elasticity"] == found["b"]["elasticity"] == pytest.approx(slope) and found["b"]["own_elasticity"] is None
    assert pair_elasticity(spark.createDataFrame([], FACT), table).count() == 0
