"""Keyword category rules against a brute-force match."""

from __future__ import annotations

from marginlens.operators.catalog import with_rule_category

RULES = [
    (1, "ham", "Pork"),
    (2, "chicken", "Poultry"),
    (3, "hamburger", "Beef"),
    (4, "CHEESE", "Dairy"),
    (5, "tomato", "Produce"),
    (6, "a-very-long-keyword-indeed", "Other Long"),
]
TEXTS = [
    ("p1", "Chicken breast"),
    ("p2", "Hamburger patty"),        # "ham" (position 1) hides "hamburger"
    ("p3", "shamrock cookies"),       # a match inside a word counts
    ("p4", "Cheese and tomato"),      # two rules match; the lower position wins
    ("p5", "paper towels"),           # no rule matches
    ("p6", None),                     # no text
    ("p7", "Chicken breast"),         # a repeated text
    ("p8", "tom"),                    # shorter than every keyword it starts
]


def brute_force(text):
    if text is None:
        return "Other"
    hits = [(pos, cat) for pos, kw, cat in RULES if kw.upper() in text.upper()]
    return min(hits)[1] if hits else "Other"


def test_rule_category(spark):
    rules = spark.createDataFrame(RULES, "position int, keyword string, category string")
    df = spark.createDataFrame(TEXTS, "product_id string, description string")
    got = dict(
        (r.product_id, r.category)
        for r in with_rule_category(df, rules).collect()
    )
    assert got == {pid: brute_force(text) for pid, text in TEXTS}
