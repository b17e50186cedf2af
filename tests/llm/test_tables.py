"""Dialogues, mixing and licences on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marginlens.llm.dialogues import rotate_perspectives
from marginlens.llm.license_templates import NOTICES, license_templates
from marginlens.llm.licenses import scan_licenses
from marginlens.llm.mixing import mix_to_weights
from tests.llm.rows import documents, empty

TURNS = "conv_id long, turn long, role string, text string, part string"


def test_every_speaker_is_the_assistant_once(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "ana", "Hi é", ""), (1, 2, "bo", None, ""), (1, 3, "ana", "Bye", ""),
        (1, 3, "ana", "Bye", ""), (2, 0, None, "who?", ""), (2, None, "cy", "late", ""), (None, 1, "ana", "lost", ""),
        (3, 64, "ana", "part two", ""), (3, 1, "ana", "part one", ""),
    ]
    found = {(r["conv_id"], r["part"], r["assistant"]): r for r in rotate_perspectives(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(1, 0, "ana"), (1, 0, "bo"), (2, 0, "cy"), (3, 0, "ana")}
    assert found[2, 0, "cy"]["text"] == "<|user|>unknown: who?<|end|>\n<|assistant|>late<|end|>\n"
    ana = found[1, 0, "ana"]
    assert ana["text"] == (
        "<|system|>Be kind.<|end|>\n<|assistant|>Hi é<|end|>\n<|user|>bo: <|end|>\n<|assistant|>Bye<|end|>\n"
    )
    learned = [ana["text"][m["start"] : m["end"]] for m in ana["mask"]]
    assert learned == ["Hi é<|end|>\n", "Bye<|end|>\n"] and ana["n_turns"] == 4
    assert rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0


def test_long_dialogues_keep_their_context(spark):
    # Chat turns made up for the test.
    said = [("system", "Be kind."), ("cy", "Hello")] + [(("ana", "bo")[i % 2], f"turn {i}") for i in range(98)]
    turns = spark.createDataFrame([(1, 1000 * i, role, text, "") for i, (role, text) in enumerate(said)], TURNS)
    whole = {r["assistant"]: r for r in rotate_perspectives(turns).collect()}
    assert set(whole) == {"ana", "bo", "cy"} and {r["n_turns"] for r in whole.values()} == {100}
    parts = rotate_perspectives(turns, part_size=2000, context_turns=3).orderBy("part").collect()
    numbers = {r["part"] for r in parts}
    assert len(numbers) > 2 and {(r["part"], r["assistant"]) for r in parts} == {(p, a) for p in numbers for a in whole}
    for name, one in whole.items():
        own = [r for r in parts if r["assistant"] == name]
        assert sum(r["n_turns"] for r in own) == 100
        assert [r["text"][m["start"] : m["end"]] for r in own for m in r["mask"]] == [one["text"][m["start"] : m["end"]] for m in one["mask"]]
        lines, at = one["text"].splitlines(), 0
        for r in own:
            context = [lines[0], *lines[at - 3 : at]] if at else []
            assert r["text"].splitlines() == context + lines[at : at + r["n_turns"]]
            at += r["n_turns"]


def filled(budget, nodes):
    """Shares of siblings (weight, capacity) found by raising a common level in small steps of bisection."""
    lo, hi = 0.0, 1e12
    for _ in range(200):
        level = (lo + hi) / 2
        lo, hi = (level, hi) if sum(min(c, level * w) for w, c in nodes) < budget else (lo, level)
    return [min(c, hi * w) for w, c in nodes]


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5, 9.0])
def test_mix_meets_the_budget_of_each_leaf(spark, share):
    rng = random.Random(2)
    rows = [(i, rng.choice("aab"), rng.choice(["x", "y", "y", None]), rng.randint(0, 40), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, low string, n long, Epoch string")
    weights = {"a": 1.0, "b": 3.0, "a/x": 5.0, "b/y": 0.5}
    mix = mix_to_weights(docs, {"top": F.col("top"), "low": F.col("low")}, weights, F.col("n"), share, max_epochs=3, seed=1)
    rows_out = mix.collect()
    assert mix.columns == ["doc_id", "top", "low", "n", "epoch"]
    have, got, uses = Counter(), Counter(), defaultdict(set)
    for _, top, low, n, _ in rows:
        have[top, low or ""] += n
    for r in rows_out:
        got[r["top"], r["low"] or ""] += r["n"]
        assert r["epoch"] not in uses[r["doc_id"]]
        uses[r["doc_id"]].add(r["epoch"])
    tops = [(weights[t], 3 * sum(v for (a, _), v in have.items() if a == t)) for t in "ab"]
    for top, budget in zip("ab", filled(share * sum(have.values()), tops)):
        leaves = sorted(k for k in have if k[0] == top)
        for leaf, target in zip(leaves, filled(budget, [(weights.get("/".join(k), 1.0), 3 * have[k]) for k in leaves])):
            assert target - 1 <= got[leaf] <= target + 40
    assert all(e == set(range(len(e))) for e in uses.values())


def test_mix_of_odd_tables(spark):
    levels = {"lang": F.col("lang")}
    assert mix_to_weights(empty(spark), levels, {}, F.col("n_chars")).count() == 0
    docs = documents(spark, ["aaaa", None, ""], ["en", None, "de"])
    assert [r["doc_id"] for r in mix_to_weights(docs, levels, {}, F.col("n_chars")).collect()] == [0]
    assert mix_to_weights(docs, levels, {"en": 0.0}, F.col("n_chars")).count() == 0


def test_licences_are_found_and_inherited(spark):
    text = {"own": "code\nmore code\n# " + NOTICES["MIT"] + "\nrest", "none": "the licence of this work is a matter of taste"}
    rows = [
        ("repo/LICENSE", NOTICES["Apache-2.0"]), ("repo/a.py", text["own"]), ("repo/b.py", text["none"]),
        ("repo/lib/deep/c.py", "x"), ("repo/lib/license.txt", "Intro\n" + NOTICES["GPL-3.0"].lower()), ("repo/lib/d.py", None),
        ("repository/e.py", ""), ("f.py", "y"), (None, NOTICES["MIT"]), (None, "z"), ("repo/lib/d.py", None),
        ("repo/sub/LICENSE", "all rights reserved by nobody in particular"), ("repo/sub/g.py", "w " * 100_000),
        ("repo/sub/own/h.py", "v"), ("repo/app/NOTICE", "This product includes work of others."), ("repo/app/i.py", "u"),
    ]
    files = spark.createDataFrame([(*r, "clash") for r in rows], "path string, text string, License string")
    found = Counter((r["path"], r["own_license"], r["license"], r["inherited_from"]) for r in scan_licenses(files).collect())
    assert found == Counter({
        ("repo/LICENSE", "Apache-2.0", "Apache-2.0", None): 1,
        ("repo/a.py", "MIT", "MIT", None): 1,
        ("repo/b.py", None, "Apache-2.0", "repo"): 1,
        ("repo/lib/deep/c.py", None, "GPL-3.0", "repo/lib"): 1,
        ("repo/lib/license.txt", "GPL-3.0", "GPL-3.0", None): 1,
        ("repo/lib/d.py", None, "GPL-3.0", "repo/lib"): 2,
        ("repository/e.py", None, None, None): 1,
        ("f.py", None, None, None): 1,
        (None, "MIT", "MIT", None): 1,
        (None, None, None, None): 1,
        ("repo/sub/LICENSE", None, None, "repo/sub"): 1,
        ("repo/sub/g.py", None, None, "repo/sub"): 1,
        ("repo/sub/own/h.py", None, None, "repo/sub"): 1,
        ("repo/app/NOTICE", None, "Apache-2.0", "repo"): 1,
        ("repo/app/i.py", None, "Apache-2.0", "repo"): 1,
    })
    assert scan_licenses(files.limit(0)).count() == 0
    assert {r["license"] for r in scan_licenses(files, templates={}).collect()} == {None}


def commented(text, sign):
    return "".join(f"{sign} {line}".rstrip() + "\n" for line in text.splitlines())


def test_licences_in_common_wordings(spark):
    full = {name: max(texts, key=len) for name, texts in license_templates().items()}
    apache = full["Apache-2.0"].split("file format. We also recommend")[0]
    header = full["Apache-2.0"][full["Apache-2.0"].index("   Licensed under the Apache"):]
    gpl = full["GPL-2.0"][full["GPL-2.0"].index("    This program is free"):].split("Also add")[0]
    lesser = full["LGPL-2.1"][full["LGPL-2.1"].index("    This library is free"):].split("Also add")[0]
    mpl = full["MPL-2.0"][full["MPL-2.0"].index("  This Source Code Form is subject"):].split("If it is not")[0]
    expected = [
        *[(f"{name}/LICENSE", "Copyright 2021 Some Body\n\n" + text, name) for name, text in full.items() if len(text) > 600],
        ("mit/LICENSE", full["MIT"].split("THE SOFTWARE IS")[0], "MIT"),
        ("apache/LICENSE", apache[:1500], "Apache-2.0"),
        ("gpl/COPYING", full["GPL-3.0"][:1500], "GPL-3.0"),
        ("bsd/LICENSE", full["BSD-3-Clause"][:300], "BSD-3-Clause"),
        ("a.py", commented("Copyright 2021 Some Body\n\n" + header, "#") + "import os\nprint(os.name)\n", "Apache-2.0"),
        ("b.c", "/*\n" + commented("frob.c - turns knobs\n\n" + gpl, " *") + " */\nint main() { return 0; }\n", "GPL-2.0"),
        ("c.c", "/*\n" + commented(lesser, " *") + " */\nint knob;\n", "LGPL-2.1"),
        ("d.js", commented(mpl, "//") + "let knob = 1;\n", "MPL-2.0"),
        ("e.rs", "// SPDX-License-Identifier: MIT\nfn main() {}\n", "MIT"),
        ("f.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint knob;\n", "GPL-2.0"),
        ("g.rs", "// SPDX-License-Identifier: Unheard-Of-1.0\n", None),
        ("h.txt", "This is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("i.txt", "mit\n29 June 2007\nVersion 2.0\nall rights reserved, no licence is granted", None),
    ]
    files = spark.createDataFrame([e[:2] for e in expected], "path string, text string")
    found = {r["path"]: r["own_license"] for r in scan_licenses(files).collect()}
    assert found == {path: name for path, _, name in expected}
