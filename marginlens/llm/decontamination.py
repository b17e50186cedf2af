"""Finding passages of benchmark items in documents.

All windows of the benchmark's questions and answers go into one Aho-Corasick
automaton over word numbers. Each document is normalised and scanned once; the
word positions of the hits lead back to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.corpus import add_columns, stored, without

#: Words of a window. An item with fewer words is one window.
WINDOW_WORDS = 13
#: Benchmark words that one automaton holds (about 500 bytes each in every task).
AUTOMATON_WORDS = 400_000

#: Upper case to lower case, and every other ASCII character but digits and lower case to a space.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class WindowScanner:
    """The automaton over the windows of ``items`` (pairs of id and text)."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> None:
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in windows.items():
            self.automaton.add_word(key, (len(key), owners))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def scan(self, text: str | None) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Number of words, the items found, and the ranges of words they cover."""
        words = words_of(text)
        found: set[str] = set()
        ranges: list[tuple[int, int]] = []
        if self.empty or not words:
            return len(words), found, ranges
        for last, (length, owners) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            found |= owners
            first = last + 1 - length
            while ranges and first <= ranges[-1][1]:
                first = min(first, ranges.pop()[0])
            ranges.append((first, last + 1))
        return len(words), found, ranges


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``text`` of ranges of its words."""
    at = [m.span() for m in WORD.finditer(text)]
    return [(at[a][0], at[b - 1][1]) for a, b in ranges]


def item_groups(benchmark: DataFrame, words: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in groups of about ``words`` words, fetched one group at a time; at least one group."""
    group, size, any_yet = [], 0, False
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    for item, text in rows.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        group.append((item, text))
        size += len(words_of(text))
        if size >= words:
            yield group
            group, size, any_yet = [], 0, True
    if group or not any_yet:
        yield group


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``hit_items`` and ``hit_spans``.

    ``hit_items`` holds the ids of the items with a window in the text, sorted as
    strings, ``hit_spans`` the matching parts of the text as character offsets (end
    exclusive), ``n_hit`` the number of words inside them. Texts are lower-cased
    (A-Z) and split at every ASCII character but letters and digits.

    A null or empty text has no words and no hits; items without id or text take
    no part; items that share an id count as one; repeated documents are judged
    each for itself. Columns of ``docs`` with the names of added ones are replaced.

    A benchmark of more than ``automaton_words`` words is searched in several passes,
    one automaton each, so a task's memory does not grow with the benchmark.
    """
    out, passes = docs, 0
    for group in item_groups(benchmark, automaton_words):
        if passes:  # the next automaton is built only after the last one's tasks have ended
            out = stored(out, "benchmark_passages")
        out = _scanned(out, group, window, passes)
        passes += 1

    def found(kind: str) -> Column:
        return F.array_distinct(F.flatten(F.array(*[F.col(f"_{kind}{k}") for k in range(passes)])))

    added = {
        "n_hit": F.size(found("words")).cast("long"),
        "hit_items": F.array_sort(found("items")),
        "hit_spans": F.array_sort(found("spans")),
    }
    scratch = [f"_{kind}{k}" for k in range(passes) for kind in ("words", "items", "spans")]
    kept = without(out, [*added, *scratch]).columns
    return out.select(*[f"`{c}`" for c in kept], *[c.alias(n) for n, c in added.items()])


def _scanned(docs: DataFrame, items: list[tuple[str, str]], window: int, number: int) -> DataFrame:
    """One pass over the texts with the automaton of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kinds = [f"_{kind}{number}" for kind in ("items", "words", "spans")]

    def start():
        scanner = WindowScanner(shared.value, window)

        def compute(texts: pa.Array) -> dict[str, list]:
            made: dict[str, list] = {name: [] for name in ("n_words", *kinds)}
            for text in texts.to_pylist():
                n, found, ranges = scanner.scan(text)
                spans = original_spans(text, ranges) if ranges else []
                row = (n, list(found), [i for a, b in ranges for i in range(a, b)],
                       [{"start": a, "end": b} for a, b in spans])
                for column, value in zip(made.values(), row):
                    column.append(value)
            return made

        return compute

    added = (f"n_words long, {kinds[0]} array<string>, {kinds[1]} array<int>, "
             f"{kinds[2]} array<struct<start:int,end:int>>")
    return add_columns(docs, "text", added, start)
