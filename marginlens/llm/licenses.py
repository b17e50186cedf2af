"""Which licence each file of a source tree is under.

The passages of a file (its lines, paragraphs and comments; a licence file also as a
whole) are compared with licence texts, headers and notices by the cosine of sparse
TF-IDF vectors. A file without a notice
of its own is under the licence of the nearest directory above it that has a
licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.corpus import stored, without
from marginlens.llm.license_templates import license_templates

#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.(txt|md|rst))?$"
#: Such a file also only credits others, so it states a licence only where it names one.
CREDITS = r"(?i)^notice"
MIN_COSINE = 0.7
#: What separates terms; a term keeps inner dots and hyphens as in "2.0" and "by-nc".
BETWEEN_TERMS = r"(?:[^\p{L}\p{N}.-]|[.-]+(?![\p{L}\p{N}]))+"
#: What a passage must mention to be a notice: permission in some form, or the name of a licence.
MENTIONS = (
    r"(?i:licen[sc]|copyright|copying|permi[st]|redistribut|(?:released|distributed|available) under|public domain"
    r"|creative commons|\bcc0?\b|\b[al]?gpl|\bgnu\b|\bbsd\b|apache|mozilla|\bmpl\b)|\bMIT\b"
)
#: Between paragraphs: a line without letters and digits, which may hold comment signs.
BETWEEN_PARAGRAPHS = r"\R(?:[^\p{L}\p{N}\r\n]*+\R)++"
#: Successive comment lines, or a comment between signs.
COMMENTS = r"(?m)(?:^[ \t]*+(?:#|//|;|--|%)[^\r\n]*+(?:\R|\z))++|/\*(?:[^*]++|\*(?!/))*+\*/|<!--(?:[^-]++|-(?!->))*+-->"


def terms(text: str) -> set[str]:
    """The terms of a template, split as Spark splits the passages."""
    return set(re.findall(r"[^\W_]+(?:[.-]+[^\W_]+)*", text.lower()))


def best_notice(passages: Column, templates: dict[str, list[str]], min_cosine: float) -> Column:
    """(shared, cosine, name) of the template that any of the passages matches best, or null if none is close enough.

    A term weighs its inverse document frequency over the licences, the most if it is in none.
    Of the templates that are close enough, the one that shares most with its passage is
    best, so a whole header counts more than one of its lines.
    """
    texts = [(name, terms(text)) for name, wordings in sorted(templates.items()) for text in wordings]
    spread = Counter(t for name in templates for t in set().union(*[v for n, v in texts if n == name]))

    def square(licences: int) -> float:
        return (math.log((1 + len(templates)) / (1 + licences)) + 1) ** 2

    def grouped(words: set[str]) -> Column:
        # Terms of one weight together, so that counting them is enough.
        same: dict[int, list[str]] = {}
        for t in sorted(words):
            same.setdefault(spread[t], []).append(t)
        return F.array(*[F.struct(F.lit(square(n)).alias("weight"), F.array(*map(F.lit, v)).alias("terms")) for n, v in same.items()])

    def total(words: Column, groups: Column, extra: float = 0.0) -> Column:
        return F.aggregate(groups, F.lit(0.0), lambda a, g: a + (g["weight"] - extra) * F.size(F.array_intersect(words, g["terms"])))

    known, foreign = grouped(set(spread)), square(0)
    notices = F.array(*[
        F.struct(F.lit(name).alias("name"), grouped(v).alias("groups"), F.lit(sum(square(spread[t]) for t in v)).alias("square"))
        for name, v in texts if v
    ])

    def measured(words: Column) -> Column:
        return F.struct(words.alias("words"), (foreign * F.size(words) + total(words, known, foreign)).alias("square"))

    def matches(passage: Column) -> Column:
        # Vectors whose squares differ more than this can't be so close.
        near = F.filter(notices, lambda n: (n["square"] >= min_cosine**2 * passage["square"]) & (passage["square"] >= min_cosine**2 * n["square"]))
        shared = F.transform(near, lambda n: F.struct(total(passage["words"], n["groups"]).alias("shared"), n["square"].alias("square"), n["name"].alias("name")))
        return F.transform(shared, lambda n: F.struct(
            n["shared"].alias("shared"), (n["shared"] / F.sqrt(passage["square"] * n["square"])).alias("cosine"), n["name"].alias("name")
        ))

    if all(re.search(MENTIONS, text) for wordings in templates.values() for text in wordings):
        passages = F.filter(passages, lambda p: p.rlike(MENTIONS))
    words = F.transform(passages, lambda p: F.array_remove(F.array_distinct(F.split(F.lower(p), BETWEEN_TERMS)), ""))
    # A single word, such as the German "mit", is no notice.
    found = F.flatten(F.transform(F.transform(F.filter(words, lambda w: F.size(w) > 1), measured), matches))
    return F.array_max(F.filter(found, lambda m: m["cosine"] >= min_cosine))


def passages_of(text: Column, whole: Column) -> Column:
    """Lines, paragraphs, comments and their paragraphs; also the whole text where ``whole`` is true."""
    comments = F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0))
    parts = F.flatten(F.transform(comments, lambda c: F.split(c, BETWEEN_PARAGRAPHS)))
    all_of_it = F.when(whole, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.split(text, r"\R"), F.split(text, BETWEEN_PARAGRAPHS), comments, parts, all_of_it))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` (path, text) without their text, with the licence that applies to each.

    Adds ``own_license`` and ``own_cosine`` (the file's best notice; null if none reaches
    ``min_cosine``), ``license``, and ``inherited_from``, the directory whose licence file
    decides where the file has no notice. The nearest licence file decides even if no
    template matches it; ``license`` is then null, as it is unknown. All of a text is
    compared. ``templates`` gives the wordings of each licence. Of several licence files in
    one directory the closest to its template counts, then the name last in the alphabet.

    Null and empty texts have no notice. A file without a path has no directory and
    inherits nothing. Repeated rows are kept. Columns that are in the way of added
    ones are replaced.
    """
    templates = license_templates() if templates is None else templates
    added = ["own_license", "own_cosine", "license", "inherited_from"]
    name = F.element_at(F.split("path", "/"), -1)
    states = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    text = F.coalesce("text", F.lit(""))
    nothing = F.lit(None).cast("struct<shared:double,cosine:double,name:string>")
    own = best_notice(passages_of(text, states), templates, min_cosine) if templates else nothing
    keep = without(files, [*added, "text"]).columns
    judged = files.withColumn("_own", own).select(
        *[f"`{c}`" for c in keep],
        F.col("_own.name").alias("own_license"),
        F.col("_own.cosine").alias("own_cosine"),
        (states & (F.col("_own").isNotNull() | ~name.rlike(CREDITS))).alias("_states"),
        # "" is the root; a null path has no directory.
        F.regexp_replace("path", r"/?[^/]*$", "").alias("_directory"),
    )
    judged = stored(judged, "file_notices")  # without texts, which are read once
    stated = (
        judged.where("_states")
        .groupBy(F.col("_directory").alias("inherited_from"))
        .agg(F.max(F.struct("own_cosine", "own_license"))["own_license"].alias("_stated"))
    )
    # Each directory looks upwards once, however many files it holds.
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    directories = judged.select("_directory").where("_directory IS NOT NULL").distinct()
    nearest = (
        directories.withColumn("inherited_from", F.explode(F.array_distinct(above)))
        .join(stated, "inherited_from")
        .groupBy("_directory")
        .agg(F.max(F.struct(F.length("inherited_from").alias("depth"), "inherited_from", "_stated")).alias("_nearest"))
    )
    found = judged.join(nearest, "_directory", "left")
    inherits = F.col("own_license").isNull()
    return found.select(
        *[f"`{c}`" for c in keep],
        "own_license",
        "own_cosine",
        F.coalesce("own_license", "_nearest._stated").alias("license"),
        F.when(inherits, F.col("_nearest.inherited_from")).alias("inherited_from"),
    )
