"""Products that a price sheet lists several times under slightly different spellings.

Comparing all descriptions is out of the question. Two texts at most two edits apart
have a third in common: cut one into three parts, and at least one part is untouched
and stands in the other text, moved by at most two places. So every text is indexed by
its three parts, looked up by the few pieces of others that could be one of them, and
only texts that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.links import connected
from marginlens.operators.catalog import split_price_sheet

#: Most edits between two spellings of one product.
MAX_EDITS = 2
PARTS = MAX_EDITS + 1
#: What must be equal for two rows to be the same product.
SAME = ("brand", "unit_of_measure")


def plain_spelling(description: Column) -> Column:
    """Upper case, without spaces at the ends or several in a row."""
    return F.upper(F.trim(F.regexp_replace(description, " +", " ")))


def part(number: int, length: Column) -> tuple[Column, Column]:
    """Where part ``number`` (from 0) of a text of some length starts (from 1), and its length; the last parts are longer."""
    short = F.floor(length / PARTS).cast("int")
    longer = length - short * PARTS
    before = F.greatest(F.lit(0), longer - (PARTS - number))
    return short * number + before + 1, short + (longer >= PARTS - number).cast("int")


def lookups() -> list[tuple[int, int, int]]:
    """How much shorter the other text is, the number of its part, and how far that part may have moved.

    Edits before a part move it, and edits after it have to make up for the rest of the
    difference in length. If a part has more edits on a side than parts there, another
    part of that side is untouched and finds the pair.
    """
    return [
        (shorter, number, moved)
        for shorter in range(MAX_EDITS + 1)
        for number in range(PARTS)
        for moved in range(-number, number + 1)
        if abs(moved - shorter) <= MAX_EDITS - number
    ]


def alike_texts(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different texts at most MAX_EDITS apart; ``texts`` has ``node``, ``text`` and the columns of SAME."""
    length = F.length("text")
    texts = texts.withColumn("length", length)

    def piece(number: int, of: Column, moved: int = 0) -> Column:
        start, size = part(number, of)
        start = start + moved
        # Substrings that start before the text have no match.
        text = F.when((start >= 1) & (start + size <= length + 1), F.substring(F.col("text"), start, size))
        return F.struct(of.alias("of"), F.lit(number).alias("number"), text.alias("piece"))

    def spread(pieces: list[Column], side: str) -> DataFrame:
        found = texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text"), *SAME, F.explode(F.array(*pieces)).alias("at"))
        return found.select(side, f"{side}_text", *SAME, "at.*").where("piece IS NOT NULL AND of >= 0")

    indexed = spread([piece(i, F.col("length")) for i in range(PARTS)], "a")
    asked = spread([piece(i, F.col("length") - shorter, moved) for shorter, i, moved in lookups()], "b")
    met = indexed.join(asked, [*SAME, "of", "number", "piece"])
    near = F.levenshtein("a_text", "b_text", MAX_EDITS) >= 0
    return met.where((F.col("a") != F.col("b")) & near).select("a", "b").distinct()


def lookalike_groups(sheet: DataFrame) -> DataFrame:
    """Every catalog row of a price sheet with its group of lookalikes, the group's size and its spread of costs.

    Rows are alike if brand and unit are equal and their descriptions at most two edits
    apart, spaces and case aside. A group holds all rows linked directly or through
    others; its id is its lowest ``source_row``. A row like no other is its own group.
    """
    usable, _ = split_price_sheet(sheet)
    columns = ["source_row", "supplier_item", "description", "base_cost", *SAME]
    items = usable.groupBy("supplier_item", "description").agg(F.min_by(F.struct(*columns), "source_row").alias("r")).select("r.*")
    items = items.withColumn("text", plain_spelling(F.col("description")))
    # Equal spellings are one text, however often they come.
    texts = items.groupBy(*SAME, "text").agg(F.min("source_row").alias("node"))
    groups = connected(alike_texts(texts))
    placed = texts.join(groups, "node", "left").select(*SAME, "text", F.coalesce("group", "node").alias("group_id"))
    items = items.join(placed, [*SAME, "text"])
    low, high = F.min("base_cost").cast("double"), F.max("base_cost").cast("double")
    sizes = items.groupBy("group_id").agg(F.count("*").alias("group_size"), (F.try_divide(high, low) - 1).alias("cost_spread"))
    return items.join(sizes, "group_id").select(
        "source_row", "supplier_item", "description", "base_cost", "group_id", "group_size", "cost_spread"
    )
