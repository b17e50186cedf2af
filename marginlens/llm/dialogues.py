"""Dialogues as training examples, once for every participant.

In each rendering one participant is the assistant and all others are named
users. The mask marks the assistant's own words, the only part to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Size of one rendering in characters, far above ordinary dialogues. A longer one is rendered in parts.
PART_SIZE = 1_000_000
#: What a turn counts besides its text.
TURN_SIZE = 64
#: Turns before a part that are repeated at its start.
CONTEXT_TURNS = 8
#: Roles that take no part in the talk: their turns open the stage for everyone.
STAGE_ROLES = ("system",)
#: Stands for a speaker without a name.
NAMELESS = "unknown"
END = "<|end|>\n"


def rotate_perspectives(
    turns: DataFrame, part_size: int = PART_SIZE, stage_roles: tuple[str, ...] = STAGE_ROLES, context_turns: int = CONTEXT_TURNS
) -> DataFrame:
    """One row per part of a dialogue and participant of the dialogue.

    ``turns`` has conv_id, turn, role (the speaker) and text. The result has conv_id,
    part, assistant, n_turns, ``text`` (the rendered dialogue) and ``mask``: spans of
    ``text``, end exclusive, that the assistant said, end mark included.

    A dialogue is one part unless it is longer than ``part_size``; then a new part
    starts whenever that many characters are full. Later parts open with all earlier
    turns of ``stage_roles`` and up to ``context_turns`` turns from the end of the part before.
    These are context: they are not in the mask and not counted in ``n_turns``.

    Turns without a number come last. Turns that share a number are ordered by speaker and
    text; a turn that is repeated exactly counts once. A null text is an empty one.
    Turns without a speaker are said by a user named "unknown", for whom nothing is
    rendered. Rows without a conv_id belong to no dialogue and are left out. Other
    columns are ignored.
    """
    stage = F.array(*[F.lit(r) for r in stage_roles]).cast("array<string>")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    # All steps up to the rendering keep a dialogue where this puts it.
    rows = rows.repartition("conv_id").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    size = F.length("text") + TURN_SIZE
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size
    placed = rows.select("conv_id", F.floor(before / part_size).alias("part"), F.row_number().over(order).alias("place"), "role", "text")
    parts = placed.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", F.lit(True).alias("new")))).alias("turns")
    )

    def staged(turn: Column) -> Column:
        return F.coalesce(F.array_contains(stage, turn["role"]), F.lit(False))

    def as_context(kept: Column) -> Column:
        return F.transform(kept, lambda t: F.struct(t["place"], t["role"], t["text"], F.lit(False).alias("new")))

    last = F.slice(F.reverse(F.filter("turns", lambda t: ~staged(t))), 1, context_turns)
    parts = parts.select(
        "conv_id", "part", "turns",
        as_context(F.filter("turns", staged)).alias("opening"),
        as_context(last).alias("last"),
        F.array_except(F.array_compact(F.array_distinct(F.col("turns.role"))), stage).alias("speakers"),
    )
    dialogue = Window.partitionBy("conv_id").orderBy("part")
    earlier = F.flatten(F.collect_list("opening").over(dialogue.rowsBetween(Window.unboundedPreceding, -1)))
    everyone = F.collect_list("speakers").over(dialogue.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    each = parts.select(
        "conv_id", "part", F.size("turns").alias("n_turns"),
        F.concat(F.array_sort(F.concat(earlier, F.coalesce(F.lag("last").over(dialogue), F.slice("last", 1, 0)))), "turns").alias("turns"),
        F.array_distinct(F.flatten(everyone)).alias("speakers"),
    ).withColumn("assistant", F.explode("speakers"))

    def said(turn: Column) -> Column:
        role = turn["role"]
        head = (
            F.when(role == F.col("assistant"), "<|assistant|>")
            .when(F.array_contains(stage, role), F.concat(F.lit("<|"), role, F.lit("|>")))
            .otherwise(F.concat(F.lit("<|user|>"), F.coalesce(role, F.lit(NAMELESS)), F.lit(": ")))
        )
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"),
                        (turn["new"] & F.coalesce(role == F.col("assistant"), F.lit(False))).alias("own"))

    # Each step adds a segment's length, so a segment knows where it starts.
    def placed(before: Column, piece: Column) -> Column:
        start = before["size"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("size"), F.when(piece["own"], F.array_append(before["spans"], span)).otherwise(before["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    pieces = each.withColumn("pieces", F.transform("turns", said))
    return pieces.select(
        "conv_id",
        "part",
        "assistant",
        "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", nothing, placed)["spans"].alias("mask"),
    )
