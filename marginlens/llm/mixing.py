"""Mixing a corpus to target weights along a tree such as domain, language, source.

The token budget flows from the root to the leaves. Siblings share their parent's
budget by weight; a branch that has too little text takes all it can, and what it
leaves goes to its siblings first, and to the relatives of its parent only when
they are full too. Each leaf then gives whole epochs of its documents and, from
one more epoch in seeded order, the prefix that fills its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginlens.functions.frames import with_row_values
from marginlens.llm.corpus import stored, without

#: Times that a document may be used.
MAX_EPOCHS = 4
#: Documents of a leaf that are put in order together.
BUCKET_DOCS = 8192


def shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``nodes`` (weight, capacity, and the parent's budget in ``given``) with each one's ``budget``.

    Siblings take ``level * weight`` each, but no more than their capacity; the level
    is the one at which the parent's budget is used up. It follows from running sums
    over the siblings in the order in which they fill up.
    """
    full_at = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    order = Window.partitionBy(*parent).orderBy(F.asc_nulls_last("_full_at"), *[c for c in nodes.columns if c.startswith("_level")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    levels = nodes.withColumn("_full_at", full_at).withColumn("_level", F.try_divide(rest, F.sum("weight").over(onward)))
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(Window.partitionBy(*parent))
    share = F.when(level.isNull(), F.col("capacity")).otherwise(F.least("capacity", level * F.col("weight")))
    return levels.withColumn("budget", F.when(F.col("weight") > 0, F.greatest(share, F.lit(0.0))).otherwise(0.0)).drop("_full_at", "_level")


def leaf_budgets(leaves: DataFrame, names: list[str], weights: dict[str, float], share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the path in ``names``, and ``available`` tokens) with the ``budget`` of each."""
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    given = None
    for depth in range(1, len(names) + 1):
        path = names[:depth]
        nodes = leaves.groupBy(*path).agg((F.sum("available") * float(max_epochs)).alias("capacity"))
        weight = F.coalesce(known[F.concat_ws("/", *path)], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight.cast("double"))
        if given is None:
            nodes = with_row_values(nodes, leaves.groupBy().agg((F.sum("available") * share).alias("given")))
        else:
            nodes = nodes.join(given, path[:-1])
        given = shared_out(nodes, path[:-1]).select(*path, F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), names)


def mix_to_weights(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, float],
    tokens: Column,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mix, each as often as it is used, with its ``epoch`` (from 0).

    ``levels`` names the tree's levels from the top and how each is read from a
    document. ``weights`` has a weight for a path such as ``"web/en"``, relative to its
    siblings; others weigh 1, and a weight of 0 leaves a branch out. The mix holds
    ``share`` times the tokens of ``docs``, as counted by ``tokens``, or less if
    ``max_epochs`` uses of every document don't suffice. A leaf exceeds its budget by
    less than one document.

    A null level counts as "". Documents without tokens come along if their place
    in the seeded order is before the cut. Rows that share a doc_id are taken or left together.
    The order depends on doc_id and ``seed`` only. An empty table gives an empty mix.
    A column named ``epoch`` is replaced.
    """
    names = [f"_level_{name}" for name in levels]
    own = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    narrow = stored(docs.select("doc_id", *own, tokens.cast("long").alias("tokens")), "mix_documents")
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").cast("double").alias("available"), F.count("*").alias("docs"))
    leaves = leaf_budgets(stored(leaves, "mix_leaves"), names, weights, share, max_epochs)
    leaves = stored(
        leaves.withColumn("whole", F.coalesce(F.floor(F.try_divide("budget", "available") + 1e-9), F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("available")),
        "mix_budgets",
    )

    place = F.xxhash64("doc_id", F.lit(seed), "whole")
    buckets = F.ceil(F.col("docs") / BUCKET_DOCS)
    bucket = F.least(F.floor((place / 2.0**64 + 0.5) * buckets), buckets - 1)
    placed = narrow.join(leaves, names).where("rest >= 1").select(*names, "doc_id", "tokens", "rest", place.alias("place"), bucket.alias("bucket"))
    # Sums of buckets say in which one a leaf's budget ends; only that one is put in order.
    sums = placed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy(*names).orderBy("bucket"))
    sums = sums.withColumn("before", so_far - F.col("size"))
    ends = placed.join(sums, [*names, "bucket"]).where("before < rest AND before + size >= rest")
    running = Window.partitionBy(*names).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = ends.withColumn("start", F.col("before") + F.sum("tokens").over(running) - F.col("tokens")).where("start < rest")
    cuts = taken.groupBy(*names).agg(F.max(F.struct("place", "doc_id")).alias("cut"))
    plan = stored(leaves.join(cuts, names, "left").select(*names, "whole", "cut"), "mix_plan")

    kept = without(docs, ["epoch"]).columns
    joined = docs.select(*[f"`{c}`" for c in kept], *own).join(plan, names)
    within = F.coalesce(F.struct(place.alias("place"), "doc_id") <= F.col("cut"), F.lit(False))
    uses = F.col("whole") + within.cast("int")
    return joined.where(uses > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), (uses - 1).cast("int")))).select(
        *[f"`{c}`" for c in kept], "epoch"
    )
