"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.session import shared_folder


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for every node in ``links`` (two columns of comparable ids): the lowest node it is connected with.

    In each round a node takes the lowest group among its neighbours and then that
    group's own group, so chains shorten by half. Rounds end when nothing changes.
    """
    shared_folder(links.sparkSession)
    one, other = links.columns
    both = links.toDF("node", "near").union(links.select(other, one)).distinct().checkpoint()
    groups = both.groupBy("node").agg(F.least("node", F.min("near")).alias("group"))
    while True:
        told = both.join(groups.toDF("near", "heard"), "near").groupBy("node").agg(F.min("heard").alias("heard"))
        lower = groups.join(told, "node").select("node", F.col("group").alias("was"), F.least("group", "heard").alias("group"))
        onward = lower.select(F.col("node").alias("group"), F.col("group").alias("onward"))
        lower = lower.join(onward, "group").select("node", "was", F.col("onward").alias("group")).checkpoint()
        groups = lower.select("node", "group")
        if lower.where("`group` <> was").isEmpty():
            return groups
