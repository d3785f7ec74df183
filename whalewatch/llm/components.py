"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (a long, b long): ``node`` and ``label``.

    Nodes of a component share a label, which is one of them. In every round each
    node joins the neighbour that a hash of the round puts first, and the links
    between the joined nodes go on to the next round; their number falls by a
    constant factor, also for long chains. Each round ends in the shared folder.
    Links with a null end and from a node to itself don't count.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    labels = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c).alias("node"))
        parents = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["node"].alias("parent"))
        parents = stored(parents.select(F.col("a").alias("node"), "parent"))
        end = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent"))
        joined = links.join(end("a"), "a").join(end("b"), "b")
        ends = F.col("a_parent"), F.col("b_parent")
        links = stored(
            joined.where("a_parent <> b_parent").select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
        )
        if labels is None:
            labels = parents.withColumnRenamed("parent", "label")
        else:
            moved = parents.select(F.col("node").alias("label"), "parent")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("parent", "label").alias("label"))
            labels = stored(labels)
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
