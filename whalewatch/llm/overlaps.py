"""Overlaps of many sets at once, as a product of matrix blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored

BLOCK_ENTRIES = 1_000_000  # n-grams in a block of rows
BLOCK_ROWS = 2048
MAX_BROADCAST_ROWS = 200_000  # 12 MB; beyond that texts and their blocks are joined by a shuffle
BLOCK_COLUMNS = 4096


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each on the right.

    Only columns that both sides have are multiplied, BLOCK_COLUMNS at a time.
    """
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        members = np.concatenate(sets)
        column = np.minimum(np.searchsorted(shared, members), max(len(shared) - 1, 0))
        row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        here = shared[column] == members if len(shared) else np.zeros(len(members), bool)
        order = np.argsort(column[here], kind="stable")
        return row[here][order], column[here][order]

    sides = entries(left), entries(right)
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), BLOCK_COLUMNS):
        blocks = []
        for (row, column), sets in zip(sides, (left, right)):
            part = slice(*np.searchsorted(column, [start, start + BLOCK_COLUMNS]))
            block = np.zeros((len(sets), min(BLOCK_COLUMNS, len(shared) - start)), np.float32)
            block[row[part], column[part] - start] = 1
            blocks.append(block)
        counts += blocks[0] @ blocks[1].T
    return counts


def forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Those of the pairs that connect what the ones before them left apart."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (above := parent.get(x, x)) != x:
            parent[x] = parent.get(above, above)
            x = above
        return x

    kept = []
    for a, b in pairs.tolist():
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            kept.append((a, b))
    return kept


def size_class(size: Column | str, percent: int) -> Column:
    """Classes of set sizes; sets that are ``percent`` alike are in the same or in neighbouring ones."""
    ratio = math.log(100 / percent) if percent < 100 else 1.0
    return F.floor(F.log(F.col(size).cast("double") if isinstance(size, str) else size.cast("double")) / ratio).cast("int")


def links_within_clusters(rows: DataFrame, texts: DataFrame, sets_of: Callable[[str], tuple[int, np.ndarray]], percent: int) -> DataFrame:
    """Links (a, b) that connect every two rows of a cluster that are alike enough.

    ``rows`` holds row, cluster, size, and doc_id, a document with that row's set;
    ``texts`` holds doc_id and text, and ``sets_of`` gives a text's row and set.
    A cluster that fits in one block is one product. Larger ones are dealt to blocks
    by class of size, and each block meets those of its own and of the next class.
    Texts travel instead of their sets, as they are smaller, and only once it is
    settled which blocks they meet.
    """
    number = F.ceil(F.greatest(F.sum("size") / F.lit(BLOCK_ENTRIES), F.count("*") / F.lit(BLOCK_ROWS))).cast("int")
    whole = rows.groupBy("cluster").agg((number == 1).alias("whole"))
    rows = rows.join(whole, "cluster")
    rows = stored(rows.withColumn("class", F.when(F.col("whole"), 0).otherwise(size_class("size", percent))))
    alone = rows.where("whole").select("cluster", *(F.lit(0).alias(c) for c in "xyij"), "row", "doc_id", F.lit(True).alias("left"), F.lit(True).alias("right"))

    rows = rows.where("not whole")
    blocks = rows.groupBy("cluster", "class").agg(number.alias("blocks"))
    dealt = rows.join(blocks, ["cluster", "class"]).select(
        "cluster", "class", F.pmod(F.xxhash64("row"), "blocks").cast("int").alias("block"), "row", "doc_id"
    )

    def meeting(own: str, other: str, step: int, mine: str, theirs: str) -> DataFrame:
        """Each row once for every block that it is compared with."""
        there = blocks.select("cluster", F.col("class").alias(other), F.col("blocks").alias("there"))
        ways = F.explode(F.array(F.col("class"), F.col("class") + step))
        sent = dealt.withColumnRenamed("block", mine).withColumn(other, ways).withColumnRenamed("class", own)
        sent = sent.join(there, ["cluster", other])
        sent = sent.withColumn(theirs, F.explode(F.sequence(F.lit(0), F.col("there") - 1)))
        # within a class, blocks i and j meet once
        return sent.where((F.col("x") != F.col("y")) | (F.col("i") <= F.col("j"))).select(*key, "row", "doc_id", F.lit(step > 0).alias("left"))

    key = ["cluster", "x", "y", "i", "j"]
    sides = meeting("x", "y", 1, "i", "j").unionByName(meeting("y", "x", -1, "j", "i"))
    sides = sides.groupBy(*key, "row", "doc_id").agg(F.max("left").alias("left"), F.max(~F.col("left")).alias("right"))
    sides = stored(alone.unionByName(sides))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = [sets_of(text) for text in tile["text"]]
        # documents with the same doc_id may have other texts
        fits = np.array([row == held[0] for row, held in zip(tile["row"], found)], bool)
        tile = tile.drop(columns="text").assign(set=[held[1] for held in found])[fits].drop_duplicates("row")
        left, right = tile[tile["left"]], tile[tile["right"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        overlap = overlap_counts(list(left["set"]), list(right["set"]))
        union = np.add.outer(left["set"].map(len).to_numpy(), right["set"].map(len).to_numpy()) - overlap
        a, b = np.nonzero(100 * overlap >= percent * union)
        pairs = np.column_stack([left["row"].to_numpy()[a], right["row"].to_numpy()[b]])
        return pd.DataFrame(forest(pairs), columns=["a", "b"]).astype("int64")

    few = sides.count() <= MAX_BROADCAST_ROWS
    sent = texts.join(F.broadcast(sides) if few else sides, "doc_id")
    return sent.groupBy(key).applyInPandas(compare, "a long, b long")
