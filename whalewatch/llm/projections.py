"""Approximate nearest neighbours from a few random projections and a kd-tree.

Vectors are scaled to length 1 and projected on a few directions drawn from a
normal distribution, which is stable: for two vectors at distance d, the squared
distance of their projections is d^2 times a chi-square variable. The projections
of a block of rows lie in a kd-tree. A query takes its leaves in order of
projected distance and verifies their rows by the true cosine, until a row closer
than the k-th best so far would have shown up already with the wanted
probability. That probability is thus the expected recall.

Every row is indexed and the blocks are dealt evenly, so a vector that fills a
third of the table spreads over all of them. Vectors that are null, zero, or hold
null or non-finite components take no part. A query is never its own result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.vectors import HIT, best, block_of, is_finite, matrix, merged_hits, n_blocks

DIRECTIONS = 8  # even, for the closed form of chi_square()
LEAF_ROWS = 32
FIRST_LEAVES = 4  # verified before the first test; each later step takes twice as many
BLOCK_ROWS = 16_384


def chi_square(x: float) -> float:
    """P(X <= x) for a chi-square variable with DIRECTIONS degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


def stopping_ratio(recall: float) -> float:
    """The x at which chi_square reaches ``recall``, by halving."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < recall else (low, middle)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side until LEAF_ROWS are left."""
    waiting, done = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        side = points[rows, np.ptp(points[rows], axis=0).argmax()]
        order = np.argpartition(side, len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def cosines(rows: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
    """Each row on its own, so that equal rows get equal scores wherever they stand."""
    return (rows * query).sum(axis=1) / (lengths * length)


class BlockIndex:
    """The kd-tree over the projections of one block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        projected = (vectors / self.lengths[:, None]) @ directions
        self.leaves = leaves(projected)
        order = np.concatenate(self.leaves)
        self.ends = np.cumsum([0, *map(len, self.leaves)])
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], self.lengths[order]
        self.low = np.array([projected[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in self.leaves])

    def search(self, query_id: int, query: np.ndarray, directions: np.ndarray, k: int, ratio: float):
        """Ids and cosines of the k nearest found."""
        length = math.sqrt((query * query).sum())
        at = (query / length) @ directions
        outside = np.maximum(self.low - at, 0) + np.maximum(at - self.high, 0)
        away = (outside**2).sum(axis=1)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        order = np.argsort(away)
        done, step = 0, FIRST_LEAVES
        while done < len(order):
            if len(scores) == k and away[order[done]] > ratio * max(2 - 2 * scores[-1], 0) + 1e-12:
                break
            rows = np.concatenate([np.arange(self.ends[x], self.ends[x + 1]) for x in order[done : done + step]])
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, cosines(self.vectors[rows], self.lengths[rows], query, length)])
            top = best(ids, scores, k)
            ids, scores = ids[top], scores[top]
            done, step = done + step, 2 * step
        return ids, scores


def nearest(
    vectors: DataFrame, is_query: Column, k: int, recall: float = 0.97, vec_id: str = "vec_id", vector: str = "vector",
    seed: int = 0,
) -> DataFrame:
    """About the k nearest rows of ``vectors`` by cosine for each query among them.

    Returns query_id, rank (from 1), vec_id and score, the cosine.
    """
    rows = vectors.select(
        vectors[vec_id].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    rows = rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = n_blocks(total, BLOCK_ROWS)
    directions = np.random.default_rng(seed).standard_normal((width or 1, DIRECTIONS))
    ratio = stopping_ratio(recall)
    indexed = rows.select(block_of("vec_id", blocks).alias("block"), "vec_id", "vector")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")

    def search(questions: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        hits = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if len(questions) and len(block):
            index = BlockIndex(block["vec_id"].to_numpy(), matrix(block["vector"]), directions)
            for query_id, query in zip(questions["vec_id"], matrix(questions["vector"])):
                ids, scores = index.search(query_id, query, directions, k, ratio)
                hits.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(hits)

    hits = asked.groupBy("block").cogroup(indexed.groupBy("block")).applyInPandas(search, HIT.format("double"))
    return merged_hits(hits, k)
