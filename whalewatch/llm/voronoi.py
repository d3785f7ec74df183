"""Exact search for the k highest inner products, by a Voronoi join.

Queries and data are grouped by the nearest of a few pivots. From summaries of
the groups (radii, and the smallest distances to the pivot) follows, for each
group of queries, a distance within which all its results must lie; a data row
is sent only to the query groups for which its own distance to its pivot leaves
that possible. Each group is then solved on its own, in blocks of even size.

The highest inner products become nearest neighbours by one more component:
data vectors are filled up to a common length, queries get a 0. The sent rows
are scored by the exact integer product, so the bounds only ever save work.

Vectors that are null or hold null or non-finite components take no part. A
query is never its own result. Equal vectors are separate results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored
from whalewatch.llm.vectors import HIT, best, block_of, is_finite, matrix, merged_hits, n_blocks

BLOCK_ROWS = 8192
SLACK = 1e-6  # relative room for rounding in distances


def exact_products(data: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products of whole numbers held as 64-bit integers."""
    bound = float(np.abs(data).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if bound < 2**53:  # then floating point is exact, and faster
        return (data.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return data @ query


def filled_up(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that brings them all to the same length."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def grouped(rows: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """Each vector with its nearest pivot (``cell``) and the distance to it."""

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = matrix(frame["vector"])
            points = np.column_stack([points, np.zeros(len(points))]) if longest is None else filled_up(points, longest)
            apart = distances(points, pivots)
            cell = apart.argmin(1)
            yield frame.assign(cell=cell.astype(np.int32), distance=apart[np.arange(len(cell)), cell])

    return rows.mapInPandas(assign, "vec_id long, vector array<long>, cell int, distance double")


def routes(queries: list, data: list, pivots: np.ndarray, k: int) -> list[tuple[int, int, float, float]]:
    """For each group of queries and of data: the distances to the data's pivot that can matter.

    ``queries`` holds (cell, radius), ``data`` holds (cell, smallest k + 1
    distances); one more than k because a query may be its own neighbour.
    """
    between = distances(pivots, pivots)
    found = []
    for i, radius in queries:
        reach = sorted(radius + between[i, j] + d for j, nearest in data for d in nearest)
        limit = reach[k] if len(reach) > k else float("inf")
        limit += SLACK * (1 + radius + between.max())
        for j, nearest in data:
            low, high = between[i, j] - radius - limit, between[i, j] + radius + limit
            if high >= min(nearest):
                found.append((j, i, float(low), float(high)))
    return found


def top_products(
    vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "vector", max_pivots: int = 64
) -> DataFrame:
    """The k highest inner products of each query with all other rows of ``vectors``.

    ``vector`` is an array of long. The pivots are at most ``max_pivots`` rows of
    the table, about one for each thousand queries; what the driver collects is
    bounded by their number. Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[vector].alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.size("vector") > 0)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    if not asking:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_pivots = min(max_pivots, max(8, asking // 1000))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").toPandas()["vector"]
    pivots = np.unique(filled_up(matrix(chosen), longest), axis=0)

    data = stored(grouped(rows.select("vec_id", "vector"), pivots, longest))
    queries = stored(grouped(rows.where("asks").select("vec_id", "vector"), pivots, None))
    nearest = (
        data.select("cell", "distance", F.expr("row_number() over (partition by cell order by distance)").alias("n"))
        .where(F.col("n") <= k + 1).groupBy("cell").agg(F.collect_list("distance").alias("nearest"))
    )
    ways = routes(
        [(r["cell"], r["radius"]) for r in queries.groupBy("cell").agg(F.max("distance").alias("radius")).collect()],
        [(r["cell"], r["nearest"]) for r in nearest.collect()], pivots, k,
    )
    ways = F.broadcast(vectors.sparkSession.createDataFrame(ways, "cell int, asked int, low double, high double"))
    blocks = n_blocks(total, BLOCK_ROWS)
    sent = data.join(ways, "cell").where("distance between low and high")
    sent = sent.select("asked", block_of("vec_id", blocks).alias("block"), "vec_id", "vector")
    asked = queries.select(
        F.col("cell").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector"
    )

    def solve(questions: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, points = answers["vec_id"].to_numpy(), matrix(answers["vector"], np.int64)
        hits = []
        for query, point in zip(questions["vec_id"], matrix(questions["vector"], np.int64)) if len(ids) else ():
            scores = exact_products(points, point)
            top = best(ids, scores, k + 1)
            top = top[ids[top] != query][:k]
            hits.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": scores[top]}))
        return pd.concat(hits) if hits else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = asked.groupBy("asked", "block").cogroup(sent.groupBy("asked", "block")).applyInPandas(solve, HIT.format("long"))
    return merged_hits(hits, k)


def scaled_to_whole(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as long; null for vectors that take no part."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), whole)
