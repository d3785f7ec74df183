"""What the vector searches share: usable vectors, blocks, and merging of partial results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIT = "query_id long, vec_id long, score {}"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def block_of(key: str, n_blocks: int) -> Column:
    """An even deal of rows to blocks, the same in every run."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def n_blocks(n_rows: int, rows: int, least: int = 32) -> int:
    """Blocks of about ``rows`` rows, and enough of them to keep a cluster's cores busy on small tables."""
    return max(least, -(-n_rows // rows))


def matrix(vectors: pd.Series, dtype: type = np.float64) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(dtype) if len(vectors) else np.empty((0, 0), dtype)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= bar)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def merged_hits(hits: DataFrame, k: int) -> DataFrame:
    """The k best of each query's partial hits, ranked from 1; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
