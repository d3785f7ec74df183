"""Documents that share most of their word n-grams.

The overlaps of all documents are the product of the document by n-gram matrix
with itself, of which only the blocks near large overlaps are computed. Documents
with the same n-grams are one row of the matrix, so exact copies cost nothing.
Rows that may be alike are brought into one cluster by banded MinHash values, in so
many bands that a pair at the threshold is overlooked with a probability below
OVERLOOKED. Each cluster's overlaps are then added up exactly, in blocks of bounded
size, and pairs below the bound that follows from both sizes are dropped.

A single shared n-gram, or a passage that many texts hold, brings no rows together,
so clusters stay small in large corpora. The work of a cluster of near copies that
differ from each other grows with the square of its number of blocks.

Null and empty texts have no n-grams and link with nothing. Rows with equal
doc_id count as one document that holds whatever any of them holds.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.components import components
from whalewatch.llm.overlaps import links_within_clusters
from whalewatch.llm.shingles import gram_set, mixed
from whalewatch.llm.storage import stored

OVERLOOKED = 1e-9
BAND_ROWS = 4  # MinHash values in a band
CHUNK = 4096  # n-grams hashed at once


def n_bands(percent: int) -> int:
    """Bands that leave a pair at the threshold without a common one as rarely as OVERLOOKED says."""
    agree = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(OVERLOOKED) / math.log1p(-agree)) if agree < 1 else 1


def band_keys(grams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A key for each band of MinHash values; ``seeds`` has a row of odd numbers for each band."""
    least = np.full(seeds.size, 2**64 - 1, np.uint64)
    for start in range(0, len(grams), CHUNK):
        hashes = grams[start : start + CHUNK] * seeds.reshape(-1, 1)
        np.minimum(least, hashes.min(axis=1), out=least)
    key = np.arange(len(seeds), dtype=np.uint64)
    for values in least.reshape(seeds.shape).T:
        key = mixed(key + values)
    return key


def sets_and_bands(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each text: the size and a digest (``row``) of its n-grams, and its band keys."""
    seeds = np.random.default_rng(1).integers(0, 2**64, (n_bands(percent), BAND_ROWS), dtype=np.uint64) | np.uint64(1)

    def describe(batches):
        for batch in batches:
            sets = [gram_set(text.as_py(), n) for text in batch["text"]]
            rows = [digest(s) if len(s) else None for s in sets]
            keys = [band_keys(s, seeds).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(rows, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "size", "row", "bands"],
            )

    return docs.mapInArrow(describe, "doc_id long, size long, row long, bands array<long>")


def digest(grams: np.ndarray) -> int:
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by links: Jaccard similarity of word n-grams of ``percent`` or more.

    Returns one row per different doc_id: doc_id, n_shingles (different n-grams;
    the most of its rows) and component_id, the smallest doc_id that links reach.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    described = stored(sets_and_bands(docs, n, percent))
    members = described.select("doc_id", "size", "row")

    rows = described.where("size > 0").groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    rows = stored(rows)

    # clusters of rows that have a band in common
    entries = rows.select(F.explode("bands").alias("band"), "row")
    heads = entries.groupBy("band").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a <> b")
    met = entries.join(heads.select("band", "a"), "band").select("a", F.col("row").alias("b"))
    clusters = components(met).select(F.col("node").alias("row"), F.col("label").alias("cluster"))

    # the overlaps within each cluster
    def row_and_grams(text: str) -> tuple[int, np.ndarray]:
        found = gram_set(text, n)
        return digest(found), found

    links = links_within_clusters(rows.drop("bands").join(clusters, "row"), docs, row_and_grams, percent)

    # rows that share a doc_id hang together, and all documents of a row
    doubled = members.groupBy("doc_id").agg(F.min("row").alias("a"), F.max("row").alias("b"), F.max("size").alias("n_shingles"))
    several = members.join(doubled.where("a <> b").select("doc_id", "a"), "doc_id").select("a", F.col("row").alias("b"))
    group = components(links.unionByName(several))
    grouped = doubled.select("doc_id", "n_shingles", F.col("a").alias("node")).join(group, "node", "left")
    grouped = stored(grouped.select("doc_id", "n_shingles", F.coalesce("label", "node").alias("label")))
    first = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
