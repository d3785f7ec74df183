"""Passages that repeat across documents: long runs of the same words, and similar paragraphs.

Every run of RUN_WORDS words or more that documents share is found in full, wherever
it stands. Of the word sequences of that length, only those are compared whose
anchor, the shorter sequence in them with the smallest hash, stands in several
documents. Neighbouring sequences with one anchor are compared as a whole where all
documents with that anchor have the same ones, else each by itself. The first document
with a run keeps it.

Similar paragraphs may be shorter. A paragraph is a line of text. Very long lines are
cut where their own words say so, after a word pair whose hash is the smallest within
CUT_REACH words on both sides, so copies are cut alike. MinHash values of a
paragraph's word n-grams are banded; of the different paragraphs that bands bring
together, every two are compared by the exact Jaccard similarity of their n-grams,
and the clusters of similar paragraphs are the connected components.

Paragraphs of fewer than ``min_words`` words are left out here, so short common lines
such as licence notices are no repeats; edited copies of short lines are not found
either. Null and empty texts have no paragraphs, and repeats within one document
don't count. Of each cluster the first paragraph (by doc_id and place) stays.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.components import components
from whalewatch.llm.overlaps import links_within_clusters
from whalewatch.llm.shingles import grams, long_grams, mixed, word_hashes
from whalewatch.llm.storage import stored

RUN_WORDS = 50
ANCHOR_WORDS = 20
CUT_REACH = 200  # lines of up to twice as many words stay whole
BAND_ROWS = 3  # a single common phrase seldom brings paragraphs together
MAX_BROADCAST_IDS = 500_000
SMALL_CLUSTER = 64  # paragraphs
TASK_PARAGRAPHS = 4096
STRETCH = ("anchor", "at", "n", "digest")  # neighbouring word sequences with one anchor


def n_bands(percent: int, recall: float) -> int:
    """Bands of BAND_ROWS MinHash values in which pairs at the threshold meet with this probability."""
    agree = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(1 - recall) / math.log1p(-agree)) if agree < 1 else 1


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def cuts(words: np.ndarray) -> np.ndarray:
    """Where a long line is cut: the places of the words that begin a new piece."""
    if len(words) <= 2 * CUT_REACH + 1:
        return np.empty(0, np.int64)
    pairs = grams(words, 2)
    least = least_of(pairs, CUT_REACH)  # of the neighbours from each place on
    middle = pairs[CUT_REACH : len(pairs) - CUT_REACH]
    # equal pairs follow each other in monotonous text, which stays whole
    lowest = (middle < least[: len(middle)]) & (middle <= least[CUT_REACH + 1 :])
    return np.flatnonzero(lowest) + CUT_REACH + 1


def paragraphs(text: bytes, words: np.ndarray, opens: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and last word + 1 of each long enough paragraph; ``opens`` holds the byte place of each word."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    edges = np.flatnonzero(np.diff(np.searchsorted(breaks, opens), prepend=-1))
    ends = np.r_[edges[1:], len(words)] if len(edges) else edges
    inner = [a + cuts(words[a:b]) for a, b in zip(edges, ends) if b - a > 2 * CUT_REACH + 1]
    edges = np.unique(np.concatenate([edges, [len(words)], *inner])).astype(np.int64)
    starts, ends = edges[:-1], edges[1:]
    long = ends - starts >= min_words
    return starts[long], ends[long]


def node(part: np.ndarray) -> np.uint64:
    """One number for a paragraph's n-grams."""
    return mixed(part).sum(dtype=np.uint64)


def described(docs: DataFrame, n: int, bands: int, min_words: int) -> DataFrame:
    """Each document's paragraphs, with their places, nodes and band keys, and the anchors of its word sequences."""
    seeds = mixed(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def describe(batches):
        for batch in batches:
            first, last, nodes, keys, stretches, counts = [], [], [], [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                words, opens, _ = word_hashes(data)
                starts, ends = paragraphs(data, words, opens, min_words)
                stretches.append(digested(words))
                counts.append(len(starts))
                if not len(starts):
                    continue
                sizes = ends - starts - n + 1
                begins = np.cumsum(sizes) - sizes
                flat = grams(words, n)[np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)]
                least = np.array([np.minimum.reduceat(flat * s, begins) for s in seeds])
                band = least.reshape(bands, BAND_ROWS, -1)
                key = np.arange(bands, dtype=np.uint64)[:, None]
                for r in range(BAND_ROWS):
                    key = mixed(key + band[:, r])
                first.append(starts)
                last.append(ends)
                nodes.append(np.add.reduceat(mixed(flat), begins))
                keys.append(key.T.reshape(-1))
            whole = lambda arrays: pa.array(np.concatenate([np.empty(0, np.uint64), *(x.view(np.uint64) for x in arrays)]).view(np.int64))
            by_text = lambda values, sizes: pa.ListArray.from_arrays(np.cumsum(np.r_[0, sizes]).astype(np.int32), values)
            of_paragraph = by_text(whole(keys), np.full(sum(counts), bands, np.int64))
            columns = [by_text(v, counts) for v in (whole(first), whole(last), whole(nodes), of_paragraph)]
            columns += [by_text(whole(v), list(map(len, v))) for v in zip(*stretches)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "start", "end", "node", "keys", *STRETCH])

    lists = "start array<long>, end array<long>, node array<long>, keys array<array<long>>, " + ", ".join(f"{c} array<long>" for c in STRETCH)
    return docs.mapInArrow(describe, f"doc_id long, {lists}")


def with_texts(docs: DataFrame, n: int, min_words: int) -> DataFrame:
    """Every paragraph's node, number of different n-grams and text."""

    def describe(batches):
        for batch in batches:
            nodes, sizes, texts = [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                words, opens, closes = word_hashes(data)
                found = grams(words, n)
                for a, b in zip(*paragraphs(data, words, opens, min_words)):
                    part = found[a : b - n + 1]
                    nodes.append(node(part))
                    sizes.append(len(np.unique(part)))
                    texts.append(data[opens[a] : closes[b - 1]].decode())
            columns = [pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "text"])

    return docs.mapInArrow(describe, "node long, size long, text string")


def anchored(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all sequences of RUN_WORDS words, and where the sequences of each begin."""
    if len(words) < RUN_WORDS:
        return words[:0], np.empty(0, np.int64)
    anchors = least_of(long_grams(words, ANCHOR_WORDS), RUN_WORDS - ANCHOR_WORDS + 1)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return anchors[starts], starts


def digested(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The columns STRETCH of a text; the digest is 0 where a sequence stands in the text more than once."""
    anchors, starts = anchored(words)
    if not len(starts):
        return anchors, starts, starts, anchors
    hashes = long_grams(words, RUN_WORDS)
    sizes = np.diff(starts, append=len(hashes))
    offsets = np.arange(len(hashes)) - np.repeat(starts, sizes)
    digests = np.add.reduceat(mixed(hashes + offsets.astype(np.uint64)), starts)
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(again):
        digests[np.logical_or.reduceat(np.isin(hashes, again), starts)] = 0
    return anchors, starts, sizes, digests


def sequences(docs: DataFrame) -> DataFrame:
    """Places and hashes of the sequences of RUN_WORDS words whose anchor is one of the document's ``anchors``."""

    def describe(batches):
        for batch in batches:
            places, found, counts = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], []
            for text, wanted in zip(batch["text"], batch["anchors"]):
                words = word_hashes((text.as_py() or "").encode())[0]
                anchors, starts = anchored(words)
                hashes = long_grams(words, RUN_WORDS) if len(starts) else anchors
                here = np.isin(anchors.view(np.int64), wanted.values.to_numpy())
                at = np.flatnonzero(np.repeat(here, np.diff(starts, append=len(hashes))))
                places.append(at)
                found.append(hashes[at])
                counts.append(len(at))
            holders = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            columns = [pa.array(np.concatenate(places)), pa.array(np.concatenate(found).view(np.int64))]
            yield pa.RecordBatch.from_arrays([holders, *columns], ["doc_id", "at", "hash"])

    return docs.select("doc_id", "text", "anchors").mapInArrow(describe, "doc_id long, at long, hash long")


def only(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """The documents that ``holders`` lists, once each, with its columns; a short list is sent to them, else both are shuffled."""
    holders = stored(holders)
    return docs.join(F.broadcast(holders) if holders.count() <= MAX_BROADCAST_IDS else holders, "doc_id")


def shared_runs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All runs of RUN_WORDS words or more that several documents hold, as :func:`repeated_passages` gives them."""
    parts = found.where("doc_id is not null").select("doc_id", F.explode(F.arrays_zip(*STRETCH)).alias("part")).select("doc_id", "part.*")
    spread = F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("digest").alias("low"), F.max("digest").alias("high")
    common = parts.groupBy("anchor").agg(*spread).where("a <> b").selectExpr("anchor", "low = high and low <> 0 as alike")
    parts = stored(parts.join(common, "anchor"))
    single = parts.where("not alike").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    single = sequences(only(docs, single)).select("doc_id", "at", F.lit(1).cast("long").alias("n"), "hash")
    held = stored(parts.where("alike").select("doc_id", "at", "n", F.col("digest").alias("hash")).unionByName(single))

    def each(rows: DataFrame, key: str) -> DataFrame:
        """A row for each sequence, made only where the rows of a document have come together."""
        rows = rows.repartition(key).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
        return rows.withColumn("at", F.col("at") + F.col("i"))

    # neighbouring sequences that the same document holds first are one cluster
    stretch = lambda *keys: F.col("at") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("at"))
    first = held.groupBy("hash").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first.doc_id <> last").select("hash", F.col("first.doc_id").alias("keeper"), "first.at", "first.n")
    first = each(first, "keeper").select("hash", "keeper", "i", F.xxhash64("keeper", stretch("keeper")).alias("cluster"))

    runs = each(held.join(first.where("i = 0").drop("i"), "hash"), "doc_id").withColumn("stretch", stretch("doc_id", "cluster"))
    runs = runs.groupBy("doc_id", "cluster", "keeper", "stretch").agg(
        F.min("at").alias("start"), (F.max("at") + RUN_WORDS).alias("end")
    )
    return runs.select("doc_id", "start", "end", "cluster", (F.col("doc_id") != F.col("keeper")).alias("removed"))


def links_in_small_clusters(small: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all paragraphs that are alike enough, in clusters of up to SMALL_CLUSTER.

    Most clusters are tiny, so a task takes many of them at a time. Pairs that
    earlier links connect are not compared again.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster")
        clusters = table["cluster"].to_numpy()
        edges = np.flatnonzero(np.r_[True, clusters[1:] != clusters[:-1], True])
        found = []
        for a, b in zip(edges[:-1], edges[1:]):
            part = table.slice(a, b - a)
            nodes = part["node"].to_pylist()
            sets = [set(grams(word_hashes(text.encode())[0], n).tolist()) for text in part["text"].to_pylist()]
            group = list(range(len(nodes)))
            for i, left in enumerate(sets):
                for j in range(i):
                    if group[i] != group[j]:
                        shared = len(left & sets[j])
                        if 100 * shared >= percent * (len(left) + len(sets[j]) - shared):
                            found.append((nodes[j], nodes[i]))
                            group = [group[j] if g == group[i] else g for g in group]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    share = max(1, math.ceil(small.count() / TASK_PARAGRAPHS))
    dealt = small.select("cluster", "node", "text", F.pmod(F.xxhash64("cluster"), F.lit(share)).alias("share"))
    return dealt.groupBy("share").applyInArrow(compare, "a long, b long")


def repeated_passages(
    docs: DataFrame, n: int = 5, percent: int = 80, recall: float = 0.999, min_words: int = 10,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Long runs of words and paragraphs that other documents repeat.

    ``recall`` is the probability that bands bring two paragraphs at the threshold together.

    Returns doc_id, start and end (words of the text, from 0), cluster, and
    removed: whether an earlier passage of the cluster stays instead. A paragraph
    within a run has a row of its own, so places may overlap.
    """
    if min_words < n:
        raise ValueError(f"paragraphs need at least {n} words to hold an n-gram")
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    found = stored(described(docs, n, n_bands(percent, recall), min_words))

    # clusters of paragraphs that have a band in common though their n-grams differ
    pieces = found.select("doc_id", F.explode(F.arrays_zip("start", "end", "node", "keys")).alias("piece")).select("doc_id", "piece.*")
    keys = pieces.select(F.explode("keys").alias("key"), "node")
    heads = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
    met = keys.join(heads.select("key", "a"), "key").select("a", F.col("node").alias("b"))
    clusters = stored(components(met).select("node", F.col("label").alias("cluster")))

    # one text of each of these paragraphs
    holders = pieces.join(clusters, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    full = with_texts(only(docs, holders.select("doc_id").distinct()), n, min_words).join(clusters, "node")
    full = stored(full.dropDuplicates(["node"]))

    # the overlaps within each cluster
    def node_and_grams(text: str) -> tuple[int, np.ndarray]:
        part = grams(word_hashes(text.encode())[0], n)
        return int(node(part).view(np.int64)), np.unique(part)

    many = stored(full.groupBy("cluster").count().where(F.col("count") > SMALL_CLUSTER).select("cluster"))
    small, large = (full.join(many, "cluster", how) for how in ("left_anti", "left_semi"))
    rows = large.select(F.col("node").alias("row"), "cluster", "size", F.col("node").alias("doc_id"))
    links = links_within_clusters(rows, large.select(F.col("node").alias("doc_id"), "text"), node_and_grams, percent)
    group = components(links.unionByName(links_in_small_clusters(small, n, percent)))

    places = pieces.select("doc_id", "start", "end", "node").join(group, "node", "left")
    places = places.select("doc_id", "start", "end", F.coalesce("label", "node").alias("cluster"))
    spread = places.groupBy("cluster").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min(F.struct("doc_id", "start")).alias("kept")
    )
    repeats = places.join(spread.where("a <> b"), "cluster")
    removed = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") != F.col("kept.start"))
    return repeats.select("doc_id", "start", "end", "cluster", removed.alias("removed")).unionByName(shared_runs(docs, found))
