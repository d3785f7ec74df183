"""Ranking documents for many short texts at once, by the terms they share.

The terms are dealt to a few owners. Documents are dealt to blocks, and items to
bundles. For each block, a bundle travels from owner to owner: it meets the
owner's postings of that block, adds their whole-number contributions to its
sparse accumulators (one for each item and document with a shared term) and goes
on. Owners of rare terms come first, so accumulators stay few until the last one,
which keeps each item's best documents of the block. The best of all blocks are
the result.

A task holds one block and one bundle, whatever the number of documents and items
and however frequent a term is. The score is a form of BM25 in whole numbers, so
the order of additions changes nothing.

Terms are runs of letters and digits; all characters outside ASCII count as
letters, and only A-Z are lower-cased. Null and empty texts have no terms. Rows
without doc_id are ignored, and of rows that share one, the one with most terms
counts. An item has the terms of all its rows. Equal scores rank by doc_id.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored

OWNER_SHARES = (0.02, 0.15)  # of all documents; an owner has the terms below its share, the last one the rest
BLOCK_DOCS = 8192
BUNDLE_ITEMS = 256
MAX_SENT_BYTES = 4_000_000  # of terms sent to every worker; beyond that all terms of the documents are joined with them

_letters = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
TO_TERMS = bytes(b if b in _letters else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_TERMS).split()


def term_counts(texts: DataFrame, wanted: frozenset[bytes] | None = None) -> DataFrame:
    """For each row of ``texts`` (id long, text string): id, n (terms with repeats), terms and counts.

    With ``wanted``, only those terms are listed; n counts all.
    """

    def describe(batches):
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                sizes.append(len(found))
                tally = Counter(found)
                for term in tally if wanted is None else wanted & tally.keys():
                    terms.append(term.decode())
                    counts.append(tally[term])
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((terms, pa.string()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return texts.mapInArrow(describe, "id long, n long, terms array<string>, counts array<long>")


def listed(counted: DataFrame, *keep: str) -> DataFrame:
    """A row for each term of :func:`term_counts`."""
    pairs = F.explode(F.arrays_zip("terms", "counts")).alias("pair")
    return counted.select(*keep, pairs).select(*keep, F.col("pair.terms").alias("term"), F.col("pair.counts").alias("tf"))


def weight(df: Column, n_docs: int) -> Column:
    """Of a term that ``df`` of ``n_docs`` documents hold."""
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * df + 1))).cast("long")


# of a term with tf occurrences in a document of n terms, for each unit of the term's weight
SATURATION = "(1000000000 * tf) div (1000 * tf + 12 * (75 + (25 * n * {n_docs}L) div {n_terms}L))"


def add_postings(k: int | None):
    """A stage: each bundle meets an owner's postings. With ``k``, only the best ``k`` documents of each item go on."""

    def meet(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundles):
            return bundles
        column = lambda name: bundles[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        item, term, weights = (column(c) for c in ("item", "term", "weight"))
        held_item, held_doc, held_score = (column(c) for c in ("held_item", "held_doc", "score"))
        posted = postings.sort_by("term")
        posted_term, posted_doc, part = (posted[c].to_numpy() for c in ("term", "doc", "part"))

        items = np.unique(item)
        docs = np.unique(np.r_[held_doc, posted_doc])
        scores = np.zeros((len(items), len(docs)), np.int64)
        scores[np.searchsorted(items, held_item), np.searchsorted(docs, held_doc)] = held_score
        place = np.searchsorted(docs, posted_doc)
        starts, ends = (np.searchsorted(posted_term, term, side) for side in ("left", "right"))
        for row, w, a, b in zip(np.searchsorted(items, item), weights, starts, ends):
            if a < b:  # a document has a term once
                scores[row, place[a:b]] += w * part[a:b]

        row, at = np.nonzero(scores)
        if k is not None:
            order = np.lexsort((at, -scores[row, at], row))
            row, at = row[order], at[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, at = row[rank < k], at[rank < k]
        for name, values in (("held_item", items[row]), ("held_doc", docs[at]), ("score", scores[row, at])):
            one = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()))
            bundles = bundles.set_column(bundles.schema.get_field_index(name), name, one)
        return bundles

    return meet


BUNDLE = (
    "block long, bundle long, item array<long>, term array<long>, weight array<long>, "
    "held_item array<long>, held_doc array<long>, score array<long>"
)


def best_documents(
    items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Returns item_id, rank (from 1), doc_id and score.
    """
    rows = items.select(items[item_id].cast("long").alias("id"), items[text].alias("text")).where("id is not null")
    asked = stored(listed(term_counts(rows), "id").groupBy("id", "term").agg(F.sum("tf").alias("times")))
    size, n_items = asked.agg(F.coalesce(F.sum(F.octet_length("term") + 50), F.lit(0)), F.count_distinct("id")).first()
    few = size <= MAX_SENT_BYTES
    wanted = frozenset(r["term"].encode() for r in asked.select("term").distinct().collect()) if few else None

    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).where("id is not null")
    counted = term_counts(texts, wanted).groupBy("id").agg(F.max(F.struct("n", "terms", "counts")).alias("most"))
    counted = stored(counted.select("id", "most.*").where("n > 0"))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    held = listed(counted).groupBy("term").agg(F.count("*").alias("df"))
    owner = sum((F.when(F.col("df") > share * n_docs, 1).otherwise(0) for share in OWNER_SHARES), F.lit(0))
    bundle = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n_items / BUNDLE_ITEMS))))
    asked = stored(asked.join(held, "term").select(
        bundle.alias("bundle"), F.col("id").alias("item"), "term", F.xxhash64("term").alias("number"),
        (F.col("times") * weight(F.col("df"), n_docs)).alias("weight"), owner.alias("owner"),
    ))
    wanted_by = asked.select("bundle", "term", "number", "owner").distinct()
    wanted_by = F.broadcast(wanted_by) if few else wanted_by

    blocks = max(1, math.ceil(n_docs / BLOCK_DOCS))
    postings = listed(counted, "id", "n").join(wanted_by, "term").select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.col("bundle").alias("bundle"), "owner", F.col("number").alias("term"),
        F.col("id").alias("doc"), F.expr(SATURATION.format(n_docs=n_docs, n_terms=n_terms)).alias("part"),
    )

    listing = F.collect_list(F.struct("item", "number", "weight")).alias("asked")
    none = F.array().cast("array<long>")
    bundles = asked.groupBy("bundle").agg(listing).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "bundle",
        F.col("asked.item").alias("item"), F.col("asked.number").alias("term"), F.col("asked.weight").alias("weight"),
        none.alias("held_item"), none.alias("held_doc"), none.alias("score"),
    )
    for stage in range(len(OWNER_SHARES) + 1):
        owned = postings.where(F.col("owner") == stage).drop("owner").groupBy("block", "bundle")
        last = stage == len(OWNER_SHARES)
        bundles = bundles.groupBy("block", "bundle").cogroup(owned).applyInArrow(add_postings(k if last else None), BUNDLE)

    best = bundles.select(F.explode(F.arrays_zip("held_item", "held_doc", "score")).alias("hit")).select("hit.*")
    rank = F.row_number().over(Window.partitionBy("held_item").orderBy(F.desc("score"), "held_doc"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("held_item").alias("item_id"), "rank", F.col("held_doc").alias("doc_id"), "score")
