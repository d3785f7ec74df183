"""The corpus operations applied to a folder of tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.llm import (
    filter_audit, mixing, ngram_join, order_minhash, passages, pieces, projections, quality, ranking, secrets, tokencount,
    toxicity, voronoi,
)

MAX_TOKENS = 2048  # the context length that a document should fit in


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a public tokeniser file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels, by a checksum of the id, is held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out)
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and give digests of both results."""
    vocabulary = pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    docs = table(spark, folder, "documents").select("doc_id", pieces.encoded("text", vocabulary).alias("e"))
    return docs.select(
        "doc_id",
        F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("e.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("e.text"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those over the context length."""
    vocabulary = tokencount.load_vocabulary(tokenizer("word_bpe_49k.json"))
    text = F.coalesce("text", F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokencount.n_tokens(text, vocabulary).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


# Shares of the mix by source; all other sources share the rest.
SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.10, "src2": 0.10}
OTHER_SOURCES = 0.65


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated to the target weights of their sources and shuffled."""
    return mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, OTHER_SOURCES)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in all documents: where they stand, their digest and the forest's score."""
    model = secrets.train(secrets.shipped_findings(spark))
    found = secrets.find_secrets(table(spark, folder, "documents"), model, "doc_id")
    return found.select("doc_id", "at", F.sha2("secret", 256).alias("secret_sha256"), "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by what the documents themselves teach, and say which to keep."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", quality.quality("text", quality.train(docs)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= 0.5)


NEIGHBOURS = 5


def asks() -> Column:
    """The rows of embeddings that are queries."""
    return F.col("vec_id") % 50 == 0


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The highest integer inner products of each query vector with all other vectors."""
    vectors = table(spark, folder, "embeddings")
    whole = vectors.select("vec_id", voronoi.scaled_to_whole(F.col("embedding")).alias("vector"))
    return voronoi.top_products(whole, asks(), NEIGHBOURS)


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors found for each query vector, searched in all vectors."""
    return projections.nearest(table(spark, folder, "embeddings"), asks(), NEIGHBOURS, vector="embedding")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share 85 % or more of their four-word sequences."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that several documents share, and which of them to remove."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every source, in all orders that they can run in."""
    return filter_audit.order_report(filter_audit.failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, by weighted terms."""
    return ranking.best_documents(table(spark, folder, "benchmark"), table(spark, folder, "documents"), k=20)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they react when half of a text is replaced."""
    return order_minhash.edited_fingerprints(table(spark, folder, "documents"))
