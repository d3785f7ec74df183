"""Prepare a document corpus for training: filter, deduplicate, clean, mix and encode.

Every stage takes (spark, docs, folder) and returns a DataFrame; :func:`run`
writes each result to the shared folder and gives it to the next stage. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.llm import mixing, ngram_join, pieces, secrets, toxicity
from whalewatch.llm.queries import OTHER_SOURCES, SOURCE_WEIGHTS, table, tokenizer
from whalewatch.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels finds toxic."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity(docs["text"], model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word sequences."""
    groups = ngram_join.near_duplicates(docs, n=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id")
    docs = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # rows that repeat a document under its own doc_id; different texts under one doc_id stay
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    model = secrets.train(secrets.shipped_findings(spark))
    clean = secrets.without_secrets(docs, model)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents to the target weights of their sources, and shuffle."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, OTHER_SOURCES)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    vocabulary = pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "source", pieces.encoded("text", vocabulary)["ids"].alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
