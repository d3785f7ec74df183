"""The labels file from the finance team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whalewatch.sources.ingest import dedupe_labels
from whalewatch.sources.schemas import USER_LABELS


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed labels CSV with the declared schema, one row per user."""
    raw = (spark.read.schema(USER_LABELS).option("header", True)
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))
    return dedupe_labels(raw)


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Write labels as a headed CSV (the format the finance team delivers)."""
    (labels.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
