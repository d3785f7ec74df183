"""Caller-given SQL over the raw tables, and parallel reads from a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whalewatch.sources.tables import register_views


def sql_extract(spark: SparkSession, folder: str, query: str, args: dict | None = None) -> DataFrame:
    """Register the raw tables as views and run ``query`` with named parameters.

    The result is a lazy plan: filters and projections of the query reach
    the Parquet scans, and the scan is split across all executors.
    """
    register_views(spark, folder)
    return spark.sql(query, args or {})


def read_warehouse(
    spark: SparkSession, url: str, table: str, partition_column: str | None = None,
    lower: int | None = None, upper: int | None = None, num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read a warehouse table over JDBC, in parallel ranges of a numeric column.

    Without a partition column the read runs in one task, so give one for
    large tables. ``query`` text can be passed as ``table`` in parentheses.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_warehouse(df: DataFrame, url: str, table: str, truncate: bool = False,
                    properties: dict | None = None) -> None:
    """Append to a warehouse table over JDBC, or truncate it and load.

    Each partition commits its own batch, so a JDBC load is not atomic; use
    :class:`whalewatch.sources.sinks.PredictionTable` where readers must
    never see a partial load.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if truncate:
        writer = writer.mode("overwrite").option("truncate", "true")
    else:
        writer = writer.mode("append")
    writer.save()
