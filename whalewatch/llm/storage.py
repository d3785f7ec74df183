"""Intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from whalewatch.session import fresh_work_path


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet under the session's shared folder and read it back.

    The result has no lineage, so lost executors cost no recomputation, later
    steps read only the columns they need, and repeated steps keep short plans.
    """
    path = fresh_work_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
