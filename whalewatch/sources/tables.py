"""Read the raw tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whalewatch.sources.schemas import RAW


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table as a DataFrame, read with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW:
            raise AttributeError(name)
        return self[name]


def register_views(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Register raw tables as temporary views named after the tables."""
    names = list(names or RAW)
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return names
