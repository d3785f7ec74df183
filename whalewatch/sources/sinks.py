"""Sinks for clean tables and the prediction table.

The prediction table is a folder of Parquet data with a commit log. A load writes
only what it adds or changes, and then a commit that names all folders the table
now consists of. Readers see either the old or the new table, never a half-applied
load, and a failed load leaves the table as it was.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whalewatch.session import cut_lineage
from whalewatch.sources.schemas import PREDICTION_COLUMNS, PUBLISHED_SCORES

PREDICTION_KEY = ("topic_type", "report_date", "model_type", "user_id")


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a clean table, replacing an earlier run's output at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# ---------------------------------------------------------------- CSV export

def predictions_folder(root: str, users_from: str, users_till: str) -> str:
    """The export folder of a signup range: ``results<from>-<till>``."""
    return f"{root.rstrip('/')}/results{users_from}-{users_till}"


def write_predictions_csv(df: DataFrame, folder: str) -> None:
    """Write predictions as headed CSV, replacing the folder's earlier content."""
    (df.select(*PREDICTION_COLUMNS).write.mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd").csv(folder))


def read_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.schema(PUBLISHED_SCORES).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").csv(folder))


# ---------------------------------------------------------------- versioned table

class ConcurrentCommit(RuntimeError):
    """Another writer changed the table first. Nothing of this load shows; it can be repeated."""


class PredictionTable:
    """A Parquet table of predictions by report date, with a commit log.

    Each write makes a new ``data=`` folder with one folder for each report date. A
    commit lists the date folders that make up the table, so appending touches no
    earlier file, and a merge replaces only the dates it changes. Commits are
    numbered and put in place by one rename that fails if the number is taken: of
    two writers that start from the same table, one gets :class:`ConcurrentCommit`.
    """

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> tuple[int, list[str]] | None:
        """Number and date folders of the latest commit."""
        try:
            log = self.spark.read.schema("folders array<string>, seq bigint").json(f"{self.root}/{self.COMMITS}")
        except AnalysisException:
            return None
        last = log.agg(F.max("seq").alias("seq"), F.max_by("folders", "seq").alias("folders")).first()
        return None if last["seq"] is None else (last["seq"], last["folders"] or [])

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no prediction table at {self.root}")
        return self._rows(cur[1])

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], PUBLISHED_SCORES)
        reader = self.spark.read.schema(PUBLISHED_SCORES).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{f}" for f in folders)).select(*PREDICTION_COLUMNS)

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        """New date folders with these rows, and how many rows they hold."""
        data = f"data={uuid.uuid4().hex}"
        # even files, however many rows one date has
        rows = df.select(*PREDICTION_COLUMNS).hint("rebalance", "report_date")
        rows.write.mode("errorifexists").partitionBy("report_date").parquet(f"{self.root}/{data}")
        # Parquet footers hold row counts, so this count reads no data pages.
        counts = self.spark.read.schema(PUBLISHED_SCORES).parquet(f"{self.root}/{data}").groupBy("report_date").count().collect()
        return [f"{data}/{date_folder(r['report_date'])}" for r in counts], sum(r["count"] for r in counts)

    def _commit(self, seq: int, folders: list[str]) -> None:
        staged, log = f"{self.root}/_staged-{uuid.uuid4().hex}", f"{self.root}/{self.COMMITS}"
        record = self.spark.createDataFrame([(folders,)], "folders array<string>")
        record.coalesce(1).write.json(staged)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        files = hadoop.Path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(hadoop.Path(log))
        context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
        never_overwrite = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(hadoop.Path(staged), hadoop.Path(f"{log}/seq={seq}"), never_overwrite)
        except Py4JJavaError as e:
            if "FileAlreadyExists" in e.java_exception.getClass().getName():
                raise ConcurrentCommit(f"commit {seq} of {self.root} was taken by another writer") from e
            raise

    def replace(self, df: DataFrame) -> int:
        """Make ``df`` the whole table; returns rows written."""
        seq, _ = self.current() or (0, [])
        folders, written = self._write(df)
        self._commit(seq + 1, folders)
        return written

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df``; returns rows written."""
        seq, old = self.current() or (0, [])
        folders, written = self._write(df)
        self._commit(seq + 1, old + folders)
        return written

    def merge(self, df: DataFrame) -> int:
        """Put the rows of ``df`` in place of those with the same key; returns the rows written for their report dates."""
        seq, old = self.current() or (0, [])
        new = cut_lineage(dedupe_by_key(df.select(*PREDICTION_COLUMNS)))
        dates = {date_folder(r["report_date"]) for r in new.select("report_date").distinct().collect()}
        touched = [f for f in old if f.split("/")[1] in dates]
        folders, written = self._write(merge_predictions(self._rows(touched), new))
        self._commit(seq + 1, [f for f in old if f not in touched] + folders)
        return written


def date_folder(date) -> str:
    return f"report_date={date or '__HIVE_DEFAULT_PARTITION__'}"


def table_load(table: PredictionTable, new_rows: DataFrame, truncate: bool = False) -> int:
    """Load rows by column name, appending or truncating first; returns the number of new rows."""
    return table.replace(new_rows) if truncate else table.append(new_rows)


def dedupe_by_key(rows: DataFrame) -> DataFrame:
    """One row per prediction key: the largest prob, then the largest class."""
    w = Window.partitionBy(*PREDICTION_KEY).orderBy(
        F.col("prob").desc_nulls_last(), F.col("class_prediction").desc_nulls_last()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_predictions(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Target rows whose key is not in the new rows, plus one row per new key."""
    new = dedupe_by_key(new_rows.select(*PREDICTION_COLUMNS))
    kept = target.join(new.select(*PREDICTION_KEY), list(PREDICTION_KEY), "left_anti")
    return kept.select(*PREDICTION_COLUMNS).unionByName(new)


def upsert_predictions(table: PredictionTable, new_rows: DataFrame) -> int:
    """Merge new rows into the table by key, or start the table with them; a rerun adds no rows."""
    return table.merge(new_rows)


def repair_layout(rows: DataFrame) -> DataFrame:
    """Undo the old layout, where the probability sat in class_prediction."""
    old = (F.col("prob") == 0) & (F.col("class_prediction") > 0) & (F.col("class_prediction") < 1)
    return rows.select(
        "topic_type", "report_date", "model_type", "user_id",
        F.when(old, F.when(F.col("class_prediction") > 0.5, 1.0).otherwise(0.0))
        .otherwise(F.col("class_prediction")).alias("class_prediction"),
        F.when(old, F.col("class_prediction")).otherwise(F.col("prob")).alias("prob"),
    )


def cleanup_published_scores(rows: DataFrame) -> DataFrame:
    """Repaired layout and one row per prediction key."""
    return dedupe_by_key(repair_layout(rows).dropDuplicates()).select(*PREDICTION_COLUMNS)
