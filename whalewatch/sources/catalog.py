"""The cleaned inputs of one run, built lazily from a folder of raw tables.

Each cleaned table is one lazy plan shared by every job of the run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from whalewatch.config import WINDOW_DAYS
from whalewatch.session import configure
from whalewatch.sources import ingest
from whalewatch.sources.tables import Tables


class Sources:
    """Raw tables of a folder and their cleaned versions, built lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        configure(spark)
        self.spark = spark
        self.folder = folder
        self.raw = Tables(spark, folder)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.raw.accounts

    @cached_property
    def accounts_clean(self) -> DataFrame:
        return ingest.accounts_ingest(self.raw.accounts)

    @cached_property
    def events_ingested(self) -> tuple[DataFrame, DataFrame]:
        return ingest.events_ingest(self.raw.app_events)

    @property
    def events(self) -> DataFrame:
        return self.events_ingested[0]

    def events_near(self, start: str, end: str, days: int = WINDOW_DAYS) -> DataFrame:
        """Clean events that can fall in the windows of signups in [start, end].

        The time bound is applied before deduplication, so it reaches the
        Parquet scan; that is exact because repeats of an event id are
        copies of one another and share their event time.
        """
        from whalewatch.operators.behaviour import time_bound

        raw = self.raw.app_events.where(time_bound("event_ts", start, end, days))
        return ingest.events_ingest(raw)[0]

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw.payments

    @cached_property
    def trades_ingested(self) -> tuple[DataFrame, DataFrame]:
        return ingest.trades_ingest(self.raw.trades)

    @property
    def trades(self) -> DataFrame:
        return self.trades_ingested[0]

    def trades_near(self, start: str, end: str, days: int = WINDOW_DAYS) -> DataFrame:
        """Clean trades that can fall in the windows of signups in [start, end].

        Like in :meth:`events_near`, the time bound reaches the Parquet scan,
        before repeats are sought. Rows that share a trade id are taken to share
        its opening time.
        """
        from whalewatch.operators.behaviour import time_bound

        return ingest.trades_ingest(self.raw.trades.where(time_bound("opened_ts", start, end, days)))[0]

    @cached_property
    def quotes(self) -> DataFrame:
        """The clean hourly index; a fixed-size series, checkpointed once per run."""
        from whalewatch.session import cut_lineage

        return cut_lineage(ingest.index_quotes_ingest(self.raw.index_quotes))

    @cached_property
    def labels(self) -> DataFrame:
        return ingest.dedupe_labels(self.raw.user_labels)

    @property
    def instruments(self) -> DataFrame:
        return self.raw.instruments

    @property
    def published_scores(self) -> DataFrame:
        return self.raw.published_scores
