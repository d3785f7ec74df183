"""The cohorts entity: signup weeks with volatility-index features.

Users who sign up in the same week form a cohort. Each cohort carries
statistics of the hourly volatility index over that week, raw and z-scored
against the moments of the whole date range, so cohorts of calm and of
turbulent markets can be told apart.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.functions.dates import week_start
from whalewatch.operators.users import signup_between

COHORT_STAT_COLUMNS = (
    "n_quotes", "raw_mean", "raw_min", "raw_max", "raw_std",
    "z_mean", "z_min", "z_max", "z_std",
)


@dataclass(frozen=True)
class Moments:
    """Mean and population deviation of the index over a fitting range."""

    mean: float | None
    std: float | None

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, d: dict) -> "Moments":
        return cls(d.get("mean"), d.get("std"))


def quotes_in_range(quotes: DataFrame, start: str, end: str) -> DataFrame:
    return quotes.where(signup_between("quote_ts", start, end)).select("quote_ts", "value")


def fit_moments(quotes: DataFrame, start: str, end: str) -> Moments:
    """Moments of the clean hourly index over [start, end].

    Two numbers reach the driver; they are saved with the features so that
    scoring z-scores with the training range's moments.
    """
    row = quotes_in_range(quotes, start, end).agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s")
    ).first()
    return Moments(row["m"], row["s"])


def cohort_index_features(
    quotes: DataFrame, start: str, end: str, moments: Moments | None = None
) -> DataFrame:
    """Per week with quotes in [start, end]: raw and z-scored index statistics.

    ``quotes`` is the clean hourly series. ``moments`` default to those of
    the same range; pass saved ones to reuse a training range's scaling.
    """
    if moments is None:
        moments = fit_moments(quotes, start, end)
    hours = quotes_in_range(quotes, start, end)
    if moments.std:
        z = (F.col("value") - F.lit(moments.mean)) / F.lit(moments.std)
    else:
        z = F.lit(None).cast("double")
    hours = hours.select(
        week_start(F.col("quote_ts")).alias("cohort_start"), "value", z.alias("z")
    )
    return hours.groupBy("cohort_start").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg("value").alias("raw_mean"), F.min("value").alias("raw_min"),
        F.max("value").alias("raw_max"), F.stddev_pop("value").alias("raw_std"),
        F.avg("z").alias("z_mean"), F.min("z").alias("z_min"),
        F.max("z").alias("z_max"), F.stddev_pop("z").alias("z_std"),
    )


def weeks_of_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per Monday-to-Sunday week overlapping [start, end]."""
    first = week_start(F.lit(start).cast("date"))
    last = week_start(F.lit(end).cast("date"))
    return spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("cohort_start")
    )


def cohorts_entity(
    spark: SparkSession, quotes: DataFrame, start: str, end: str, moments: Moments | None = None
) -> DataFrame:
    """Every signup week touching [start, end], with its index features.

    The week grid has one row per week of the range, so the join is a
    broadcast of a frame whose size the date range bounds.
    """
    features = cohort_index_features(quotes, start, end, moments)
    weeks = weeks_of_range(spark, start, end)
    out = weeks.join(F.broadcast(features), "cohort_start", "left")
    return out.select(
        F.date_format("cohort_start", "yyyy-MM-dd").alias("cohort_id"),
        "cohort_start",
        F.coalesce(F.col("n_quotes"), F.lit(0)).alias("n_quotes"),
        *COHORT_STAT_COLUMNS[1:],
    )
