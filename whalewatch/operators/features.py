"""Hand-named features over the entities: calendar parts, per-user
aggregates of daily rows, cohort columns copied to users and cohort
aggregates handed back to users.

These are the named, fixed-schema views of what deep feature synthesis
computes generically in :mod:`whalewatch.operators.synthesis`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.functions import dates


def calendar_parts(events: DataFrame, ts: str = "event_ts", key: str = "event_id") -> DataFrame:
    c = F.col(ts)
    return events.select(
        key,
        dates.day(c).alias("day"), dates.week(c).alias("week"), dates.month(c).alias("month"),
        dates.weekday(c).alias("weekday"), dates.weekend(c).alias("weekend"),
    )


def user_daily_aggregates(users: DataFrame, daily: DataFrame) -> DataFrame:
    """The eight aggregation primitives over each user's daily rows."""
    agg = daily.groupBy("user_id").agg(
        F.sum("amount").alias("sum_amount"),
        F.stddev_pop("amount").alias("std_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
        F.avg("amount").alias("mean_amount"),
        F.count(F.lit(1)).alias("count_days"),
        F.avg(F.coalesce(F.col("traded"), F.lit(False)).cast("int")).alias("pct_traded"),
        F.size(F.collect_set(dates.weekday(F.col("date")))).cast("bigint").alias("nunique_weekday"),
    )
    out = users.select("user_id").join(agg, "user_id", "left")
    return out.select(
        "user_id", F.coalesce("sum_amount", F.lit(0.0)).alias("sum_amount"),
        "std_amount", "max_amount", "min_amount", "mean_amount",
        F.coalesce("count_days", F.lit(0)).alias("count_days"), "pct_traded",
        F.coalesce("nunique_weekday", F.lit(0)).alias("nunique_weekday"),
    )


def agg_of_transform(users: DataFrame, daily: DataFrame) -> DataFrame:
    """Aggregates of calendar transforms of each user's daily dates.

    Calendar parts have small fixed domains, so distinct counts use sets and
    need a single shuffle, with no expansion per distinct column.
    """
    d = F.col("date")
    agg = daily.groupBy("user_id").agg(
        F.avg(dates.weekend(d).cast("int")).alias("pct_weekend"),
        *[F.size(F.collect_set(fn(d))).cast("bigint").alias(f"nunique_{name}")
          for name, fn in (("day", dates.day), ("week", dates.week),
                           ("month", dates.month), ("weekday", dates.weekday))],
    )
    out = users.select("user_id").join(agg, "user_id", "left")
    return out.select(
        "user_id", "pct_weekend",
        *[F.coalesce(f"nunique_{n}", F.lit(0)).alias(f"nunique_{n}")
          for n in ("day", "week", "month", "weekday")],
    )


def direct_features(users: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Each user's cohort statistics and the month of the cohort's start."""
    c = cohorts.select(
        "cohort_id",
        F.col("raw_mean").alias("cohort_raw_mean"), F.col("raw_std").alias("cohort_raw_std"),
        F.col("z_mean").alias("cohort_z_mean"), F.col("z_std").alias("cohort_z_std"),
        dates.month(F.col("cohort_start")).alias("cohort_month"),
    )
    return users.select("user_id", "cohort_id").join(F.broadcast(c), "cohort_id", "left").drop("cohort_id")


def stacked_features(users_entity: DataFrame, daily: DataFrame) -> DataFrame:
    """Cohort aggregates of user and daily values, handed back to each user.

    Daily rows are first summed per user, so the cohort step aggregates one
    row per user rather than every daily row.
    """
    per_user = daily.groupBy("user_id").agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_days"))
    u = users_entity.select("user_id", "cohort_id", "initial_deposit").join(per_user, "user_id", "left")
    cohort = u.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("cohort_count_users"),
        F.avg("initial_deposit").alias("cohort_mean_initial_deposit"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("cohort_sum_amount"),
        F.avg(F.coalesce("_amount", F.lit(0.0))).alias("cohort_mean_user_amount"),
    )
    return users_entity.select("user_id", "cohort_id").join(cohort, "cohort_id", "left").select(
        "user_id", "cohort_id", "cohort_count_users", "cohort_mean_initial_deposit",
        "cohort_sum_amount", "cohort_mean_user_amount",
    )
