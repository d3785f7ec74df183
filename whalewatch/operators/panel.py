"""Customers over time: what was known of them at each month start, and how value builds up with age.

Months of one user look back and ahead over the same trades. So trades are first
added up by user and day, and each day's sums go only to the months that they
concern, instead of joining every month with every trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.config import HORIZON_DAYS, WINDOW_DAYS
from whalewatch.functions.cleaning import nan_to_null
from whalewatch.operators.users import window_end

PERIOD_DAYS = 30


def month_date(month: str) -> F.Column:
    """The first day of a month given as 'yyyy-MM' or as a date."""
    return F.lit(f"{month[:7]}-01").cast("date")


def _month_after(day: str) -> F.Column:
    return F.add_months(F.trunc(day, "month"), 1)


def _trade_months(trades: DataFrame, days: int, horizon_days: int) -> DataFrame:
    """What the trades of each user add to each month, before it and after it."""
    daily = trades.groupBy("user_id", F.to_date("opened_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stake_eur").alias("stake"), F.sum("commission_eur").alias("commission"),
        F.max("opened_ts").alias("last"))
    earliest = F.trunc(F.date_sub("day", horizon_days - 1), "month")
    months = daily.select("*", F.explode(F.sequence(earliest, _month_after("day"), F.expr("interval 1 month"))).alias("month"))
    first_known = F.col("month") == _month_after("day")
    recent = first_known & (F.date_add("day", days) >= F.col("month"))
    ahead = (F.col("month") <= F.col("day")) & (F.date_add("month", horizon_days) > F.col("day"))
    return months.where(first_known | ahead).groupBy("user_id", "month").agg(
        F.sum(F.when(recent, F.col("n"))).alias("n_trades"),
        F.sum(F.when(recent, F.col("stake"))).alias("sum_stake"),
        F.sum(F.when(recent, F.col("commission"))).alias("sum_commission"),
        F.sum(F.when(first_known, F.col("commission"))).alias("new_commission"),
        F.max(F.when(first_known, F.col("last"))).alias("new_last"),
        F.sum(F.when(ahead, F.col("commission"))).alias("next_value"),
    )


def _active_days(events: DataFrame, days: int) -> DataFrame:
    """Days with events in the ``days`` before each month that were known at its start."""
    daily = events.groupBy("user_id", F.to_date("event_ts").alias("day")).agg(F.min("ingest_ts").alias("known"))
    daily = daily.withColumn("month", _month_after("day"))
    seen = (F.date_add("day", days) >= F.col("month")) & (F.col("known") < F.col("month").cast("timestamp_ntz"))
    return daily.where(seen).groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n_active_days"))


def user_month_panel(
    accounts: DataFrame, trades: DataFrame, events: DataFrame, first: str, last: str,
    days: int = WINDOW_DAYS, horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """One row per month start from ``first`` to ``last`` and user whose first ``days`` days are over by then.

    ``trades`` and ``events`` are clean ones. Every column but next_value, the
    commission of the ``horizon_days`` from the month's start, uses only what was
    known at the start. Users without activity have rows too. ``days`` must not
    exceed the shortest month.
    """
    if days > 28:
        raise ValueError("a look back of over 28 days can hold two month starts")
    signups = accounts.groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    ready = window_end(F.col("signup_ts"), days)
    # the first month that starts at or after the end of the user's first days
    since = F.when(F.trunc(ready, "month").cast("timestamp_ntz") == ready, F.trunc(ready, "month")).otherwise(_month_after(ready))
    since = F.greatest(since, month_date(first))
    rows = signups.where(since <= month_date(last)).select(
        "user_id", "signup_ts", F.explode(F.sequence(since, month_date(last), F.expr("interval 1 month"))).alias("month"))

    # months before a user's first row still count in the running totals
    traded = _trade_months(trades, days, horizon_days).where(F.col("month") <= month_date(last))
    key = ["user_id", "month"]
    so_far = Window.partitionBy("user_id").orderBy("month")
    both = rows.join(traded, key, "full").join(_active_days(events, days), key, "left")
    both = both.withColumn("total", F.sum("new_commission").over(so_far)).withColumn("latest", F.max("new_last").over(so_far))

    start = F.col("month").cast("timestamp_ntz")
    amount = lambda c: F.coalesce(c, F.lit(0.0))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return both.where("signup_ts is not null").select(
        *key, F.timestamp_diff("DAY", F.col("signup_ts"), start).cast("int").alias("age_days"),
        count("n_trades").alias("n_trades"), amount("sum_stake").alias("sum_stake"),
        amount("sum_commission").alias("sum_commission"), amount("total").alias("total_commission"),
        F.timestamp_diff("DAY", F.col("latest"), start).cast("int").alias("days_since_trade"),
        count("n_active_days").alias("n_active_days"), amount("next_value").alias("next_value"),
    )


def cohort_value_curve(accounts: DataFrame, trades: DataFrame, as_of: str, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Value and activity of each signup month by age, in periods of ``period_days`` days since signup.

    A period shows once all users of the month have completed it by ``as_of``,
    also if nobody traded. Each trade id counts once.
    """
    signups = accounts.groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    signups = signups.withColumn("signup_month", F.trunc("signup_ts", "month"))
    traded = trades.select("user_id", "trade_id", "opened_ts", nan_to_null("commission_eur").alias("commission_eur"))
    traded = traded.join(signups, "user_id").where("opened_ts >= signup_ts").dropDuplicates(["user_id", "trade_id"])
    age = F.timestamp_diff("DAY", F.col("signup_ts"), F.col("opened_ts"))
    # first by user, so that counting active users needs no distinct count
    per_user = traded.groupBy("user_id", "signup_month", F.floor(age / period_days).cast("int").alias("period")).agg(
        F.sum("commission_eur").alias("value"))
    sums = per_user.groupBy("signup_month", "period").agg(F.count(F.lit(1)).alias("n_active"), F.sum("value").alias("value"))

    months = signups.groupBy("signup_month").agg(F.count(F.lit(1)).alias("n_users"))
    complete = F.timestamp_diff(
        "DAY", F.add_months("signup_month", 1).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))
    last = F.floor(complete / period_days).cast("int") - 1
    grid = months.where(last >= 0).select("signup_month", "n_users", F.explode(F.sequence(F.lit(0), last)).alias("period"))
    value = F.coalesce(F.col("value") / F.col("n_users"), F.lit(0.0))
    so_far = Window.partitionBy("signup_month").orderBy("period")
    return grid.join(sums, ["signup_month", "period"], "left").select(
        "signup_month", "period", "n_users", F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"), value.alias("value"),
    ).withColumn("cumulative_value", F.sum("value").over(so_far))
