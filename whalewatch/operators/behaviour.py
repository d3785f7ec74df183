"""Behaviour in the observation window: what each user did in the first
three weeks after signup, the only history features may see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import WINDOW_DAYS
from whalewatch.functions.cleaning import seconds_between
from whalewatch.operators.users import day_after, day_start, in_window, window_end

WINDOW_EVENT_COLUMNS = ("event_id", "user_id", "event_ts", "event_type", "instrument_id", "amount")


def time_bound(ts: str, start: str, end: str, days: int) -> F.Column:
    """A constant bound implied by the signup range, which reaches the scan."""
    return (F.col(ts) >= day_start(start)) & (
        F.col(ts) < F.date_add(day_after(end).cast("date"), days).cast("timestamp_ntz")
    )


def window_events_with_signup(
    users: DataFrame, events: DataFrame, days: int = WINDOW_DAYS,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Clean events in [signup_ts, signup_ts + days), with signup and ingest times.

    The join keeps the user equality, so it runs as a hash or sort-merge
    join; adaptive execution splits the partition of a very active user.
    """
    ev = events
    if start is not None and end is not None:
        ev = ev.where(time_bound("event_ts", start, end, days))
    joined = ev.join(users.select("user_id", "signup_ts"), "user_id", "inner")
    return joined.where(in_window("event_ts", "signup_ts", 0, days))


def observation_window(
    users: DataFrame, events: DataFrame, days: int = WINDOW_DAYS,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Each user's clean events from signup up to ``days`` later."""
    return window_events_with_signup(users, events, days, start, end).select(*WINDOW_EVENT_COLUMNS)


DAILY_COLUMNS = ("transaction_id", "user_id", "date", "n_events", "n_trades", "n_logins", "amount", "stake",
                 "deposited", "traded")


def daily_with_first_times(window_events: DataFrame) -> DataFrame:
    """Daily rows plus, per day, the first time of each key event type.

    One aggregation pass over the window events yields both the daily rows
    and, through the per-day first times, each user's time-to-event.
    """
    from whalewatch.config import TIME_TO_EVENTS

    t = F.col("event_type")
    daily = window_events.groupBy("user_id", F.to_date("event_ts").alias("date")).agg(
        F.first("signup_ts").alias("signup_ts"),
        *_daily_aggs(t),
        *[F.min(F.when(t == typ, F.col("event_ts"))).alias(f"first_{name}") for name, typ in TIME_TO_EVENTS],
    )
    return daily.select(_transaction_id(), "*")


def _transaction_id():
    return F.concat_ws("_", F.col("user_id").cast("string"), F.date_format("date", "yyyy-MM-dd")).alias("transaction_id")


def _daily_aggs(t):
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(t == "trade_open").alias("n_trades"),
        F.count_if(t == "login").alias("n_logins"),
        F.coalesce(F.sum(F.when(t == "deposit", F.col("amount"))), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum(F.when(t == "trade_open", F.col("amount"))), F.lit(0.0)).alias("stake"),
        F.bool_or(t == "deposit").alias("deposited"),
        F.bool_or(t == "trade_open").alias("traded"),
    ]


def daily_transactions(window_events: DataFrame) -> DataFrame:
    """One row per user and active calendar day of the window."""
    daily = window_events.groupBy("user_id", F.to_date("event_ts").alias("date")).agg(*_daily_aggs(F.col("event_type")))
    return daily.select(_transaction_id(), *DAILY_COLUMNS[1:])


def late_window_events(users: DataFrame, window_events: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per user, window events that arrived only after the window closed."""
    agg = window_events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_window_events"),
        F.count_if(F.col("ingest_ts") >= window_end(F.col("signup_ts"), days)).alias("n_late"),
        F.max(seconds_between(F.col("event_ts"), F.col("ingest_ts"))).alias("max_lag_seconds"),
    )
    out = users.select("user_id").join(agg, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("n_window_events", F.lit(0)).alias("n_window_events"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
        "max_lag_seconds",
        F.try_divide(F.col("n_late").cast("double"), F.col("n_window_events")).alias("late_share"),
    )


def window_trades(users: DataFrame, trades: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Clean trades opened in [signup_ts, signup_ts + days)."""
    joined = trades.join(users.select("user_id", "signup_ts"), "user_id", "inner")
    return joined.where(in_window("opened_ts", "signup_ts", 0, days))


def first_three_weeks_trades(
    users: DataFrame, trades: DataFrame, instruments: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """The aggregation primitives over each user's window trades.

    Instruments are a fixed reference list, so they are broadcast. Distinct
    counts of instruments and asset classes use sets, whose size the
    instrument list bounds, and avoid the extra shuffle of several exact
    distinct counts.
    """
    wt = window_trades(users, trades, days).join(
        F.broadcast(instruments.select("instrument_id", "asset_class")), "instrument_id", "left"
    )
    agg = wt.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("stake_eur").alias("sum_stake"),
        F.stddev_pop("stake_eur").alias("std_stake"),
        F.max("stake_eur").alias("max_stake"),
        F.min("stake_eur").alias("min_stake"),
        F.avg("stake_eur").alias("mean_stake"),
        F.avg((F.col("direction") == "buy").cast("int")).alias("pct_buy"),
        F.size(F.collect_set("instrument_id")).cast("bigint").alias("nunique_instruments"),
        F.size(F.collect_set("asset_class")).cast("bigint").alias("nunique_asset_classes"),
        F.sum("commission_eur").alias("commission_eur"),
    )
    out = users.select("user_id").join(agg, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("n_trades", F.lit(0)).alias("n_trades"),
        F.coalesce("sum_stake", F.lit(0.0)).alias("sum_stake"),
        "std_stake", "max_stake", "min_stake", "mean_stake", "pct_buy",
        F.coalesce("nunique_instruments", F.lit(0)).alias("nunique_instruments"),
        F.coalesce("nunique_asset_classes", F.lit(0)).alias("nunique_asset_classes"),
        F.coalesce("commission_eur", F.lit(0.0)).alias("commission_eur"),
    )


def approx_num_unique(events: DataFrame, log_k: int = 14) -> DataFrame:
    """Approximate distinct instruments per user over all of their events.

    Sketches are merged map-side, so a very active user costs no more shuffle
    than any other, and repeats never change the estimate. A sketch grows with
    the instruments of its user, up to 2^``log_k`` bytes, so the many users with
    few instruments take little memory.
    """
    return events.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("instrument_id", log_k)).alias("n_instruments")
    )
