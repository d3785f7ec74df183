"""The users entity: who signed up when, their cohort, first deposit and
how quickly they reached the key events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import COHORT_CAP, SEED, TIME_TO_EVENTS
from whalewatch.functions.cleaning import lower_trim, nan_to_null, seconds_between
from whalewatch.functions.dates import week_start
from whalewatch.functions.hashing import key_hash


def day_start(date: str):
    return F.lit(date).cast("date").cast("timestamp_ntz")


def day_after(date: str):
    return F.date_add(F.lit(date).cast("date"), 1).cast("timestamp_ntz")


def signup_between(col: str, start: str, end: str):
    """``col`` falls on a calendar day in [start, end]; pushes to the scan."""
    return (F.col(col) >= day_start(start)) & (F.col(col) < day_after(end))


def window_end(signup: F.Column, days: int) -> F.Column:
    return signup + F.make_interval(days=F.lit(days))


def in_window(ts: str, signup: str, start_days: int, end_days: int) -> F.Column:
    """``ts`` lies in [signup + start_days, signup + end_days)."""
    lo = F.col(signup) if start_days == 0 else window_end(F.col(signup), start_days)
    return (F.col(ts) >= lo) & (F.col(ts) < window_end(F.col(signup), end_days))


def cohort_id(ts) -> "F.Column":
    """The cohort of a time: the Monday of its week as 'yyyy-MM-dd'."""
    return F.date_format(week_start(ts), "yyyy-MM-dd")


def users_in_range(accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Users whose signup date lies in [start, end], with their cohort.

    If a user id repeats, its earliest signup counts.
    """
    users = (
        accounts.where(signup_between("signup_ts", start, end))
        .groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    )
    return users.select("user_id", "signup_ts", cohort_id(F.col("signup_ts")).alias("cohort_id"))


def cohort_cap(users: DataFrame, n: int | None = COHORT_CAP, seed: int = SEED, buckets: int = 64) -> DataFrame:
    """Keep at most ``n`` users per cohort by a repeatable pseudo-random rank.

    Users are ranked by ``h`` (an MD5 draw of seed and user id), then user id.
    A single cohort may hold a large share of all users, so the rank runs in
    two steps: first within (cohort, hash bucket), keeping the best ``n`` of
    each bucket, then within the cohort over at most ``buckets * n`` rows.
    The cohort's best ``n`` are always among the buckets' best ``n``, so the
    result is exact, and each rank filter runs as a window group limit that
    trims rows before they are shuffled.
    """
    if n is None:
        return users
    from pyspark.sql import Window

    h = key_hash("user_id", seed, "cap")
    ranked = users.withColumn("_h", h).withColumn("_b", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    first = Window.partitionBy("cohort_id", "_b").orderBy("_h", "user_id")
    trimmed = ranked.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= n).drop("_rank")
    final = Window.partitionBy("cohort_id").orderBy("_h", "user_id")
    kept = trimmed.withColumn("_rank", F.row_number().over(final)).where(F.col("_rank") <= n)
    return kept.drop("_rank", "_h", "_b")


def time_to_event(users: DataFrame, window_events: DataFrame) -> DataFrame:
    """Whole seconds from signup to each user's first window event of key types.

    ``window_events`` are the observation-window rows (with ``signup_ts``).
    Null when the type does not occur in the window.
    """
    firsts = window_events.groupBy("user_id").agg(
        F.first("signup_ts").alias("_signup"),
        *[F.min(F.when(F.col("event_type") == t, F.col("event_ts"))).alias(name)
          for name, t in TIME_TO_EVENTS],
    )
    firsts = firsts.select(
        "user_id", *[seconds_between(F.col("_signup"), F.col(name)).alias(name)
                     for name, _ in TIME_TO_EVENTS]
    )
    return users.select("user_id").join(firsts, "user_id", "left")


def time_to_event_from_daily(users: DataFrame, daily_firsts: DataFrame) -> DataFrame:
    """Time-to-event from daily rows carrying per-day first times."""
    firsts = daily_firsts.groupBy("user_id").agg(
        F.first("signup_ts").alias("_signup"), *[F.min(f"first_{name}").alias(name) for name, _ in TIME_TO_EVENTS])
    firsts = firsts.select("user_id", *[seconds_between(F.col("_signup"), F.col(n)).alias(n) for n, _ in TIME_TO_EVENTS])
    return users.select("user_id").join(firsts, "user_id", "left")


def first_deposits(payments: DataFrame) -> DataFrame:
    """Each user's first completed deposit: (user_id, initial_deposit, first_deposit_ts).

    Each row of a deposit that reached 'completed' counts with its own values,
    even if the payment was later reversed, so a payment id that rows share
    never moves a deposit between users. The first is the earliest created, ties
    by payment id, then by amount with unknown ones last.
    """
    completed = payments.where((lower_trim("kind") == "deposit") & (lower_trim("status") == "completed"))
    rows = completed.select("user_id", "created_ts", "payment_id", nan_to_null("amount_eur").alias("amount_eur"))
    order = F.struct("created_ts", "payment_id", F.col("amount_eur").isNull(), "amount_eur")
    return rows.groupBy("user_id").agg(
        F.min_by("amount_eur", order).alias("initial_deposit"), F.min("created_ts").alias("first_deposit_ts")
    )


def payments_in_window(users: DataFrame, payments: DataFrame, window_days: int) -> DataFrame:
    """The payment rows known before each user's observation window closed."""
    closes = users.select("user_id", (F.col("signup_ts") + F.expr(f"interval {window_days} days")).alias("_closes"))
    return payments.join(closes, "user_id").where("updated_ts < _closes").select(payments.columns)


def initial_deposit(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Each user's first completed deposit in euros, 0 when there is none."""
    firsts = first_deposits(payments)
    return users.select("user_id").join(firsts, "user_id", "left").select(
        "user_id",
        F.when(F.col("first_deposit_ts").isNull(), F.lit(0.0))
        .otherwise(F.col("initial_deposit")).alias("initial_deposit"),
        "first_deposit_ts",
    )


def deposits_again(users: DataFrame, payments: DataFrame, from_days: int, to_days: int) -> DataFrame:
    """Whether each user started a deposit in [signup + from_days, signup + to_days) that was completed: user_id, label."""
    paid = payments.where((lower_trim("kind") == "deposit") & (lower_trim("status") == "completed"))
    paid = paid.join(users.select("user_id", "signup_ts"), "user_id").where(in_window("created_ts", "signup_ts", from_days, to_days))
    later = paid.select("user_id").distinct().withColumn("label", F.lit(1))
    return users.select("user_id").join(later, "user_id", "left").fillna(0, ["label"])


USER_ENTITY_COLUMNS = (
    "user_id", "cohort_id", "signup_ts", "platform", "country", "segment",
    "birth_year", "initial_deposit", *[n for n, _ in TIME_TO_EVENTS],
    "raw_mean", "raw_std", "z_mean", "z_std",
)


def user_details(users: DataFrame, accounts_clean: DataFrame, deposits: DataFrame, times: DataFrame) -> DataFrame:
    """Each user's account details, first deposit and time-to-event, whatever their cohort.

    All joins are left joins on keys that are unique on the right.
    """
    details = accounts_clean.select("user_id", "platform", "country", "segment", "birth_year")
    return (
        users.select("user_id", "cohort_id", "signup_ts")
        .join(details, "user_id", "left")
        .join(deposits.select("user_id", "initial_deposit"), "user_id", "left")
        .join(times, "user_id", "left")
    )


def with_cohort_features(details: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Users with their cohort's index features.

    The cohorts table has one row per week of the range, so it is broadcast:
    its size follows the date range, not the data.
    """
    cohort_cols = cohorts.select("cohort_id", "raw_mean", "raw_std", "z_mean", "z_std")
    return details.join(F.broadcast(cohort_cols), "cohort_id", "left").select(*USER_ENTITY_COLUMNS)


def merge_user_features(
    users: DataFrame, accounts_clean: DataFrame, deposits: DataFrame, times: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """One row per user joining details, deposit, time-to-event and cohort; no row multiplies or drops.

    A first deposit of unknown amount stays null.
    """
    return with_cohort_features(user_details(users, accounts_clean, deposits, times), cohorts)
