"""What was known about users at a given date.

Rows count by two times: when something happened, which must lie in a user's
observation window, and when it became known, which must lie before a cutoff.
Cutoffs are midnights, so rows are first added up by user and day of arrival.
Each cutoff then reads a few sums instead of all rows, however many cutoffs a
user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import WINDOW_DAYS
from whalewatch.functions.cleaning import lower_trim, nan_to_null
from whalewatch.operators.behaviour import in_window, window_end


def point_in_time_features(
    asked: DataFrame, users: DataFrame, events: DataFrame, trades: DataFrame, payments: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """One row for each different (user_id, report_date) of ``asked`` whose user is in ``users``.

    ``events`` and ``trades`` are clean ones, ``payments`` status rows. Events that
    arrived on or after the report date show only in ``n_later_events``. A deposit
    counts if its row was updated before both the report date and the window's end.
    """
    signups = users.select("user_id", "signup_ts")
    key = ["user_id", "report_date"]
    rows = asked.select(*key).distinct().join(signups, "user_id")
    known = F.coalesce(F.col("day") < F.col("report_date"), F.lit(False))

    seen = events.join(signups, "user_id").where(in_window("event_ts", "signup_ts", 0, days))
    seen = seen.groupBy("user_id", F.to_date("ingest_ts").alias("day")).agg(F.count("*").alias("n"))
    seen = rows.select(*key).join(seen, "user_id").groupBy(*key).agg(
        F.sum(F.when(known, F.col("n"))).alias("n_events"), F.sum(F.when(~known, F.col("n"))).alias("n_later_events"))

    opened = trades.join(signups, "user_id").where(in_window("opened_ts", "signup_ts", 0, days))
    opened = opened.groupBy("user_id", F.to_date("opened_ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum("stake_eur").alias("stake"))
    opened = rows.select(*key).join(opened, "user_id").where(known).groupBy(*key).agg(
        F.sum("n").alias("n_trades"), F.sum("stake").alias("sum_stake"))

    paid = payments.where((lower_trim("kind") == "deposit") & (lower_trim("status") == "completed"))
    paid = paid.join(signups, "user_id").where(F.col("updated_ts") < window_end(F.col("signup_ts"), days))
    amount = nan_to_null("amount_eur")
    first = F.min(F.struct("created_ts", "payment_id", amount.isNull().alias("unknown"), amount.alias("amount")))
    paid = paid.groupBy("user_id", F.to_date("updated_ts").alias("day")).agg(first.alias("first"))
    paid = rows.select(*key).join(paid, "user_id").where(known).groupBy(*key).agg(F.min("first").alias("first"))

    closed = window_end(F.col("signup_ts"), days) <= F.col("report_date").cast("timestamp_ntz")
    out = rows.select(*key, closed.alias("window_closed"))
    for part in (seen, opened, paid):
        out = out.join(part, key, "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return out.select(
        *key, "window_closed", zero("n_events"), zero("n_later_events"), zero("n_trades"),
        F.coalesce("sum_stake", F.lit(0.0)).alias("sum_stake"),
        F.when(F.col("first").isNull(), 0.0).otherwise(F.col("first.amount")).alias("initial_deposit"),
    )
