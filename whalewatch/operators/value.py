"""Customer value, the prediction target, and the labels derived from it.

Value is the commission a user earns the app on trades opened after the
observation window and before the horizon, so the target never overlaps the
behaviour the features see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import HIGH_VALUE, HORIZON_DAYS, MEDIUM_VALUE, WINDOW_DAYS
from whalewatch.functions.cleaning import nan_to_null
from whalewatch.operators.behaviour import in_window, time_bound, window_end


def customer_value(
    users: DataFrame, trades: DataFrame,
    interval_days: int = WINDOW_DAYS, horizon_days: int = HORIZON_DAYS,
    start: str | None = None, end: str | None = None,
) -> DataFrame:
    """Commission on each user's trades opened in [signup + interval, signup + horizon).

    When all ``users`` signed up in [start, end], giving that range keeps other trades out of the scan.
    """
    if start is not None and end is not None:
        trades = trades.where(time_bound("opened_ts", start, end, horizon_days))
    t = trades.select(
        "trade_id", "user_id", "opened_ts", nan_to_null("commission_eur").alias("commission_eur")
    ).dropDuplicates(["trade_id"])
    joined = t.join(users.select("user_id", "signup_ts"), "user_id", "inner").where(
        in_window("opened_ts", "signup_ts", interval_days, horizon_days)
    )
    sums = joined.groupBy("user_id").agg(F.sum("commission_eur").alias("value"))
    return users.select("user_id").join(sums, "user_id", "left").select(
        "user_id", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def value_labels(
    users: DataFrame, values: DataFrame,
    medium: float = MEDIUM_VALUE, high: float = HIGH_VALUE, horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """The regression value, the whale flag and the low/medium/high class."""
    v = F.col("value")
    return values.join(users.select("user_id", "signup_ts"), "user_id", "inner").select(
        "user_id",
        v.alias("reg_label"),
        (v >= high).cast("int").alias("binaryclass_label"),
        F.when(v < medium, 0).when(v < high, 1).otherwise(2).cast("int").alias("multiclass_label"),
        window_end(F.col("signup_ts"), horizon_days).alias("time"),
    )


def value_quantile_thresholds(
    values: DataFrame, ps=(1 / 3, 2 / 3, 0.8), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of value, used to set label thresholds.

    Quantile sketches merge map-side; the rank error is about 1/accuracy.
    """
    ps = [float(p) for p in ps]
    row = values.agg(
        F.percentile_approx("value", ps, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return row.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("value"))),
        "n_users",
    ).select(F.col("col.p").alias("p"), F.col("col.value").alias("value"), "n_users")


def cohort_value_summary(users: DataFrame, deposits: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cohort: users, whales, their share, mean deposit and mean value."""
    joined = (
        users.select("user_id", "cohort_id")
        .join(deposits.select("user_id", "initial_deposit"), "user_id", "left")
        .join(labels.select("user_id", "reg_label", "binaryclass_label", "multiclass_label"),
              "user_id", "left")
    )
    return joined.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("binaryclass_label") == 1).alias("n_whales"),
        (F.count_if(F.col("binaryclass_label") == 1) / F.count(F.lit(1))).alias("whale_share"),
        F.count_if(F.col("multiclass_label") == 1).alias("n_medium"),
        F.avg("initial_deposit").alias("mean_initial_deposit"),
        F.avg("reg_label").alias("mean_value"),
    )
