"""Nudges: whom to send one, and what those sent have brought in."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import NUDGE_COST, NUDGE_REVENUE

WEEK_DAYS = 7
TOLERANCE = 1e-9


def rising_steps(pairs: DataFrame) -> list[tuple[float, float]]:
    """The non-decreasing step function of ``prob`` that lies closest to ``label``: where each step begins, and its value.

    Equal probabilities are joined first. Neighbouring ones whose labels don't
    rise share a step, so the steps, which come to the driver, are far fewer than
    the users. Empty without pairs.
    """
    points = pairs.groupBy("prob").agg(F.avg(F.col("label").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return []
    model = IsotonicRegression(featuresCol="prob", labelCol="label", weightCol="weight").fit(points)
    steps: list[tuple[float, float]] = []
    for start, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
        if not steps or value > steps[-1][1]:
            steps.append((start, value))
    return steps


def on_steps(rows: DataFrame, steps: list[tuple[float, float]], prob: str = "prob", output: str = "whale_prob") -> DataFrame:
    """The value of the last step that begins at or below ``prob``, or of the first step if none does."""
    if not steps:
        return rows.withColumn(output, F.lit(None).cast("double"))
    splits = [float("-inf"), *(start for start, _ in steps), float("inf")]
    values = [steps[0][1], *(value for _, value in steps)]
    table = rows.sparkSession.createDataFrame([(float(i), v) for i, v in enumerate(values)], f"_step double, {output} double")
    placed = Bucketizer(splits=splits, inputCol=prob, outputCol="_step").transform(rows)
    return placed.join(F.broadcast(table), "_step").drop("_step")


def nudge_list(
    published: DataFrame, labels: DataFrame, date: str, model_type: str = "randomforest",
    revenue: float = NUDGE_REVENUE, cost: float = NUDGE_COST,
) -> DataFrame:
    """Every user scored at or after ``date``, with the probability of a whale that earlier scores and labels support.

    Forest scores put users in order but are no probabilities. So the scores
    published before ``date`` are compared with the labels known by then. A nudge
    costs ``cost`` and a whale brings ``revenue``; a whale without nudge is a loss of
    the profit. A nudge pays where its expected gain is above zero.
    Of a user's scores the latest counts, then the highest.
    """
    scores = published.where((F.col("model_type") == model_type) & F.col("prob").isNotNull() & ~F.isnan("prob"))
    latest = lambda rows: rows.groupBy("user_id").agg(F.max(F.struct("report_date", "prob")).alias("s")).select("user_id", "s.*")
    day = F.lit(date).cast("date")
    known = labels.where(F.col("time") < day.cast("timestamp_ntz")).select("user_id", F.col("binaryclass_label").alias("label"))
    steps = rising_steps(latest(scores.where(F.col("report_date") < day)).join(known, "user_id"))
    rows = on_steps(latest(scores.where(F.col("report_date") >= day)), steps)
    # nudged: p * profit - (1 - p) * cost; not nudged: -p * profit
    pays = cost / (2 * (revenue - cost) + cost)
    nudge = F.coalesce((F.col("whale_prob") > pays + TOLERANCE).cast("int"), F.lit(0))
    return rows.select("user_id", "report_date", "prob", "whale_prob", nudge.alias("nudge"))


def nudge_uplift(accounts: DataFrame, events: DataFrame, payments: DataFrame, labels: DataFrame, as_of: str) -> DataFrame:
    """What users deposit in the week after a nudge, beyond others in the same week since their signup.

    Weeks count from each user's signup, and only active ones whose next week is
    over by ``as_of``. ``events`` and ``payments`` are clean ones, one row per payment.
    """
    signups = accounts.groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    week = lambda ts: F.floor(F.timestamp_diff("DAY", F.col("signup_ts"), F.col(ts)) / WEEK_DAYS)

    is_type = lambda name: F.bool_or(F.col("event_type") == name)
    weeks = events.select("user_id", "event_ts", "event_type").join(signups, "user_id").where("event_ts >= signup_ts")
    weeks = weeks.groupBy("user_id", "signup_ts", week("event_ts").alias("week")).agg(
        is_type("nudge_shown").alias("nudged"), is_type("nudge_clicked").alias("clicked"))
    next_ends = F.col("signup_ts") + F.make_interval(days=((F.col("week") + 2) * WEEK_DAYS).cast("int"))
    weeks = weeks.where(next_ends <= F.lit(as_of).cast("timestamp_ntz"))

    deposits = payments.where("kind = 'deposit' and status = 'completed'").join(signups, "user_id").where("created_ts >= signup_ts")
    deposits = deposits.groupBy("user_id", (week("created_ts") - 1).alias("week")).agg(F.sum("amount_eur").alias("eur"))
    group = F.when(F.col("binaryclass_label") == 1, "whale").when(F.col("labelled"), "non_whale").otherwise("unlabelled")
    known = labels.select("user_id", "binaryclass_label", F.lit(True).alias("labelled"))
    rows = weeks.join(deposits, ["user_id", "week"], "left").join(known, "user_id", "left")
    rows = rows.select(group.alias("group_name"), "week", "nudged", "clicked", F.coalesce("eur", F.lit(0.0)).alias("eur"))

    by_week = rows.groupBy("group_name", "week").agg(
        F.count_if("nudged").alias("n_nudged"), F.count_if(~F.col("nudged")).alias("n_other"),
        F.count_if(F.col("nudged") & F.col("clicked")).alias("n_clicked"),
        F.avg(F.when(F.col("nudged"), F.col("eur"))).alias("with_nudge"), F.avg(F.when(~F.col("nudged"), F.col("eur"))).alias("without"))
    extra = F.col("with_nudge") - F.col("without")  # null where a week lacks either kind
    return by_week.groupBy("group_name").agg(
        F.sum("n_nudged").alias("n_nudged"), F.sum("n_other").alias("n_other"),
        F.try_divide(F.sum("n_clicked").cast("double"), F.sum("n_nudged")).alias("click_share"),
        F.try_divide(F.sum(extra * F.col("n_nudged")), F.sum(F.when(extra.isNotNull(), F.col("n_nudged")))).alias("extra_eur"))
