"""Rolling monthly backtest.

For each scoring month S, train on users who signed up in
[S - 18 months, S - 6 months) and score the users who signed up in S with
that month's own model and features. Month arithmetic steps from month
starts (never from month ends).

Ranges of neighbouring months overlap, so the raw tables are read once for all
users of the run, and months, which don't depend on each other, run side by side.
Each finished month is committed with a small record written after its rows, so
a restarted run skips finished months and never shows the rows of a month that
stopped midway.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whalewatch.config import BINARY, COHORT_CAP, SEED
from whalewatch.operators import users
from whalewatch.plans import scoring, training
from whalewatch.plans.features import UserHistory, keep_by_signup, signed_up_between, user_history
from whalewatch.sources.catalog import Sources
from whalewatch.sources.schemas import PREDICTION_COLUMNS

MONTHS_AT_ONCE = 8
TRAIN_MONTHS_BACK = 18
GAP_MONTHS = 6


def month_start(month: str) -> dt.date:
    y, m = (int(x) for x in month[:7].split("-"))
    return dt.date(y, m, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    k = d.year * 12 + d.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def month_ranges(first: str, last: str) -> list[dict]:
    """Training and scoring ranges of each scoring month in [first, last]."""
    out = []
    s, end = month_start(first), month_start(last)
    while s <= end:
        nxt = add_months(s, 1)
        out.append({
            "window_start": s,
            "train_from": add_months(s, -TRAIN_MONTHS_BACK),
            "train_till": add_months(s, -GAP_MONTHS) - dt.timedelta(days=1),
            "score_from": s,
            "score_till": nxt - dt.timedelta(days=1),
        })
        s = nxt
    return out


WINDOW_SCHEMA = "window_start date, train_from date, train_till date, score_from date, score_till date"


def rolling_windows(spark: SparkSession, accounts: DataFrame, first: str = "2016-01",
                    last: str = "2018-11") -> DataFrame:
    """Each scoring month with its ranges and how many users signed up in each.

    Signups are first counted per month in one map-side-combined pass; the
    month grid (one row per month of the span) then sums those counts.
    """
    windows = spark.createDataFrame([tuple(w.values()) for w in month_ranges(first, last)], WINDOW_SCHEMA)
    monthly = accounts.groupBy(F.trunc(F.to_date("signup_ts"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    in_train = (F.col("m") >= F.col("train_from")) & (F.col("m") <= F.col("train_till"))
    in_score = (F.col("m") >= F.col("score_from")) & (F.col("m") <= F.col("score_till"))
    joined = F.broadcast(windows).join(monthly, in_train | in_score, "left")
    return joined.groupBy(*[c.split()[0] for c in WINDOW_SCHEMA.split(", ")]).agg(
        F.coalesce(F.sum(F.when(in_train, F.col("n"))), F.lit(0)).cast("bigint").alias("n_train_users"),
        F.coalesce(F.sum(F.when(in_score, F.col("n"))), F.lit(0)).cast("bigint").alias("n_score_users"),
    )


class Backtest:
    """A backtest run rooted in a folder: per-month artifacts, rows and commits."""

    def __init__(self, src: Sources, root: str, problem_type: str = BINARY, report_date=None,
                 seed: int = SEED, cap: int | None = COHORT_CAP):
        self.src, self.spark = src, src.spark
        self.root = root.rstrip("/")
        self.problem_type, self.report_date, self.seed, self.cap = problem_type, report_date, seed, cap

    def committed(self) -> dict[str, str]:
        """Finished months and the attempt folder holding their rows."""
        try:
            rows = self.spark.read.schema("window_start string, attempt string").json(f"{self.root}/commits").collect()
        except AnalysisException:
            return {}
        return {r["window_start"]: r["attempt"] for r in rows}

    def run_month(self, w: dict, history: UserHistory | None = None, labels: DataFrame | None = None) -> None:
        """Train, score and commit one month; ``history`` and ``labels`` may cover more users than the month needs."""
        s = w["window_start"].isoformat()
        attempt = f"{self.root}/months/{s}/attempt-{uuid.uuid4().hex[:12]}"
        try:
            trained = training.training_job(
                self.src, w["train_from"].isoformat(), w["train_till"].isoformat(), self.problem_type, labels=labels,
                cap=self.cap, seed=self.seed, artifacts=f"{attempt}/artifacts", history=history)
        except ValueError as e:
            raise RuntimeError(f"training for scoring month {s} failed: {e}") from e
        scores = scoring.score_users(self.src, w["score_from"].isoformat(), w["score_till"].isoformat(), trained.model,
                                     trained.feature_set, history=history)
        rows = scoring.records_for(scores, self.problem_type, self.report_date)
        rows.select(F.lit(w["window_start"]).alias("window_start"), *PREDICTION_COLUMNS) \
            .write.mode("errorifexists").parquet(f"{attempt}/rows")
        record = self.spark.createDataFrame([(s, attempt)], "window_start string, attempt string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/window_start={s}")

    def run(self, first: str, last: str) -> DataFrame:
        """Run every month of [first, last] not yet committed; return all their rows."""
        months = month_ranges(first, last)
        done = self.committed()
        missing = [w for w in months if w["window_start"].isoformat() not in done]
        if missing:
            span = missing[0]["train_from"].isoformat(), missing[-1]["score_till"].isoformat()
            history = user_history(self.src, *span).with_totals()
            signups = users.users_in_range(self.src.accounts, *span).select("user_id", "signup_ts").distinct()
            labels = keep_by_signup(training.range_labels(self.src, *span).join(signups, "user_id"), "labels")
            with ThreadPoolExecutor(max_workers=MONTHS_AT_ONCE) as pool:
                list(pool.map(lambda w: self.run_month(w, history, signed_up_between(
                    labels, w["train_from"].isoformat(), w["train_till"].isoformat())), missing))
        return self.rows([w["window_start"].isoformat() for w in months])

    def rows(self, months: list[str]) -> DataFrame:
        done = self.committed()
        missing = [m for m in months if m not in done]
        if missing:
            raise RuntimeError(f"months not finished: {missing}")
        parts = [self.spark.read.parquet(f"{done[m]}/rows") for m in months]
        return reduce(DataFrame.unionByName, parts)


def rolling_backtest(src: Sources, root: str, first: str, last: str, report_date=None,
                     seed: int = SEED, problem_type: str = BINARY) -> DataFrame:
    """Train and score every month of [first, last]; resumes a stopped run in the same folder."""
    return Backtest(src, root, problem_type, report_date, seed).run(first, last)


def monthly_auc(rows: DataFrame, labels: DataFrame, buckets: int = 1000) -> DataFrame:
    """Per scoring month: scored users, positives and the AUC of prob against the label.

    The AUC is the share of pairs of a positive and a negative user that the
    scores put in order; ties count half. Users are counted by score first.
    Negatives below a score are those of lower score buckets, a small table,
    plus those before it in its own bucket, so no task holds a whole month.
    """
    labelled = rows.join(labels.select("user_id", F.col("binaryclass_label").alias("label")), "user_id", "inner")
    counts = labelled.groupBy("window_start", "prob").agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n"))
    counts = counts.withColumn("bucket", F.floor(F.col("prob") * buckets))
    lower = Window.partitionBy("window_start").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("window_start", "bucket").agg(F.sum("n").alias("in_bucket")).select(
        "window_start", "bucket", F.coalesce(F.sum("in_bucket").over(lower), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("window_start", "bucket").orderBy("prob").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum("n").over(inside), F.lit(0)) + F.col("n") / 2
    ordered = counts.join(offsets, ["window_start", "bucket"]).withColumn("ordered", F.col("p") * below)
    total = ordered.groupBy("window_start").agg(
        (F.sum("p") + F.sum("n")).alias("n_scored"), F.sum("p").alias("n_positive"), F.sum("ordered").alias("ordered"))
    pairs = F.col("n_positive") * (F.col("n_scored") - F.col("n_positive"))
    return total.select("window_start", "n_scored", "n_positive", F.try_divide("ordered", pairs.cast("double")).alias("auc"))
