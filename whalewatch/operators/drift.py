"""How far the features of scored users have moved from those a model was trained on.

Neighbouring training ranges share most of their months, so users are counted once
by signup month, feature and value. The counts of a range are sums of those of its
months, and its quartile cuts and bin shares follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.functions.dates import week_start
from whalewatch.operators.explain import bin_of, quantiles_of_counts

INDEX_FEATURES = ("raw_mean", "raw_std", "z_mean", "z_std")


def months_of(windows: list[dict]) -> list[tuple]:
    """(window_start, part, month) of each month in the training and scoring ranges."""
    out = []
    for w in windows:
        for part in ("train", "score"):
            month = w[f"{part}_from"]
            while month <= w[f"{part}_till"]:
                out.append((w["window_start"], part, month))
                month = month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)
    return out


def month_start(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def index_features(quotes: DataFrame, months: DataFrame) -> DataFrame:
    """Index statistics of each signup week in each range, scaled by the training range: window_start, part, cohort_id, INDEX_FEATURES."""
    hours = quotes.select("quote_ts", "value", month_start("quote_ts").alias("month")).join(months, "month")
    fitted = hours.where("part = 'train'").groupBy("window_start").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    z = F.when(F.col("s") > 0, (F.col("value") - F.col("m")) / F.col("s"))
    hours = hours.join(F.broadcast(fitted), "window_start", "left").withColumn("z", z)
    week = F.date_format(week_start(F.col("quote_ts")), "yyyy-MM-dd")
    return hours.groupBy("window_start", "part", week.alias("cohort_id")).agg(
        F.avg("value").alias("raw_mean"), F.stddev_pop("value").alias("raw_std"), F.avg("z").alias("z_mean"), F.stddev_pop("z").alias("z_std"))


def as_rows(frame: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """A row for each feature, missing values as 0."""
    value = lambda f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0))
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), value(f).alias("v")) for f in features)))
    return frame.select(*keep, pairs.alias("pair")).select(*keep, "pair.feature", "pair.v")


def drift_report(spark: SparkSession, users: DataFrame, quotes: DataFrame, windows: list[dict], features: list[str]) -> DataFrame:
    """A row for each window, feature and quartile bin of the training range.

    ``users`` holds signup_ts, cohort_id and ``features``, which depend on the user
    alone; the index features of the cohorts are added. ``distance`` is half the sum
    of the differences between a feature's shares: 0 if nothing moved, 1 if all did.
    Windows without training users or without scored users have no rows.
    """
    months = F.broadcast(spark.createDataFrame(months_of(windows), "window_start date, part string, month date"))
    users = users.withColumn("month", month_start("signup_ts"))

    own = as_rows(users, features, "month").groupBy("month", "feature", "v").agg(F.count("*").alias("n"))
    own = own.join(months, "month").select("window_start", "part", "feature", "v", "n")
    cohorts = users.groupBy("month", "cohort_id").agg(F.count("*").alias("n")).join(months, "month")
    cohorts = cohorts.join(F.broadcast(index_features(quotes, months)), ["window_start", "part", "cohort_id"], "left")
    index = as_rows(cohorts, list(INDEX_FEATURES), "window_start", "part", "n").select("window_start", "part", "feature", "v", "n")

    key = F.struct("window_start", "feature").alias("feature")
    counts = own.unionByName(index).groupBy("part", key, "v").agg(F.sum("n").alias("n"))
    cuts = quantiles_of_counts(counts.where("part = 'train'").select("feature", "v", "n"))
    binned = counts.join(cuts, "feature").withColumn("bin", bin_of(F.col("v"), F.col("c25"), F.col("c50"), F.col("c75")))

    n = lambda part, b: F.sum(F.when((F.col("part") == part) & (F.col("bin") == b), F.col("n")).otherwise(0))
    bins = range(1, 5)
    shares = binned.groupBy("feature", "c25", "c50", "c75").agg(
        F.array(*(n("train", b) for b in bins)).alias("train"), F.array(*(n("score", b) for b in bins)).alias("score"))
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    share_of = lambda counts: F.transform(counts, lambda x: x / total(counts)).alias(counts)
    shares = shares.where((total("train") > 0) & (total("score") > 0)).select(
        "feature.*", F.array("c25", "c50", "c75", F.lit(None)).alias("cut"), share_of("train"), share_of("score"))
    moved = F.aggregate(F.zip_with("train", "score", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda a, x: a + x) / 2
    rows = shares.select("window_start", "feature", moved.alias("distance"), F.posexplode(F.arrays_zip("cut", "train", "score")).alias("i", "bin"))
    return rows.select(
        "window_start", "feature", (F.col("i") + 1).alias("bin"), F.col("bin.cut").alias("upper_cut"),
        F.col("bin.train").alias("train_share"), F.col("bin.score").alias("score_share"), "distance")
