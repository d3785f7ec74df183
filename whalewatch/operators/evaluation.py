"""Evaluation of scored users: thresholds, confusion matrices, nudge profit,
precision and recall, ROC curves and areas.

Every function takes a table of ``(user_id, label, score)`` or
``(user_id, label, predicted)`` rows, so the same code evaluates a fresh
model's hold-out set and the published prediction table. Nothing is
collected but bounded summaries (cut points, class grids).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whalewatch.config import NUDGE_COST, NUDGE_REVENUE

THRESHOLDS = tuple(i / 10 for i in range(1, 10))


def score_of_published(rows: DataFrame) -> DataFrame:
    """The probability of a published row, repairing the old layout.

    Old-layout rows have prob 0 and the probability in class_prediction.
    """
    old = (F.col("prob") == 0) & (F.col("class_prediction") > 0) & (F.col("class_prediction") < 1)
    return rows.withColumn("score", F.when(old, F.col("class_prediction")).otherwise(F.col("prob")))


def scored_pairs(published: DataFrame, labels: DataFrame, model_type: str = "randomforest") -> DataFrame:
    """One (user_id, label, score) per labelled user with a published score.

    The user's latest report counts, then the highest score; the label is
    the largest binary label among the user's label rows.
    """
    s = score_of_published(published.where(F.col("model_type") == model_type))
    latest = s.groupBy("user_id").agg(
        F.max_by(F.col("score"), F.struct("report_date", "score")).alias("score")
    )
    lab = labels.groupBy("user_id").agg(F.max("binaryclass_label").alias("label"))
    return latest.join(lab, "user_id", "inner").select("user_id", "label", "score")


def apply_threshold(pairs: DataFrame, t: float = 0.5, score: str = "score") -> DataFrame:
    """Class 1 when the score is strictly above ``t``."""
    return pairs.withColumn("predicted", (F.col(score) > F.lit(t)).cast("int"))


def class_grid(spark: SparkSession, classes=(0, 1)) -> DataFrame:
    pairs = [(a, b) for a in classes for b in classes]
    return spark.createDataFrame(pairs, "label int, predicted int")


def confusion_matrix(predicted: DataFrame, classes=(0, 1)) -> DataFrame:
    """Users per (label, predicted) cell, with every cell of the grid present."""
    counts = predicted.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(predicted.sparkSession, classes)
    return grid.join(counts, ["label", "predicted"], "left").select(
        F.col("label").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def threshold_profit(
    pairs: DataFrame, revenue: float = NUDGE_REVENUE, cost: float = NUDGE_COST,
    thresholds=THRESHOLDS,
) -> DataFrame:
    """Profit of nudging users scored above each threshold.

    All thresholds are counted in one aggregation pass over the users.
    """
    pos = F.col("label") == 1
    cells = []
    for t in thresholds:
        above = F.col("score") > F.lit(t)
        cells.append(F.struct(
            F.lit(float(t)).alias("threshold"),
            F.count_if(pos & above).alias("tp"),
            F.count_if(~pos & above).alias("fp"),
            F.count_if(pos & ~above).alias("fn"),
            F.count_if(~pos & ~above).alias("tn"),
        ))
    out = pairs.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    return out.withColumn(
        "profit",
        (F.lit(revenue - cost) * (F.col("tp") - F.col("fn")) - F.lit(cost) * F.col("fp")).cast("double"),
    )


def best_threshold(profits: DataFrame) -> DataFrame:
    """The threshold of highest positive profit, the lowest on ties; else 0."""
    spark = profits.sparkSession
    none = spark.createDataFrame([(0.0, 0.0, 1)], "threshold double, profit double, fallback int")
    cands = profits.where(F.col("profit") > 0).select("threshold", "profit", F.lit(0).alias("fallback"))
    return (cands.unionByName(none)
            .orderBy(F.col("fallback"), F.col("profit").desc(), F.col("threshold"))
            .limit(1).select("threshold", "profit"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(predicted: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of class 1 (0 when undefined)."""
    pos, hit = F.col("label") == 1, F.col("predicted") == 1
    c = predicted.agg(
        F.count_if(pos & hit).alias("tp"), F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
    )
    c = c.select(
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        (F.col("tp") + F.col("fn")).alias("support"),
    )
    return c.select(
        "precision", "recall",
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
        F.col("support").cast("bigint"),
    )


def classification_report(predicted: DataFrame, classes=(0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    per = []
    for k in classes:
        pos, hit = F.col("label") == k, F.col("predicted") == k
        per.append(F.struct(
            F.lit(str(k)).alias("class_name"),
            F.count_if(pos & hit).alias("tp"), F.count_if(~pos & hit).alias("fp"),
            F.count_if(pos & ~hit).alias("fn"),
        ))
    rows = predicted.agg(F.array(*per).alias("c")).select(F.inline("c"))
    rows = rows.select(
        "class_name",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        (F.col("tp") + F.col("fn")).cast("bigint").alias("support"),
    ).select(
        "class_name", "precision", "recall",
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
        "support",
    )
    total = F.sum("support")
    macro = rows.agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"),
    )
    weighted = rows.agg(
        F.lit("weighted avg").alias("class_name"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted).select(
        "class_name", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


# ---------------------------------------------------------------- ROC


def _score_counts(pairs: DataFrame, score: str) -> DataFrame:
    return pairs.groupBy(F.col(score).cast("double").alias("v")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )


def cumulative_from_top(pairs: DataFrame, score: str = "score", n_buckets: int = 512) -> DataFrame:
    """Per distinct score v: counts at v and counts of scores >= v.

    A single global running sum would put every distinct score in one task.
    Instead the distinct scores are cut into ranges by approximate
    quantiles, running sums are taken inside each range, and each range adds
    the totals of the ranges above it, a table the number of ranges bounds.
    """
    counts = _score_counts(pairs, score)
    cuts = counts.agg(F.percentile_approx("v", [i / n_buckets for i in range(1, n_buckets)], 1000).alias("c")).first()["c"]
    splits = sorted({float(c) for c in (cuts or []) if c is not None})
    splits = [float("-inf"), *(splits or [0.0]), float("inf")]  # without scores any cut will do
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="bucket", handleInvalid="keep").transform(counts)
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("neg_above"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.col("v").desc()).rowsBetween(Window.unboundedPreceding, 0)
    run = bucketed.select(
        "v", "pos", "neg", "bucket",
        F.sum("pos").over(inside).alias("_p"), F.sum("neg").over(inside).alias("_n"),
    )
    out = run.join(F.broadcast(offsets), "bucket")
    return out.select(
        "v", "pos", "neg",
        (F.col("_p") + F.col("pos_above")).alias("pos_ge"),
        (F.col("_n") + F.col("neg_above")).alias("neg_ge"),
    )


def roc_curve(pairs: DataFrame, score: str = "score") -> DataFrame:
    """ROC points at every distinct score, plus the origin."""
    cum = cumulative_from_top(pairs, score)
    totals = pairs.agg(
        F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") != 1).alias("N")
    ).first()
    pts = cum.select(
        F.col("v").alias("threshold"),
        F.try_divide(F.col("neg_ge").cast("double"), F.lit(totals["N"])).alias("fpr"),
        F.try_divide(F.col("pos_ge").cast("double"), F.lit(totals["P"])).alias("tpr"),
    )
    origin = pairs.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def roc_auc_of(pairs: DataFrame, score: str = "score") -> DataFrame:
    """One row: the area under the ROC curve, ties counted half; null when a class is empty."""
    cum = cumulative_from_top(pairs, score)
    sums = cum.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg") * 0.5 - F.col("neg_ge"))).alias("_partial"),
    )
    # sum over v of pos(v) * (N - neg_ge(v) + neg(v) / 2) = P*N + sum(pos*(neg/2 - neg_ge))
    return sums.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               (F.col("P") * F.col("N") + F.col("_partial")) / (F.col("P") * F.col("N")))
        .alias("auc")
    )


def roc_auc(pairs: DataFrame, t: float = 0.5) -> DataFrame:
    """AUC of the scores and of the thresholded classes."""
    a = roc_auc_of(pairs, "score").first()["auc"]
    b = roc_auc_of(apply_threshold(pairs, t), "predicted").first()["auc"]
    return pairs.sparkSession.createDataFrame([(a, b)], "auc double, auc_thresholded double")


def approx_roc_auc(pairs: DataFrame, n_bins: int = 1 << 16) -> DataFrame:
    """AUC from scores binned into ``n_bins`` equal ranges.

    Users collapse into at most ``n_bins`` rows in a map-side aggregation;
    only that bounded table is ordered. Ties within a bin count half.
    """
    rng = pairs.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    lo = rng["lo"] if rng["lo"] is not None else 0.0
    width = max((rng["hi"] or 0.0) - lo, 1e-300)
    binned = pairs.select(
        "label",
        F.least(F.floor((F.col("score") - F.lit(lo)) / F.lit(width) * n_bins), F.lit(n_bins - 1)).alias("bin"),
    )
    counts = binned.groupBy("bin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select("pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"))
    s = cum.agg(
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_w"),
    )
    return s.select(
        F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
               F.col("_w") / (F.col("n_positive") * F.col("n_negative"))).alias("auc"),
        F.coalesce(F.col("n_positive"), F.lit(0)).cast("bigint").alias("n_positive"),
        F.coalesce(F.col("n_negative"), F.lit(0)).cast("bigint").alias("n_negative"),
    )


def tuned_confusion_matrix(pairs: DataFrame, revenue: float = NUDGE_REVENUE, cost: float = NUDGE_COST) -> DataFrame:
    """Confusion matrices at 0.5 and at the profit-optimal threshold."""
    t_best = best_threshold(threshold_profit(pairs, revenue, cost)).first()["threshold"]
    out = None
    for stage, t in (("default", 0.5), ("tuned", float(t_best))):
        cm = confusion_matrix(apply_threshold(pairs, t)).select(
            F.lit(stage).alias("stage"), F.lit(t).alias("threshold"), "label", "predicted", "n"
        )
        out = cm if out is None else out.unionByName(cm)
    return out
