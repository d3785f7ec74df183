"""The training report as tables.

The report lists the kept features, then, for the whale model, confusion
matrices at 0.5 and at the profit-optimal threshold, the ROC areas and
cross-validated metrics of the hold-out users. Charts of the same numbers
are left to notebooks; here each number is a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import BINARY
from whalewatch.operators import evaluation as ev
from whalewatch.operators import modeling

SCHEMA = "section string, metric string, value double"


def model_report(res, cv_folds: int = 5) -> DataFrame:
    """Long (section, metric, value) rows of a training result."""
    data, spark = res.data, res.data.rows.sparkSession
    rows = [("top_features", f"{r}. {n}", float(i)) for r, n, i, _ in res.top]
    parts = [spark.createDataFrame(rows, SCHEMA)]
    if data.problem_type == BINARY:
        pred = modeling.predict(res.model, data.test, BINARY)
        pairs = pred.select("user_id", F.col("label").cast("int").alias("label"), F.col("prob").alias("score"))
        cm = ev.tuned_confusion_matrix(pairs)
        parts.append(cm.select(
            F.concat(F.lit("confusion_"), F.col("stage")).alias("section"),
            F.concat(F.lit("label="), F.col("label").cast("string"), F.lit(" predicted="),
                     F.col("predicted").cast("string")).alias("metric"),
            F.col("n").cast("double").alias("value")))
        best = ev.best_threshold(ev.threshold_profit(pairs))
        parts.append(best.select(F.lit("tuning_in_sample").alias("section"),
                                 F.explode(F.array(
                                     F.struct(F.lit("threshold").alias("metric"), F.col("threshold").alias("value")),
                                     F.struct(F.lit("profit").alias("metric"), F.col("profit").alias("value")))).alias("m"))
                     .select("section", "m.metric", "m.value"))
        auc = ev.roc_auc(pairs)
        parts.append(auc.select(F.lit("roc").alias("section"), F.explode(F.array(
            F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value")),
            F.struct(F.lit("auc_thresholded").alias("metric"), F.col("auc_thresholded").alias("value")))).alias("m"))
            .select("section", "m.metric", "m.value"))
        rep = ev.classification_report(ev.apply_threshold(pairs, 0.5))
        parts.append(rep.select(F.lit("classification_report").alias("section"), F.explode(F.array(*[
            F.struct(F.concat(F.col("class_name"), F.lit(f" {m}")).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ("precision", "recall", "f1", "support")])).alias("m")).select("section", "m.metric", "m.value"))
    cv = modeling.cross_validate(data.rows, res.feature_set.columns, data.problem_type, cv_folds)
    parts.append(cv.select(F.lit("cross_validation").alias("section"), F.explode(F.array(
        F.struct(F.concat(F.col("metric"), F.lit(" mean")).alias("metric"), F.col("mean").alias("value")),
        F.struct(F.concat(F.col("metric"), F.lit(" std")).alias("metric"), F.col("std").alias("value")))).alias("m"))
        .select("section", "m.metric", "m.value"))
    return reduce(DataFrame.unionByName, parts)
