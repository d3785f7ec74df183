"""Model quality and approximation error of the jobs over the sf0.01 tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from whalewatch.operators import evaluation as ev
from whalewatch.plans import backtest
from whalewatch.queries import entities, evaluation, models


def _auc(df, score="prob"):
    pairs = df.select("user_id", F.col("label").cast("int").alias("label"), F.col(score).alias("score"))
    return ev.roc_auc_of(pairs).first().auc


def test_whale_forest_separates_held_out_users(spark, sf01):
    df = models.train_binary(spark, sf01)
    assert _auc(df) >= 0.85
    bad = df.where((F.col("prob") < 0) | (F.col("prob") > 1) |
                   (F.col("class_prediction") != (F.col("prob") > 0.5).cast("int"))).count()
    assert bad == 0


def test_value_class_forest_beats_majority(spark, sf01):
    df = models.train_multiclass(spark, sf01)
    acc = df.agg(F.avg((F.col("label") == F.col("class_prediction")).cast("double"))).first()[0]
    majority = df.groupBy("label").count().agg(F.max("count")).first()[0] / df.count()
    assert acc >= majority + 0.1


def test_value_regressor_explains_variance(spark, sf01):
    df = models.train_regression(spark, sf01)
    m = df.agg(F.avg("label")).first()[0]
    r = df.agg(F.sum((F.col("label") - F.col("prediction")) ** 2).alias("e"),
               F.sum((F.col("label") - F.lit(m)) ** 2).alias("t")).first()
    assert 1 - r.e / r.t >= 0.25


def test_top_features_lead_with_window_activity(spark, sf01):
    rows = models.top_features(spark, sf01).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert all(r.importance >= 0 for r in rows)
    assert any(("daily_transactions" in r.feature or "window_n_trades" in r.feature) for r in rows[:5])


def test_cross_validated_accuracy_beats_negative_share(spark, sf01):
    cv = {r.metric: r for r in models.cv_classification(spark, sf01).collect()}
    data = models._prepared(spark, sf01, "binary classification")
    neg = data.rows.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    assert cv["accuracy"].mean >= neg - 0.01


def test_model_round_trip_scores_equal(spark, sf01):
    df = models.model_reload(spark, sf01)
    assert df.where(F.col("score_before").isNull() | F.col("score_after").isNull()).count() == 0
    assert df.where(F.col("score_before") != F.col("score_after")).count() == 0


def test_binned_auc_close_to_exact(spark, sf01):
    exact = evaluation.roc_auc(spark, sf01).first().auc
    approx = evaluation.approx_roc_auc(spark, sf01).first()
    assert abs(approx.auc - exact) <= 0.005


def test_approx_distinct_instruments(spark, sf01):
    approx = entities.approx_num_unique(spark, sf01)
    exact = entities.Inputs(spark, sf01).events.groupBy("user_id").agg(
        F.count_distinct("instrument_id").alias("exact"))
    j = approx.join(exact, "user_id", "full").collect()
    assert all(r.n_instruments is not None and r.exact is not None for r in j)
    within = [abs(r.n_instruments - r.exact) <= max(round(0.05 * r.exact), 0) for r in j]
    assert sum(within) / len(j) >= 0.95
    assert all(abs(r.n_instruments - r.exact) <= 0.15 * r.exact for r in j)
    assert all(r.n_instruments == 0 for r in j if r.exact == 0)


def test_value_quantiles_within_rank_error(spark, sf01):
    values = [r.value for r in entities.customer_value(spark, sf01).collect()]
    n = len(values)
    for r in entities.value_quantile_thresholds(spark, sf01).collect():
        share = sum(v <= r.value for v in values) / n
        exact = sorted(values)[max(int(-(-r.p * n // 1)) - 1, 0)]
        assert abs(share - r.p) <= 0.01 or r.value == exact
        assert r.n_users == n


def test_approx_bins_within_rank_error(spark, sf01):
    rows = models._filled_training_rows(spark, sf01)
    exact = {(r.feature, r.bin): r for r in models.feature_bins(spark, sf01).collect()}
    approx = models.approx_feature_bins(spark, sf01).collect()
    total = rows.count()
    for feature in models.FILLED_COLUMNS:
        mine = [r for r in approx if r.feature == feature]
        assert sum(r.n for r in mine) == total
        vals = [r[0] for r in rows.select(F.col(feature).cast("double")).collect()]
        for r in mine:
            if r.upper_cut is None:
                continue
            share = sum(v <= r.upper_cut for v in vals) / total
            target = {1: 0.25, 2: 0.5, 3: 0.75}[r.bin]
            ex = sorted(vals)[max(int(-(-target * total // 1)) - 1, 0)]
            ex_share = sum(v <= ex for v in vals) / total
            assert abs(share - ex_share) <= 0.01 + 1e-9
    assert exact


def test_monthly_auc_counts_ordered_pairs(spark):
    draw = random.Random(3)
    month = lambda m: dt.date(2016, m, 1)
    scored = [(month(1 + i % 2), i, draw.randint(0, 20) / 20, draw.randint(0, 1)) for i in range(300)] + [(month(3), 999, 0.5, 1)]
    frame = spark.createDataFrame(scored, "window_start date, user_id long, prob double, binaryclass_label int")
    got = {r["window_start"]: tuple(r)[1:] for r in backtest.monthly_auc(frame.drop("binaryclass_label"), frame, buckets=7).collect()}
    for m in (1, 2):
        rows = [(p, y) for w, _, p, y in scored if w == month(m)]
        pairs = [(a > b) + (a == b) / 2 for a, y in rows if y for b, z in rows if not z]
        assert got[month(m)] == (len(rows), sum(y for _, y in rows), pytest.approx(sum(pairs) / len(pairs)))
    assert got[month(3)] == (1, 1, None)
