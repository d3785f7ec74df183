import random

import pytest

from whalewatch.operators import evaluation as ev

POS = [0.9, 0.6, 0.5, 0.3]
NEG = [0.7, 0.5, 0.2, 0.2, 0.1, 0.0]


def pairs(spark, pos=POS, neg=NEG):
    rows = [(i, 1, s) for i, s in enumerate(pos)] + [(100 + i, 0, s) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, "user_id long, label int, score double")


def brute_auc(pos, neg):
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_threshold_profit_fixture(spark):
    got = {round(r.threshold, 1): (r.tp, r.fp, r.fn, r.tn, r.profit) for r in ev.threshold_profit(pairs(spark)).collect()}
    assert got[0.1] == (4, 4, 0, 2, 60)
    assert got[0.2] == (4, 2, 0, 4, 70)
    assert got[0.5] == (2, 1, 2, 5, -5)
    assert [got[t / 10][4] for t in range(1, 10)] == [60, 70, 30, 30, -5, -45, -40, -40, -80]


def test_best_threshold_and_fallback(spark):
    best = ev.best_threshold(ev.threshold_profit(pairs(spark))).first()
    assert (round(best.threshold, 1), best.profit) == (0.2, 70)
    none = ev.best_threshold(ev.threshold_profit(pairs(spark, pos=[]))).first()
    assert (none.threshold, none.profit) == (0.0, 0.0)


def test_strict_threshold(spark):
    got = {r.score: r.predicted for r in ev.apply_threshold(pairs(spark), 0.5).collect()}
    assert got[0.5] == 0 and got[0.6] == 1


def test_auc_fixture(spark):
    r = ev.roc_auc(pairs(spark), 0.2).first()
    assert r.auc == pytest.approx(0.8125)
    assert r.auc_thresholded == pytest.approx(0.833333, abs=1e-6)
    empty = ev.roc_auc(pairs(spark, neg=[])).first()
    assert empty.auc is None


def test_roc_curve_against_brute_force(spark):
    rnd = random.Random(3)
    pos = [round(rnd.random(), 2) for _ in range(300)]
    neg = [round(rnd.random() * 0.8, 2) for _ in range(500)]
    df = pairs(spark, pos, neg)
    curve = {r.threshold: (r.fpr, r.tpr) for r in ev.roc_curve(df).collect()}
    assert curve.pop(None) == (0.0, 0.0)
    assert set(curve) == set(pos) | set(neg)
    for v, (fpr, tpr) in curve.items():
        assert fpr == pytest.approx(sum(n >= v for n in neg) / len(neg))
        assert tpr == pytest.approx(sum(p >= v for p in pos) / len(pos))
    assert ev.roc_auc_of(df).first().auc == pytest.approx(brute_auc(pos, neg))
    approx = ev.approx_roc_auc(df).first()
    assert abs(approx.auc - brute_auc(pos, neg)) <= 0.005
    assert (approx.n_positive, approx.n_negative) == (300, 500)


def test_confusion_matrix_has_every_cell(spark):
    df = ev.apply_threshold(pairs(spark, neg=[]), 0.5)
    got = {(r.label, r.predicted): r.n for r in ev.confusion_matrix(df).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (1, 0): 2, (1, 1): 2}


def test_classification_report_and_binary_metrics(spark):
    df = ev.apply_threshold(pairs(spark), 0.5)
    m = ev.binary_metrics(df).first()
    assert (m.precision, m.recall, m.support) == (pytest.approx(2 / 3), 0.5, 4)
    rep = {r.class_name: r for r in ev.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(2 / 3)
    assert rep["macro avg"].support == 10
    w = (rep["0"].f1 * rep["0"].support + rep["1"].f1 * rep["1"].support) / 10
    assert rep["weighted avg"].f1 == pytest.approx(w)


def test_published_old_layout_score(spark):
    rows = [("clv_prediction", "2018-01-01", "randomforest", 1, 0.7, 0.0),
            ("clv_prediction", "2018-01-01", "randomforest", 2, 1.0, 0.8)]
    df = spark.createDataFrame(rows, "topic_type string, report_date string, model_type string, user_id long, "
                                     "class_prediction double, prob double")
    got = {r.user_id: r.score for r in ev.score_of_published(df).collect()}
    assert got == {1: 0.7, 2: 0.8}


def test_running_counts_of_no_scores_are_empty(spark):
    from whalewatch.operators.evaluation import cumulative_from_top

    assert cumulative_from_top(spark.createDataFrame([], "score double, label int")).count() == 0
