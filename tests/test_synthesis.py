import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from whalewatch.operators.synthesis import (
    Entity, EntitySet, FeatureSet, compute, feature_synthesis, model_matrix, roll_up, synthesize,
)

T0 = dt.datetime(2016, 1, 4, 9, 0)


def small_set(spark, extra_user=False):
    cohorts = spark.createDataFrame([("2016-01-04", dt.date(2016, 1, 4), 10.0), ("2016-01-11", dt.date(2016, 1, 11), 20.0)],
                                    "cohort_id string, cohort_start date, raw_mean double")
    users = [(1, "2016-01-04", T0, "ios", 100.0), (2, "2016-01-04", T0, "web", None),
             (3, "2016-01-11", T0 + dt.timedelta(days=7), "ios", 50.0)]
    if extra_user:
        users.append((4, "2016-01-11", T0 + dt.timedelta(days=8), "android", 10.0))
    u = spark.createDataFrame(users, "user_id long, cohort_id string, signup_ts timestamp_ntz, platform string, "
                                     "initial_deposit double")
    daily = spark.createDataFrame([
        ("1_a", 1, dt.date(2016, 1, 4), 3, 10.0, True), ("1_b", 1, dt.date(2016, 1, 9), 1, None, False),
        ("3_a", 3, dt.date(2016, 1, 12), 5, 2.0, True),
    ], "transaction_id string, user_id long, date date, n_events long, amount double, traded boolean")
    return EntitySet(Entity("cohorts", cohorts, "cohort_id", "cohort_start"),
                     Entity("users", u, "user_id", "signup_ts", foreign_keys=("cohort_id",)),
                     Entity("daily_transactions", daily, "transaction_id", "date", foreign_keys=("user_id",)),
                     "cohort_id", "user_id")


def test_feature_names_and_depth(spark):
    names = [f.name for f in synthesize(small_set(spark))]
    for n in ("initial_deposit", "MONTH(signup_ts)", "SUM(daily_transactions.amount)", "COUNT(daily_transactions)",
              "PERCENT_TRUE(daily_transactions.WEEKEND(date))", "NUM_UNIQUE(daily_transactions.WEEKDAY(date))",
              "cohorts.raw_mean", "cohorts.MEAN(users.initial_deposit)", "cohorts.SUM(daily_transactions.amount)",
              "cohorts.COUNT(users)", "cohorts.MONTH(cohort_start)"):
        assert n in names, n
    # keys and raw time columns are never features; nothing is aggregated back from the parent
    assert not any(n in ("user_id", "cohort_id", "signup_ts") for n in names)
    assert not any("users.cohorts." in n for n in names)
    feats = synthesize(small_set(spark))
    assert [(f.depth, f.name) for f in feats] == sorted((f.depth, f.name) for f in feats)


def test_values_against_hand_computation(spark):
    es = small_set(spark)
    feats = {f.name: f for f in synthesize(es)}
    want = [feats[n] for n in ("SUM(daily_transactions.amount)", "COUNT(daily_transactions)",
                               "STD(daily_transactions.n_events)", "cohorts.MEAN(users.initial_deposit)",
                               "cohorts.SUM(daily_transactions.amount)", "cohorts.STD(daily_transactions.n_events)",
                               "cohorts.COUNT(daily_transactions)",
                               "PERCENT_TRUE(daily_transactions.WEEKEND(date))")]
    got = {r.user_id: tuple(r)[1:] for r in compute(es, want).collect()}
    assert got[1][:2] == (10.0, 2) and got[1][2] == pytest.approx(1.0)
    assert got[2][:2] == (0.0, 0) and got[2][2] is None
    assert got[1][3] == 100.0 and got[1][4] == 10.0
    assert got[1][5] == pytest.approx(1.0) and got[1][6] == 2
    assert got[3][3] == 50.0 and got[3][4] == 2.0 and got[3][5] == 0.0
    assert got[1][7] == 0.5 and got[2][7] is None


def test_encoding_fill_and_frozen_vocabulary(spark):
    matrix, fs = feature_synthesis(small_set(spark))
    cols = dict(zip(fs.names, fs.columns))
    assert "platform = ios" in cols and "platform is unknown" in cols
    rows = {r.user_id: r for r in matrix.collect()}
    assert rows[2][cols["initial_deposit"]] == 0.0
    assert rows[1][cols["platform = ios"]] == 1 and rows[1][cols["platform is unknown"]] == 0
    assert all(v is not None for r in rows.values() for v in r)
    # a saved feature set applied to other data adds no entries; unseen values are unknown
    fs2 = FeatureSet.from_dict(json.loads(json.dumps(fs.to_dict())))
    other = model_matrix(small_set(spark, extra_user=True), fs2)
    assert other.columns == matrix.columns
    r4 = other.where(F.col("user_id") == 4).first()
    assert r4[cols["platform is unknown"]] == 1 and r4[cols["platform = ios"]] == 0


def test_selected_features_equal_full_columns(spark):
    es = small_set(spark)
    matrix, fs = feature_synthesis(es)
    names = ["cohorts.SUM(daily_transactions.amount)", "platform = web", "MEAN(daily_transactions.amount)"]
    sub = fs.subset(names)
    part = model_matrix(es, sub)
    full = matrix.select("user_id", *sub.columns)
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, full.collect()))


def test_kept_aggregates_spare_the_child_rows(spark):
    es = small_set(spark)
    feats = [f for f in synthesize(es) if f.dtype != "categorical"]
    kept = roll_up(es, feats).localCheckpoint()
    unread = replace(es, child=replace(es.child, df=es.child.df.where("false")), rolled_up=kept)
    assert sorted(map(str, compute(unread, feats).collect())) == sorted(map(str, compute(es, feats).collect()))
    assert sorted(map(str, compute(unread, feats[-5:]).collect())) == sorted(map(str, compute(es, feats[-5:]).collect()))


def test_unsupported_depth_is_refused(spark):
    with pytest.raises(ValueError):
        synthesize(small_set(spark), max_depth=3)
