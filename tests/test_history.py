"""What was known when, conflicting payments, drift and models of other behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from whalewatch.operators import drift, evaluation, history, users
from whalewatch.plans.backtest import month_ranges
from whalewatch.plans.features import keep_by_signup, signed_up_between
from whalewatch.queries import models
from whalewatch.sources import ingest

T0 = dt.datetime(2016, 1, 4, 12, 0)
DAY = dt.timedelta(days=1)
PAYMENTS = "payment_id string, user_id long, created_ts timestamp_ntz, updated_ts timestamp_ntz, status string, kind string, amount double, amount_eur double, currency string, method string"


def payment(pid, user, created, updated, eur, status="completed", kind="deposit", amount=1.0):
    return (pid, user, created, updated, status, kind, amount, eur, "EUR", "card")


def test_first_deposit_is_a_row_with_its_own_values(spark):
    u = spark.createDataFrame([(i, T0) for i in range(1, 5)], "user_id long, signup_ts timestamp_ntz")
    rows = [
        payment("a", 1, T0, T0, 50.0), payment("a", 1, T0, T0 + DAY, 20.0), payment("a", 2, T0 + DAY, T0 + DAY, 7.0),
        payment("b", 1, T0, T0, 1.0), payment("c", 3, T0, T0, None), payment("c", 3, T0, T0, 9.0, status="pending"),
    ]
    got = {r["user_id"]: r["initial_deposit"] for r in users.initial_deposit(u, spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert got == {1: 20.0, 2: 7.0, 3: None, 4: 0.0}


def test_payments_are_current_or_set_aside(spark):
    nan = float("nan")
    rows = [
        payment("fine", 1, T0, T0, 1.0, "pending"), payment("fine", 1, T0, T0 + DAY, 2.0, " Completed"),
        payment("nan", 1, T0, T0, 1.0, amount=nan), payment("nan", 1, T0, T0 + DAY, 1.0, amount=nan),
        payment("both", 1, T0, T0, 1.0), payment("both", 2, T0, T0, 1.0, amount=nan), payment("both", 2, T0, T0, 1.0, amount=nan),
        payment("kind", 1, T0, T0, 1.0), payment("kind", 1, T0, T0, 1.0, kind="Deposit"), payment("kind", 1, T0 + DAY, T0, 1.0),
    ]
    current, aside = ingest.payments_ingest(spark.createDataFrame(rows, PAYMENTS))
    assert {(r["payment_id"], r["status"], r["amount"]) for r in current.collect()} == {("fine", "completed", 1.0), ("nan", "completed", None)}
    assert {tuple(r) for r in aside.collect()} == {("both", "user_id,amount", 2), ("kind", "kind,created_ts", 3)}


def test_later_knowledge_changes_only_the_later_events(spark):
    known = dt.date(2016, 1, 10)
    cutoff = dt.datetime(2016, 1, 10)
    u = spark.createDataFrame([(1, T0), (2, T0)], "user_id long, signup_ts timestamp_ntz")
    asked = spark.createDataFrame([(1, known), (1, known), (1, dt.date(2016, 3, 1)), (9, known)], "user_id long, report_date date")
    second = dt.timedelta(seconds=1)
    events = spark.createDataFrame(
        [(1, T0, cutoff - second), (1, T0, cutoff), (1, T0 + 21 * DAY, T0 + 21 * DAY)], "user_id long, event_ts timestamp_ntz, ingest_ts timestamp_ntz")
    trades = spark.createDataFrame([(1, T0, 5.0), (1, cutoff, 7.0), (1, T0 - second, 9.0)], "user_id long, opened_ts timestamp_ntz, stake_eur double")
    payments = spark.createDataFrame([payment("b", 1, T0 + DAY, cutoff - second, 30.0), payment("a", 1, T0, cutoff, 40.0)], PAYMENTS)
    rows = history.point_in_time_features(asked, u, events, trades, payments).collect()
    assert {(r["report_date"].month, *tuple(r)[2:]) for r in rows} == {(1, False, 1, 1, 1, 5.0, 30.0), (3, True, 2, 0, 2, 12.0, 40.0)}
    assert len(rows) == 2


def test_drift_equals_binning_each_range(spark):
    windows = month_ranges("2016-01", "2016-02")
    people = [(i, dt.datetime(2014, 7, 3) + dt.timedelta(days=7 * (i % 90)), None if i % 11 == 0 else float(i * i % 37)) for i in range(700)]
    frame = spark.createDataFrame(people, "user_id long, signup_ts timestamp_ntz, spent double").withColumn("cohort_id", users.cohort_id(F.col("signup_ts")))
    quotes = spark.createDataFrame([(dt.datetime(2015, 1, 5) + dt.timedelta(days=i), float(i % 9)) for i in range(500)], "quote_ts timestamp_ntz, value double")
    rows = {(r["window_start"], r["feature"], r["bin"]): r for r in drift.drift_report(spark, frame, quotes, windows, ["spent"]).collect()}
    assert len(rows) == 2 * 5 * 4
    for w in windows:
        part = {k: sorted(v or 0.0 for _, ts, v in people if w[f"{k}_from"] <= ts.date() <= w[f"{k}_till"]) for k in ("train", "score")}
        n = len(part["train"])
        cuts = [next(v for i, v in enumerate(part["train"], 1) if i >= p * n) for p in (0.25, 0.5, 0.75)]
        shares = {k: [sum(sum(v > c for c in cuts) == b for v in vs) / len(vs) for b in range(4)] for k, vs in part.items()}
        moved = sum(abs(a - b) for a, b in zip(shares["train"], shares["score"])) / 2
        for b in range(4):
            r = rows[w["window_start"], "spent", b + 1]
            assert r["upper_cut"] == (cuts[b] if b < 3 else None)
            assert (r["train_share"], r["score_share"], r["distance"]) == pytest.approx((shares["train"][b], shares["score"][b], moved))


def test_a_range_reads_its_own_months_only(spark):
    people = spark.createDataFrame([(i, T0 + i * DAY) for i in range(90)], "user_id long, signup_ts timestamp_ntz")
    kept = keep_by_signup(people, "people")
    for file in kept.inputFiles():
        if "signup_month=2016-03" in file:
            with open(file.removeprefix("file://"), "wb") as f:
                f.write(b"made up for the test: not readable as Parquet")
    rows = signed_up_between(kept, "2016-01-20", "2016-02-10")
    assert rows.columns == people.columns
    assert sorted(r.user_id for r in rows.collect()) == list(range(16, 38))


def test_repeat_depositors_are_told_apart(spark, sf01):
    rows = models.repeat_deposit_model(spark, sf01)
    auc = evaluation.roc_auc_of(rows.select("user_id", "label", F.col("prob").alias("score"))).first()["auc"]
    assert auc >= 0.65
