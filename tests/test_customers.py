import datetime as dt

import pytest
from pyspark.sql import functions as F

from whalewatch.operators import nudges
from whalewatch.operators.panel import user_month_panel
from whalewatch.queries import customers
from whalewatch.queries.inputs import Inputs
from whalewatch.plans.window_study import observation_window_study

SIGNUP = dt.datetime(2018, 1, 5, 12)


def closest_rising(points: dict[float, list[int]]) -> dict[float, float]:
    """The closest non-decreasing function, straight from its max-min formula."""
    xs = sorted(points)

    def mean(a, b):
        labels = [y for x in xs[a : b + 1] for y in points[x]]
        return sum(labels) / len(labels)

    return {x: max(min(mean(a, b) for b in range(i, len(xs))) for a in range(i + 1)) for i, x in enumerate(xs)}


def test_whale_probabilities_follow_the_closest_rising_function(spark):
    labels_at = {0.1: [0, 0, 1], 0.2: [0], 0.35: [1, 0], 0.4: [0, 0], 0.6: [1], 0.7: [0, 1], 0.9: [1, 1]}
    pairs = [(p, y) for p, ys in labels_at.items() for y in ys]
    steps = nudges.rising_steps(spark.createDataFrame(pairs, "prob double, label int"))
    want = closest_rising(labels_at)
    asked = spark.createDataFrame([(p,) for p in [0.0, 0.15, 0.65, 1.0, *labels_at]], "prob double")
    got = {r.prob: r.whale_prob for r in nudges.on_steps(asked, steps).collect()}
    for prob, value in got.items():
        below = [x for x in want if x <= prob]
        assert value == pytest.approx(want[max(below)] if below else want[min(want)]), prob


def test_nudge_list_uses_labels_known_by_then(spark):
    d = dt.date
    published = spark.createDataFrame(
        [(1, d(2018, 5, 1), 0.2), (1, d(2018, 6, 1), 0.9), (2, d(2018, 6, 1), 0.1), (3, d(2018, 6, 1), 0.9),
         (4, d(2018, 7, 1), 0.95), (5, d(2018, 7, 2), 0.05), (5, d(2018, 7, 2), 0.1), (6, d(2018, 8, 1), float("nan"))],
        "user_id long, report_date date, prob double").withColumn("model_type", F.lit("randomforest"))
    t = dt.datetime
    labels = spark.createDataFrame([(1, 1, t(2018, 6, 30)), (2, 0, t(2018, 6, 30)), (3, 0, t(2018, 7, 1))],
                                   "user_id long, binaryclass_label int, time timestamp_ntz")
    got = {r.user_id: (r.prob, r.whale_prob, r.nudge) for r in nudges.nudge_list(published, labels, "2018-07-01").collect()}
    assert got == {4: (0.95, 1.0, 1), 5: (0.1, 0.0, 0)}
    none_known = nudges.nudge_list(published, labels.limit(0), "2018-07-01").collect()
    assert {(r.whale_prob, r.nudge) for r in none_known} == {(None, 0)}


def test_later_rows_change_only_the_value_that_follows(spark):
    at = lambda *day: dt.datetime(2018, *day)
    accounts = spark.createDataFrame([(1, SIGNUP), (2, SIGNUP)], "user_id long, signup_ts timestamp_ntz")
    trade = "user_id long, opened_ts timestamp_ntz, stake_eur double, commission_eur double"
    event = "user_id long, event_ts timestamp_ntz, ingest_ts timestamp_ntz"
    trades = [(1, at(1, 6), 10.0, 1.0), (1, at(2, 20), 20.0, 2.0), (1, at(2, 28, 23), None, None)]
    events = [(1, at(2, 20), at(2, 20)), (1, at(2, 21), at(3, 1))]
    panel = lambda t, e: {(r.user_id, r.month.month): r for r in user_month_panel(
        accounts, spark.createDataFrame(t, trade), spark.createDataFrame(e, event), "2018-02", "2018-03").collect()}

    before = panel(trades, events)
    assert set(before) == {(1, 2), (1, 3), (2, 2), (2, 3)}
    march = before[1, 3]
    assert (march.age_days, march.n_trades, march.sum_stake, march.total_commission) == (54, 2, 20.0, 3.0)
    assert (march.days_since_trade, march.n_active_days, march.next_value) == (0, 1, 0.0)
    assert before[2, 3].days_since_trade is None and before[1, 2].next_value == 2.0

    after = panel([*trades, (1, at(3, 1), 5.0, 7.0), (1, at(8, 28), 5.0, 9.0)], [*events, (1, at(2, 22), at(3, 2))])
    assert after[1, 3].next_value == 7.0
    same = lambda r: {k: v for k, v in r.asDict().items() if k != "next_value"}
    assert {k: same(r) for k, r in after.items()} == {k: same(r) for k, r in before.items()}


def test_uplift_compares_the_same_week(spark):
    accounts = spark.createDataFrame([(i, SIGNUP) for i in (1, 2, 3)], "user_id long, signup_ts timestamp_ntz")
    day = lambda n: SIGNUP + dt.timedelta(days=n)
    events = spark.createDataFrame(
        [(1, day(1), "nudge_shown"), (1, day(2), "nudge_clicked"), (2, day(3), "login"), (3, day(8), "login")],
        "user_id long, event_ts timestamp_ntz, event_type string")
    payments = spark.createDataFrame(
        [(1, day(7), 30.0), (2, day(13), 10.0), (2, day(14), 99.0), (3, day(15), 500.0)],
        "user_id long, created_ts timestamp_ntz, amount_eur double").selectExpr("*", "'deposit' AS kind", "'completed' AS status")
    labels = spark.createDataFrame([], "user_id long, binaryclass_label int")
    row, = nudges.nudge_uplift(accounts, events, payments, labels, "2018-06-01").collect()
    assert tuple(row) == ("unlabelled", 1, 2, 1.0, 20.0)


def test_revaluation_scores_everyone_known_at_the_month(spark, sf01):
    rows = customers.existing_user_revaluation(spark, sf01).collect()
    panel = customers.user_month_panel(spark, sf01).where("month = date'2018-07-01'").collect()
    assert {r.user_id: r.label for r in rows} == {r.user_id: int(r.next_value >= 50) for r in panel}
    assert len(rows) == len(panel) and all(0 <= r.prob <= 1 and r.class_prediction == (r.prob > 0.5) for r in rows)


def test_window_study_compares_the_same_users(spark, sf01):
    rows = observation_window_study(Inputs(spark, sf01), "2016-10-01", "2017-09-30", windows=(7, 21)).collect()
    assert [r.window_days for r in rows] == [7, 21]
    assert len({(r.n_test, r.n_positive) for r in rows}) == 1 and rows[0].n_test > 0
    no_whales = observation_window_study(Inputs(spark, sf01), "2016-10-01", "2016-12-31", windows=(7,), high=1e9).first()
    assert no_whales.n_positive == 0 and no_whales.auc is None
