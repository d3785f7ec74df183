import datetime as dt

from whalewatch.operators import behaviour, users, value
from whalewatch.plans.backtest import month_ranges
from whalewatch.queries import backtest

T0 = dt.datetime(2016, 1, 4, 12, 0)


def test_observation_window_boundaries(spark):
    u = spark.createDataFrame([(1, T0, "2016-01-04")], "user_id long, signup_ts timestamp_ntz, cohort_id string")
    ev = spark.createDataFrame([
        (10, 1, T0, "login", None, None),
        (11, 1, T0 + dt.timedelta(days=21), "login", None, None),
        (12, 1, T0 - dt.timedelta(seconds=1), "login", None, None),
        (13, 1, T0 + dt.timedelta(days=21) - dt.timedelta(microseconds=1), "deposit", None, 5.0),
    ], "event_id long, user_id long, event_ts timestamp_ntz, event_type string, instrument_id int, amount double")
    kept = sorted(r.event_id for r in behaviour.observation_window(u, ev).collect())
    assert kept == [10, 13]
    daily = behaviour.daily_transactions(behaviour.window_events_with_signup(u, ev)).collect()
    assert len(daily) == 2  # a window starting mid-day touches 22 dates; these two fall on 2
    assert {r.transaction_id for r in daily} == {"1_2016-01-04", "1_2016-01-25"}


def test_value_labels_boundaries(spark):
    u = spark.createDataFrame([(i, T0) for i in range(4)], "user_id long, signup_ts timestamp_ntz")
    v = spark.createDataFrame([(0, 4.99), (1, 5.0), (2, 49.99), (3, 50.0)], "user_id long, value double")
    got = {r.user_id: (r.multiclass_label, r.binaryclass_label) for r in value.value_labels(u, v).collect()}
    assert got == {0: (0, 0), 1: (1, 0), 2: (1, 0), 3: (2, 1)}


def test_customer_value_skips_window_and_nan(spark):
    u = spark.createDataFrame([(1, T0), (2, T0)], "user_id long, signup_ts timestamp_ntz")
    trades = spark.createDataFrame([
        (1, 1, T0 + dt.timedelta(days=5), 9.0),          # inside the observation window
        (2, 1, T0 + dt.timedelta(days=21), 2.0),         # first day of the label period
        (3, 1, T0 + dt.timedelta(days=100), float("nan")),
        (4, 1, T0 + dt.timedelta(days=179), -0.5),       # rebate
        (5, 1, T0 + dt.timedelta(days=180), 7.0),        # after the horizon
    ], "trade_id long, user_id long, opened_ts timestamp_ntz, commission_eur double")
    got = {r.user_id: r.value for r in value.customer_value(u, trades).collect()}
    assert got == {1: 1.5, 2: 0.0}


def test_cohort_cap_is_repeatable(spark):
    rows = [(i, T0, "2016-01-04" if i % 3 else "2016-01-11") for i in range(300)]
    u = spark.createDataFrame(rows, "user_id long, signup_ts timestamp_ntz, cohort_id string")
    a = {r.user_id for r in users.cohort_cap(u, 20, 0).collect()}
    b = {r.user_id for r in users.cohort_cap(u.repartition(5), 20, 0).collect()}
    assert a == b and len(a) == 40
    assert users.cohort_cap(u, None).count() == 300


def test_cohort_cap_matches_brute_force(spark):
    import hashlib

    rows = [(i, T0, f"c{i % 4}") for i in range(2000)]
    u = spark.createDataFrame(rows, "user_id long, signup_ts timestamp_ntz, cohort_id string")
    got = {r.user_id for r in users.cohort_cap(u, 37, 5, buckets=8).collect()}
    want = set()
    for c in range(4):
        members = [i for i in range(2000) if i % 4 == c]
        members.sort(key=lambda i: (int(hashlib.md5(f"5:cap:{i}".encode()).hexdigest()[:8], 16), i))
        want |= set(members[:37])
    assert got == want


def test_users_in_range_counts_whole_till_day(spark):
    acc = spark.createDataFrame([(1, dt.datetime(2016, 1, 31, 23, 59, 59)), (2, dt.datetime(2016, 2, 1, 0, 0)),
                                 (1, dt.datetime(2016, 1, 20, 0, 0))], "user_id long, signup_ts timestamp_ntz")
    got = users.users_in_range(acc, "2016-01-01", "2016-01-31").collect()
    assert [(r.user_id, r.signup_ts.day, r.cohort_id) for r in got] == [(1, 20, "2016-01-18")]


def test_rolling_window_dates():
    w = {x["window_start"].isoformat(): x for x in month_ranges("2018-03", "2018-04")}["2018-04-01"]
    assert (w["train_from"].isoformat(), w["train_till"].isoformat()) == ("2016-10-01", "2017-09-30")
    assert (w["score_from"].isoformat(), w["score_till"].isoformat()) == ("2018-04-01", "2018-04-30")
    leap = month_ranges("2016-02", "2016-02")[0]
    assert leap["score_till"] == dt.date(2016, 2, 29)


def test_time_to_event_truncates_seconds(spark):
    u = spark.createDataFrame([(1, T0), (2, T0)], "user_id long, signup_ts timestamp_ntz")
    ev = spark.createDataFrame([
        (1, 1, T0 + dt.timedelta(seconds=90, microseconds=900000), "deposit", None, 1.0),
        (2, 1, T0 + dt.timedelta(seconds=30), "deposit", None, 1.0),
    ], "event_id long, user_id long, event_ts timestamp_ntz, event_type string, instrument_id int, amount double")
    wev = behaviour.window_events_with_signup(u, ev)
    got = {r.user_id: r.secs_to_deposit for r in users.time_to_event(u, wev).collect()}
    assert got == {1: 30, 2: None}


def test_hot_user_split_by_adaptive_skew_join(spark):
    """One user holds a third of all events; the skew split must not change results."""
    import random

    rnd = random.Random(7)
    n_users = 300
    u = spark.createDataFrame([(i, T0) for i in range(n_users)], "user_id long, signup_ts timestamp_ntz")
    rows = []
    for e in range(30000):
        uid = 0 if e % 3 == 0 else rnd.randrange(1, n_users)
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 30 * 24 * 60))
        rows.append((e, uid, ts, rnd.choice(["login", "deposit", "trade_open"]), None, float(rnd.randrange(1, 9))))
    ev = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp_ntz, event_type string, "
                                     "instrument_id int, amount double")
    conf = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = sorted(tuple(r) for r in behaviour.daily_transactions(
            behaviour.window_events_with_signup(u, ev.repartition(12))).collect())
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = {}
    for e, uid, ts, typ, _, amt in rows:
        if not (T0 <= ts < T0 + dt.timedelta(days=21)):
            continue
        d = want.setdefault((uid, ts.date()), [0, 0, 0, 0.0, 0.0, False, False])
        d[0] += 1
        d[1] += typ == "trade_open"
        d[2] += typ == "login"
        d[3] += amt if typ == "deposit" else 0.0
        d[4] += amt if typ == "trade_open" else 0.0
        d[5] |= typ == "deposit"
        d[6] |= typ == "trade_open"
    expect = sorted((f"{k[0]}_{k[1].isoformat()}", k[0], k[1], *v) for k, v in want.items())
    assert got == expect


def test_deposits_after_the_window_are_not_known(spark):
    from whalewatch.operators.users import payments_in_window

    users = spark.sql("SELECT 1L AS user_id, timestamp'2017-01-01' AS signup_ts")
    payments = spark.sql("""
        SELECT 'early' AS payment_id, 1L AS user_id, timestamp'2017-01-21 23:59:59' AS updated_ts
        UNION ALL SELECT 'late', 1L, timestamp'2017-01-22'""")
    assert [r.payment_id for r in payments_in_window(users, payments, 21).collect()] == ["early"]


def test_backtest_covers_every_month_with_known_values():
    months = [str(w["window_start"]) for w in month_ranges(backtest.BACKTEST_FIRST, backtest.BACKTEST_LAST)]
    assert (months[0], months[-1], len(months)) == ("2016-01-01", "2018-06-01", 30)


def test_few_instruments_are_counted_closely(spark):
    # user n has n different instruments, each twice, and an event without one
    views = spark.range(400).selectExpr("id AS user_id", "explode(concat(sequence(0, id), sequence(0, id))) AS n")
    views = views.selectExpr("user_id", "CASE WHEN n > 0 THEN CAST(n * 7919 AS INT) END AS instrument_id")
    assert all(r.n_instruments == r.user_id for r in behaviour.approx_num_unique(views).collect())


def test_few_instruments_are_counted_closely(spark):
    # user n has n different instruments, each seen twice, and events without one
    views = spark.range(400).selectExpr("id AS user_id", "explode(concat(sequence(0, id), sequence(0, id))) AS n")
    views = views.selectExpr("user_id", "CASE WHEN n > 0 THEN CAST(n * 7919 AS INT) END AS instrument_id")
    assert all(r.n_instruments == r.user_id for r in behaviour.approx_num_unique(views).collect())
