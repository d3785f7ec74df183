import datetime as dt

import pytest
from pyspark.sql import functions as F

from whalewatch.functions import dates
from whalewatch.functions.hashing import key_hash
from whalewatch.operators.features import agg_of_transform, user_daily_aggregates


def test_calendar_parts(spark):
    rows = [(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),), (dt.date(2016, 1, 4),),
            (dt.date(2016, 2, 29),), (dt.date(2018, 12, 31),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    c = F.col("d")
    out = df.select("d", dates.day(c), dates.week(c), dates.month(c), dates.weekday(c), dates.weekend(c)).collect()
    got = {r[0]: tuple(r[1:]) for r in out}
    assert got[dt.date(2016, 1, 1)] == (1, 53, 1, 4, False)
    assert got[dt.date(2016, 1, 3)] == (3, 53, 1, 6, True)
    assert got[dt.date(2016, 1, 4)] == (4, 1, 1, 0, False)
    assert got[dt.date(2016, 2, 29)] == (29, 9, 2, 0, False)
    assert got[dt.date(2018, 12, 31)] == (31, 1, 12, 0, False)
    assert got[None] == (None, None, None, None, None)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 3, 23, 59),), (dt.datetime(2016, 1, 4, 0, 0),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(dates.week_start(F.col("t"))).collect()]
    assert got == [dt.date(2015, 12, 28), dt.date(2016, 1, 4)]


def _daily(spark):
    # Children of users 1 and 2 with a null row; user 3 has none.
    rows = [(1, dt.date(2016, 1, 4), 10.0, True), (1, dt.date(2016, 1, 5), 30.0, False),
            (1, dt.date(2016, 1, 9), None, None), (1, dt.date(2016, 1, 11), 20.0, True),
            (2, dt.date(2016, 1, 4), 5.0, False)]
    daily = spark.createDataFrame(rows, "user_id long, date date, amount double, traded boolean")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    return users, daily


def test_aggregation_primitives_with_nulls_and_empty_groups(spark):
    users, daily = _daily(spark)
    got = {r["user_id"]: r for r in user_daily_aggregates(users, daily).collect()}
    u1, u2, u3 = got[1], got[2], got[3]
    assert u1.sum_amount == 60 and u1.max_amount == 30 and u1.min_amount == 10 and u1.mean_amount == 20
    assert u1.std_amount == pytest.approx(8.164966, abs=1e-6)
    assert u1.count_days == 4 and u1.pct_traded == 0.5 and u1.nunique_weekday == 3
    assert u2.std_amount == 0 and u2.count_days == 1 and u2.pct_traded == 0
    assert (u3.sum_amount, u3.count_days, u3.nunique_weekday) == (0, 0, 0)
    assert u3.std_amount is None and u3.mean_amount is None and u3.pct_traded is None


def test_aggregates_of_transforms(spark):
    users, daily = _daily(spark)
    got = {r["user_id"]: r for r in agg_of_transform(users, daily).collect()}
    assert got[1].pct_weekend == 0.25 and got[1].nunique_week == 2 and got[1].nunique_month == 1
    assert got[3].pct_weekend is None and got[3].nunique_day == 0


def test_key_hash_is_stable_and_partition_free(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "user_id")
    a = {r[0]: r[1] for r in df.select("user_id", key_hash("user_id", 0, "cap")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("user_id", key_hash("user_id", 0, "cap")).collect()}
    assert a == b
    import hashlib

    expect = int(hashlib.md5(b"0:cap:42").hexdigest()[:8], 16)
    assert a[42] == expect
