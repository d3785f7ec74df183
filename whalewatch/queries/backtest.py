"""Jobs of the rolling monthly backtest."""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from whalewatch.config import TIME_TO_EVENTS
from whalewatch.operators import drift, users, value
from whalewatch.plans import backtest as bt
from whalewatch.plans.features import user_history
from whalewatch.queries.inputs import Inputs
from whalewatch.session import fresh_work_path

FIRST, LAST = "2016-01", "2018-11"
# The months a backtest run covers: all with a full label horizon.
BACKTEST_FIRST, BACKTEST_LAST = FIRST, "2018-06"
REPORT_DATE = "2018-12-31"


def rolling_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Training and scoring ranges of each month from 2016-01 to 2018-11, with signups in each."""
    return bt.rolling_windows(spark, Inputs(spark, folder).accounts, FIRST, LAST)


ROLLING_WINDOWS_SQL = f"""WITH months AS (
  SELECT CAST(m AS DATE) AS window_start FROM (
    SELECT unnest(generate_series(TIMESTAMP '{FIRST}-01', TIMESTAMP '{LAST}-01', INTERVAL 1 MONTH)) AS m) g
),
w AS (
  SELECT window_start, CAST(window_start - INTERVAL 18 MONTH AS DATE) AS train_from,
         CAST(window_start - INTERVAL 6 MONTH - INTERVAL 1 DAY AS DATE) AS train_till,
         window_start AS score_from, CAST(window_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS score_till
  FROM months
)
SELECT w.*,
  (SELECT count(*) FROM accounts a WHERE CAST(a.signup_ts AS DATE) BETWEEN w.train_from AND w.train_till) AS n_train_users,
  (SELECT count(*) FROM accounts a WHERE CAST(a.signup_ts AS DATE) BETWEEN w.score_from AND w.score_till) AS n_score_users
FROM w"""


@lru_cache(maxsize=4)
def _backtest_rows(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return bt.rolling_backtest(inp, fresh_work_path(spark, "backtest"), BACKTEST_FIRST, BACKTEST_LAST, REPORT_DATE)


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and score each month of 2016-01 to 2018-06 with its own model."""
    _backtest_rows.cache_clear()
    return _backtest_rows(spark, folder)


def rolling_backtest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a backtest that stopped after its first month, without redoing it."""
    inp = Inputs(spark, folder)
    root = fresh_work_path(spark, "backtest")
    bt.rolling_backtest(inp, root, BACKTEST_FIRST, BACKTEST_FIRST, REPORT_DATE)
    return bt.rolling_backtest(inp, root, BACKTEST_FIRST, BACKTEST_LAST, REPORT_DATE)


def backtest_monthly_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC per backtest month of the scores against the whales that emerged later."""
    inp = Inputs(spark, folder)
    rows = _backtest_rows(spark, folder)  # the session's backtest run, if one ran already
    first = bt.month_start(BACKTEST_FIRST).isoformat()
    last = (bt.add_months(bt.month_start(BACKTEST_LAST), 1) - dt.timedelta(days=1)).isoformat()
    u = users.users_in_range(inp.accounts, first, last)
    labels = value.value_labels(u, value.customer_value(u, inp.raw.trades))
    return bt.monthly_auc(rows, labels)


# What feature bins cover that depends on the user alone; the drift report adds the cohorts' index features.
USER_FEATURES = ["birth_year", "initial_deposit", *[name for name, _ in TIME_TO_EVENTS]]


def cohort_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's scored users have moved from the users that their model learns from, by feature and quartile bin."""
    inp = Inputs(spark, folder)
    windows = bt.month_ranges(FIRST, LAST)
    history = user_history(inp, windows[0]["train_from"].isoformat(), windows[-1]["score_till"].isoformat())
    return drift.drift_report(spark, history.details, inp.quotes, windows, USER_FEATURES)
