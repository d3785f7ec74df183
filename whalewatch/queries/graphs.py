"""Feature synthesis over two other entity graphs: users with two kinds of children,
and a business of customers, orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.config import WINDOW_DAYS
from whalewatch.operators import behaviour, users
from whalewatch.operators.entity_graph import EntityGraph, GraphFeature, Relationship, synthesize_features
from whalewatch.operators.synthesis import Entity
from whalewatch.queries.entities import (
    CLEAN_EVENTS_CTE, DAILY_CTE, TRADES_CLEAN_CTE, WINDOW_EVENTS_CTE, users_cte, with_sql,
)
from whalewatch.queries.inputs import ALL_SIGNUPS, Inputs
from whalewatch.session import configure, cut_lineage
from whalewatch.sources.tables import table_path

R = ALL_SIGNUPS

# ------------------------------------------------------------------ users with daily rows and trades

TRADING_FEATURES = {
    "n_trades": "COUNT(trades)",
    **{f"{a.lower()}_{short}": f"{a}(trades.{column})" for short, column in (("stake", "stake_eur"), ("leverage", "leverage"))
       for a in ("SUM", "STD", "MAX", "MIN", "MEAN")},
    "nunique_direction": "NUM_UNIQUE(trades.direction)",
    "nunique_asset_class": "NUM_UNIQUE(trades.asset_class)",
    **{f"nunique_{t.lower()}": f"NUM_UNIQUE(trades.{t}(opened_ts))" for t in ("DAY", "WEEK", "MONTH", "WEEKDAY")},
    "pct_weekend": "PERCENT_TRUE(trades.WEEKEND(opened_ts))",
    "count_days": "COUNT(daily_transactions)",
    "sum_amount": "SUM(daily_transactions.amount)",
    "cohort_n_trades": "cohorts.COUNT(users.trades)",
    "cohort_mean_stake": "cohorts.MEAN(users.trades.stake_eur)",
}
WHOLE = ("n_trades", "count_days", "cohort_n_trades")


def trading_entities(inp: Inputs, start: str, end: str, days: int = WINDOW_DAYS) -> EntityGraph:
    """Signup-week cohorts of users, each with daily rows and window trades."""
    u = cut_lineage(users.users_in_range(inp.accounts, start, end))
    events = behaviour.window_events_with_signup(u, inp.events_near(start, end, days), days)
    trades = behaviour.window_trades(u, inp.trades_near(start, end, days), days)
    classes = inp.instruments.select("instrument_id", "asset_class")
    trades = trades.join(F.broadcast(classes), "instrument_id", "left")  # a fixed list
    trades = cut_lineage(trades.select("trade_id", "user_id", "opened_ts", "stake_eur", "leverage", "direction", "asset_class"))
    daily = behaviour.daily_transactions(events).select("transaction_id", "user_id", "amount")
    return EntityGraph(
        [
            Entity("cohorts", u.select("cohort_id").distinct(), "cohort_id"),
            Entity("users", u, "user_id"),
            Entity("trades", trades, "trade_id"),
            Entity("daily_transactions", daily, "transaction_id"),
        ],
        [
            Relationship("users", "cohort_id", "cohorts"),
            Relationship("trades", "user_id", "users"),
            Relationship("daily_transactions", "user_id", "users"),
        ],
    )


def trades_entity_matrix(inp: Inputs, start: str, end: str) -> tuple[DataFrame, list[GraphFeature]]:
    """Trading features of every user who signed up in [start, end], and their definitions; missing ones are 0."""
    matrix, definitions = synthesize_features(trading_entities(inp, start, end), "users", 2, only=TRADING_FEATURES)
    whole = [c for c in TRADING_FEATURES if c in WHOLE or c.startswith("nunique")]
    filled = matrix.fillna(0)
    return filled.select("user_id", *(F.col(c).cast("bigint" if c in whole else "double").alias(c) for c in TRADING_FEATURES)), definitions


def trades_entity_features(spark: SparkSession, folder: str) -> DataFrame:
    """How each user and their cohort traded in the first three weeks, beside their daily rows."""
    return trades_entity_matrix(Inputs(spark, folder), R.start, R.end)[0]


TRADES_ENTITY_FEATURES_SQL = with_sql(
    CLEAN_EVENTS_CTE, TRADES_CLEAN_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE, DAILY_CTE,
    f"""window_trades AS (
  SELECT t.*, u.cohort_id, i.asset_class FROM trades_clean t JOIN users u ON t.user_id = u.user_id
  LEFT JOIN instruments i ON t.instrument_id = i.instrument_id
  WHERE t.opened_ts >= u.signup_ts AND t.opened_ts < u.signup_ts + INTERVAL {WINDOW_DAYS} DAY
)""",
    """per_user AS (
  SELECT user_id, count(*) AS n_trades, sum(stake_eur) AS sum_stake, stddev_pop(stake_eur) AS std_stake,
         max(stake_eur) AS max_stake, min(stake_eur) AS min_stake, avg(stake_eur) AS mean_stake,
         sum(leverage) AS sum_leverage, stddev_pop(leverage) AS std_leverage, max(leverage) AS max_leverage,
         min(leverage) AS min_leverage, avg(leverage) AS mean_leverage,
         count(DISTINCT direction) AS nunique_direction, count(DISTINCT asset_class) AS nunique_asset_class,
         count(DISTINCT day(opened_ts)) AS nunique_day, count(DISTINCT week(opened_ts)) AS nunique_week,
         count(DISTINCT month(opened_ts)) AS nunique_month, count(DISTINCT isodow(opened_ts)) AS nunique_weekday,
         avg(CAST(isodow(opened_ts) >= 6 AS INTEGER)) AS pct_weekend
  FROM window_trades GROUP BY user_id
)""",
    "per_day AS (SELECT user_id, count(*) AS count_days, sum(amount) AS sum_amount FROM daily GROUP BY user_id)",
    """per_cohort AS (
  SELECT cohort_id, count(*) AS cohort_n_trades, avg(stake_eur) AS cohort_mean_stake FROM window_trades GROUP BY cohort_id
)""",
    body="SELECT u.user_id, " + ", ".join(
        f"CAST(coalesce({c}, 0) AS {'BIGINT' if c in WHOLE or c.startswith('nunique') else 'DOUBLE'}) AS {c}" for c in TRADING_FEATURES
    ) + """
FROM users u LEFT JOIN per_user p ON u.user_id = p.user_id LEFT JOIN per_day d ON u.user_id = d.user_id
LEFT JOIN per_cohort c ON u.cohort_id = c.cohort_id""",
)

# ------------------------------------------------------------------ customers, orders and line items

ORDER_FEATURES = {
    "n_orders": "COUNT(orders)",
    "sum_price": "SUM(orders.o_totalprice)",
    "mean_price": "MEAN(orders.o_totalprice)",
    "n_priorities": "NUM_UNIQUE(orders.o_orderpriority)",
    "pct_weekend_orders": "PERCENT_TRUE(orders.WEEKEND(o_orderdate))",
    "n_lines": "SUM(orders.COUNT(lineitem))",
    "mean_lines": "MEAN(orders.COUNT(lineitem))",
    "max_quantity": "MAX(orders.SUM(lineitem.l_quantity))",
    "mean_weekend": "MEAN(orders.PERCENT_TRUE(lineitem.WEEKEND(l_shipdate)))",
}


def customer_order_matrix(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> tuple[DataFrame, list[GraphFeature]]:
    """Ordering features of every customer, and their definitions; missing ones are 0."""
    graph = EntityGraph(
        [Entity("customer", customer, "c_custkey"), Entity("orders", orders, "o_orderkey"), Entity("lineitem", lineitem, None)],
        [Relationship("orders", "o_custkey", "customer"), Relationship("lineitem", "l_orderkey", "orders")],
    )
    matrix, definitions = synthesize_features(
        graph, "customer", 3, ("COUNT", "SUM", "MEAN", "MAX", "NUM_UNIQUE", "PERCENT_TRUE"), ("WEEKEND",), only=ORDER_FEATURES)
    return matrix.fillna(0), definitions


def customer_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """How often, how much and when each customer orders."""
    configure(spark)
    return customer_order_matrix(*(spark.read.parquet(table_path(folder, t)) for t in ("customer", "orders", "lineitem")))[0]


CUSTOMER_ORDER_FEATURES_SQL = """WITH lines AS (
  SELECT l_orderkey, count(*) AS lines, coalesce(sum(CASE WHEN isnan(l_quantity) THEN NULL ELSE l_quantity END), 0) AS quantity,
         avg(CAST(coalesce(isodow(l_shipdate) >= 6, false) AS INTEGER)) AS weekend
  FROM lineitem GROUP BY l_orderkey
),
per_order AS (
  SELECT o_custkey, CASE WHEN isnan(o_totalprice) THEN NULL ELSE o_totalprice END AS price, o_orderpriority,
         CAST(coalesce(isodow(o_orderdate) >= 6, false) AS INTEGER) AS ordered_on_weekend,
         coalesce(l.lines, 0) AS lines, coalesce(l.quantity, 0) AS quantity, l.weekend
  FROM orders o LEFT JOIN lines l ON o.o_orderkey = l.l_orderkey
)
SELECT c.c_custkey, count(o.o_custkey) AS n_orders, coalesce(sum(price), 0) AS sum_price, coalesce(avg(price), 0) AS mean_price,
       count(DISTINCT o_orderpriority) AS n_priorities, coalesce(avg(ordered_on_weekend), 0) AS pct_weekend_orders,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS n_lines, coalesce(avg(lines), 0) AS mean_lines,
       coalesce(max(quantity), 0) AS max_quantity, coalesce(avg(weekend), 0) AS mean_weekend
FROM customer c LEFT JOIN per_order o ON c.c_custkey = o.o_custkey GROUP BY c.c_custkey"""
