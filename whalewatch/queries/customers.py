"""Jobs on existing customers: their value by age and month, and nudges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whalewatch.operators import nudges, panel
from whalewatch.plans.revaluation import month_panel, revalue_existing_users
from whalewatch.plans.window_study import observation_window_study as study
from whalewatch.queries.entities import CLEAN_EVENTS_CTE, LABELS_SQL, PAYMENTS_INGEST_SQL, TRADES_CLEAN_CTE, with_sql
from whalewatch.queries.inputs import Inputs
from whalewatch.session import fresh_work_path
from whalewatch.sources.sinks import cleanup_published_scores, write_table

PANEL_FIRST, PANEL_LAST = "2016-01", "2018-07"
SCORED_MONTH = "2018-07"
NUDGE_DATE = "2018-07-01"
AS_OF = "2019-01-01"

SIGNUPS_CTE = "signups AS (SELECT user_id, min(signup_ts) AS signup_ts FROM accounts GROUP BY user_id)"


def user_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each existing user at every month start from 2016-01 to 2018-07, and the value that followed."""
    return month_panel(Inputs(spark, folder), PANEL_FIRST, PANEL_LAST)


USER_MONTH_PANEL_SQL = with_sql(CLEAN_EVENTS_CTE, TRADES_CLEAN_CTE, SIGNUPS_CTE, f"""grid AS (
  SELECT s.user_id, s.signup_ts, m.c FROM signups s
  JOIN (SELECT unnest(generate_series(TIMESTAMP '{PANEL_FIRST}-01', TIMESTAMP '{PANEL_LAST}-01', INTERVAL 1 MONTH)) AS c) m
    ON s.signup_ts + INTERVAL 21 DAY <= m.c
)""", """traded AS (
  SELECT g.user_id, g.c, count(*) FILTER (WHERE t.opened_ts >= g.c - INTERVAL 21 DAY AND t.opened_ts < g.c) AS n_trades,
         sum(t.stake_eur) FILTER (WHERE t.opened_ts >= g.c - INTERVAL 21 DAY AND t.opened_ts < g.c) AS sum_stake,
         sum(t.commission_eur) FILTER (WHERE t.opened_ts >= g.c - INTERVAL 21 DAY AND t.opened_ts < g.c) AS sum_commission,
         sum(t.commission_eur) FILTER (WHERE t.opened_ts < g.c) AS total_commission,
         max(t.opened_ts) FILTER (WHERE t.opened_ts < g.c) AS latest,
         sum(t.commission_eur) FILTER (WHERE t.opened_ts >= g.c AND t.opened_ts < g.c + INTERVAL 180 DAY) AS next_value
  FROM grid g JOIN trades_clean t ON t.user_id = g.user_id GROUP BY g.user_id, g.c
)""", """active AS (
  SELECT g.user_id, g.c, count(DISTINCT CAST(e.event_ts AS DATE)) AS n_active_days
  FROM grid g JOIN clean_events e ON e.user_id = g.user_id AND e.event_ts >= g.c - INTERVAL 21 DAY AND e.event_ts < g.c AND e.ingest_ts < g.c
  GROUP BY g.user_id, g.c
)""", body="""SELECT g.user_id, CAST(g.c AS DATE) AS month, CAST(date_sub('day', g.signup_ts, g.c) AS INTEGER) AS age_days,
       coalesce(t.n_trades, 0) AS n_trades, coalesce(t.sum_stake, 0) AS sum_stake, coalesce(t.sum_commission, 0) AS sum_commission,
       coalesce(t.total_commission, 0) AS total_commission, CAST(date_sub('day', t.latest, g.c) AS INTEGER) AS days_since_trade,
       coalesce(a.n_active_days, 0) AS n_active_days, coalesce(t.next_value, 0) AS next_value
FROM grid g LEFT JOIN traded t ON g.user_id = t.user_id AND g.c = t.c LEFT JOIN active a ON g.user_id = a.user_id AND g.c = a.c""")


def cohort_value_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How value builds up and activity fades with age, per signup month."""
    inp = Inputs(spark, folder)
    return panel.cohort_value_curve(inp.accounts, inp.raw.trades, AS_OF)


COHORT_VALUE_CURVE_SQL = with_sql(SIGNUPS_CTE, f"""grid AS (
  SELECT m.*, k.period, CAST(m.signup_month + INTERVAL 1 MONTH AS TIMESTAMP) AS all_in
  FROM (SELECT CAST(date_trunc('month', signup_ts) AS DATE) AS signup_month, count(*) AS n_users FROM signups GROUP BY 1) m
  JOIN (SELECT CAST(range AS INTEGER) AS period FROM range(0, 200)) k
    ON m.signup_month + INTERVAL 1 MONTH + to_days(30 * (k.period + 1)) <= TIMESTAMP '{AS_OF}'
)""", """sums AS (
  SELECT g.signup_month, g.period, count(DISTINCT t.user_id) AS n_active,
         sum(CASE WHEN isnan(t.commission_eur) THEN NULL ELSE t.commission_eur END) AS value
  FROM grid g JOIN signups s ON CAST(date_trunc('month', s.signup_ts) AS DATE) = g.signup_month
  JOIN trades t ON t.user_id = s.user_id AND t.opened_ts >= s.signup_ts + to_days(30 * g.period)
    AND t.opened_ts < s.signup_ts + to_days(30 * (g.period + 1))
  GROUP BY g.signup_month, g.period
)""", body="""SELECT *, sum(value) OVER (PARTITION BY signup_month ORDER BY period) AS cumulative_value FROM (
  SELECT g.signup_month, g.period, g.n_users, coalesce(s.n_active, 0) AS n_active, coalesce(s.value / g.n_users, 0) AS value
  FROM grid g LEFT JOIN sums s ON g.signup_month = s.signup_month AND g.period = s.period
) v""")


def existing_user_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Who of the existing users will be a whale over the 180 days from July 2018."""
    return revalue_existing_users(Inputs(spark, folder), SCORED_MONTH, artifacts=fresh_work_path(spark, "revaluation"))


def observation_window_study(spark: SparkSession, folder: str) -> DataFrame:
    """How well whales can be told after one, two, three and four weeks."""
    return study(Inputs(spark, folder), "2016-10-01", "2017-09-30")


def nudge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Honest whale probabilities of the users scored since July 2018; those whom a nudge pays for are also written apart."""
    inp = Inputs(spark, folder)
    rows = nudges.nudge_list(cleanup_published_scores(inp.published_scores), inp.labels, NUDGE_DATE)
    write_table(rows.where("nudge = 1"), fresh_work_path(spark, "users-to-nudge"))
    return rows


def nudge_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more users deposit in the week after a nudge than comparable users without one."""
    from whalewatch.sources.ingest import current_payments

    inp = Inputs(spark, folder)
    return nudges.nudge_uplift(inp.accounts, inp.events, current_payments(inp.payments), inp.labels, AS_OF)


NUDGE_UPLIFT_SQL = with_sql(
    CLEAN_EVENTS_CTE, SIGNUPS_CTE, f"paid AS (SELECT * FROM ({PAYMENTS_INGEST_SQL}) p WHERE kind = 'deposit' AND status = 'completed')",
    f"known AS ({LABELS_SQL})", f"""weeks AS (
  SELECT s.user_id, s.signup_ts, CAST(floor(date_sub('day', s.signup_ts, e.event_ts) / 7) AS BIGINT) AS k,
         bool_or(e.event_type = 'nudge_shown') AS nudged, bool_or(e.event_type = 'nudge_clicked') AS clicked
  FROM clean_events e JOIN signups s ON e.user_id = s.user_id AND e.event_ts >= s.signup_ts GROUP BY 1, 2, 3
)""", f"""outcomes AS (
  SELECT w.user_id, w.k, w.nudged, w.clicked,
         CASE WHEN any_value(l.user_id) IS NULL THEN 'unlabelled' WHEN any_value(l.binaryclass_label) = 1 THEN 'whale' ELSE 'non_whale' END AS group_name,
         coalesce(sum(p.amount_eur), 0) AS eur
  FROM weeks w LEFT JOIN known l ON w.user_id = l.user_id
  LEFT JOIN paid p ON p.user_id = w.user_id AND p.created_ts >= w.signup_ts + to_days(CAST(7 * (w.k + 1) AS INTEGER))
    AND p.created_ts < w.signup_ts + to_days(CAST(7 * (w.k + 2) AS INTEGER))
  WHERE w.signup_ts + to_days(CAST(7 * (w.k + 2) AS INTEGER)) <= TIMESTAMP '{AS_OF}'
  GROUP BY w.user_id, w.k, w.nudged, w.clicked
)""", """by_week AS (
  SELECT group_name, k, count(*) FILTER (WHERE nudged) AS n, avg(eur) FILTER (WHERE nudged) - avg(eur) FILTER (WHERE NOT nudged) AS extra
  FROM outcomes GROUP BY group_name, k
)""", body="""SELECT o.group_name, count(*) FILTER (WHERE nudged) AS n_nudged, count(*) FILTER (WHERE NOT nudged) AS n_other,
       count(*) FILTER (WHERE nudged AND clicked) / nullif(count(*) FILTER (WHERE nudged), 0) AS click_share,
       (SELECT sum(n * extra) / nullif(sum(n), 0) FROM by_week b WHERE b.group_name = o.group_name AND extra IS NOT NULL) AS extra_eur
FROM outcomes o GROUP BY o.group_name""")
