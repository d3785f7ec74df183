"""Jobs that build the entities: clean tables, users, cohorts, behaviour
windows, daily rows, deposits, time-to-event and customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.config import COHORT_CAP, EVENT_TYPES, HORIZON_DAYS, SEED, WINDOW_DAYS
from whalewatch.operators import behaviour, cohorts, features, users, value
from whalewatch.queries.inputs import ALL_SIGNUPS, Inputs
from whalewatch.session import fresh_work_path
from whalewatch.sources import ingest
from whalewatch.sources.sinks import write_table

R = ALL_SIGNUPS

# ------------------------------------------------------------------ shared SQL
# Common table expressions over the raw tables, composed by the SQL below.

EVENT_TYPE_LIST_SQL = ", ".join(f"'{t}'" for t in EVENT_TYPES)

CLEAN_EVENTS_CTE = f"""clean_events AS (
  SELECT event_id, user_id, event_ts, ingest_ts, event_type, platform, instrument_id, amount, currency, props
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, amount NULLS LAST) AS rn
    FROM (
      SELECT event_id, user_id, event_ts, ingest_ts, nullif(lower(trim(event_type)), '') AS event_type,
             platform, instrument_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
             currency, props
      FROM app_events
    ) e
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IN ({EVENT_TYPE_LIST_SQL})
  ) d
  WHERE rn = 1
)"""

CLEAN_ACCOUNTS_CTE = """accounts_clean AS (
  SELECT user_id, signup_ts, CAST(signup_ts AS DATE) AS signup_date,
         nullif(upper(trim(country)), '') AS country, nullif(lower(trim(platform)), '') AS platform,
         nullif(lower(trim(segment)), '') AS segment,
         CASE WHEN birth_year = 1900 THEN NULL ELSE birth_year END AS birth_year,
         referral_code, marketing_opt_in, updated_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_ts DESC) AS rn FROM accounts) a
  WHERE rn = 1
)"""


def users_cte(start: str, end: str, name: str = "users") -> str:
    return f"""{name} AS (
  SELECT user_id, min(signup_ts) AS signup_ts,
         strftime(date_trunc('week', min(signup_ts)), '%Y-%m-%d') AS cohort_id
  FROM accounts
  WHERE CAST(signup_ts AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY user_id
)"""


def capped_users_cte(n: int, seed: int, source: str = "users", name: str = "capped") -> str:
    return f"""{name} AS (
  SELECT user_id, signup_ts, cohort_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cohort_id
      ORDER BY CAST('0x' || substr(md5('{seed}:cap:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT), user_id
    ) AS rk
    FROM {source}
  ) r WHERE rk <= {n}
)"""


WINDOW_EVENTS_CTE = f"""window_events AS (
  SELECT e.*, u.signup_ts FROM clean_events e JOIN users u ON e.user_id = u.user_id
  WHERE e.event_ts >= u.signup_ts AND e.event_ts < u.signup_ts + INTERVAL {WINDOW_DAYS} DAY
)"""

DAILY_CTE = """daily AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || strftime(d, '%Y-%m-%d') AS transaction_id, user_id, d AS date,
         count(*) AS n_events,
         count(*) FILTER (WHERE event_type = 'trade_open') AS n_trades,
         count(*) FILTER (WHERE event_type = 'login') AS n_logins,
         coalesce(sum(amount) FILTER (WHERE event_type = 'deposit'), 0) AS amount,
         coalesce(sum(amount) FILTER (WHERE event_type = 'trade_open'), 0) AS stake,
         bool_or(event_type = 'deposit') AS deposited,
         bool_or(event_type = 'trade_open') AS traded
  FROM (SELECT *, CAST(event_ts AS DATE) AS d FROM window_events) w
  GROUP BY user_id, d
)"""

CLEAN_QUOTES_CTE = """quotes_clean AS (
  SELECT quote_ts, value, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY quote_ts
      ORDER BY CASE source WHEN 'feed_a' THEN 0 WHEN 'feed_b' THEN 1 ELSE 2 END, ingest_ts, value
    ) AS rn
    FROM (
      SELECT *, median(value) OVER (PARTITION BY source, CAST(quote_ts AS DATE)) AS med
      FROM (
        SELECT quote_ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, source, ingest_ts
        FROM index_quotes WHERE upper(trim(index_code)) = 'VLX'
      ) q
      WHERE value IS NOT NULL
    ) m
    WHERE value <= 5 * med
  ) r
  WHERE rn = 1
)"""


def cohort_index_cte(start: str, end: str) -> str:
    return f"""hours AS (
  SELECT quote_ts, value FROM quotes_clean WHERE CAST(quote_ts AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
),
moments AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM hours),
cohort_index AS (
  SELECT CAST(date_trunc('week', quote_ts) AS DATE) AS cohort_start, count(*) AS n_quotes,
         avg(value) AS raw_mean, min(value) AS raw_min, max(value) AS raw_max, stddev_pop(value) AS raw_std,
         avg(z) AS z_mean, min(z) AS z_min, max(z) AS z_max, stddev_pop(z) AS z_std
  FROM (SELECT h.quote_ts, h.value, CASE WHEN m.s > 0 THEN (h.value - m.m) / m.s END AS z
        FROM hours h, moments m) hz
  GROUP BY 1
)"""


def cohorts_cte(start: str, end: str) -> str:
    return cohort_index_cte(start, end) + f""",
weeks AS (
  SELECT CAST(unnest(generate_series(
    CAST(date_trunc('week', DATE '{start}') AS TIMESTAMP),
    CAST(date_trunc('week', DATE '{end}') AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS cohort_start
),
cohorts AS (
  SELECT strftime(w.cohort_start, '%Y-%m-%d') AS cohort_id, w.cohort_start,
         coalesce(c.n_quotes, 0) AS n_quotes, c.raw_mean, c.raw_min, c.raw_max, c.raw_std,
         c.z_mean, c.z_min, c.z_max, c.z_std
  FROM weeks w LEFT JOIN cohort_index c ON w.cohort_start = c.cohort_start
)"""


TIME_TO_EVENT_CTE = """time_to AS (
  SELECT u.user_id,
         CAST(trunc((epoch_us(f.kyc) - epoch_us(u.signup_ts)) / 1000000.0) AS BIGINT) AS secs_to_kyc,
         CAST(trunc((epoch_us(f.dep) - epoch_us(u.signup_ts)) / 1000000.0) AS BIGINT) AS secs_to_deposit,
         CAST(trunc((epoch_us(f.trade) - epoch_us(u.signup_ts)) / 1000000.0) AS BIGINT) AS secs_to_trade,
         CAST(trunc((epoch_us(f.nudge) - epoch_us(u.signup_ts)) / 1000000.0) AS BIGINT) AS secs_to_nudge_click
  FROM users u LEFT JOIN (
    SELECT user_id,
           min(event_ts) FILTER (WHERE event_type = 'kyc_passed') AS kyc,
           min(event_ts) FILTER (WHERE event_type = 'deposit') AS dep,
           min(event_ts) FILTER (WHERE event_type = 'trade_open') AS trade,
           min(event_ts) FILTER (WHERE event_type = 'nudge_clicked') AS nudge
    FROM window_events GROUP BY user_id
  ) f ON u.user_id = f.user_id
)"""

DEPOSITS_CTE = """counted_deposits AS (
  SELECT payment_id, user_id, created_ts, CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END AS amount_eur
  FROM payments
  WHERE lower(trim(kind)) = 'deposit' AND lower(trim(status)) = 'completed'
),
first_deposit AS (
  SELECT user_id, amount_eur, created_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_ts, payment_id, amount_eur NULLS LAST) AS rn
    FROM counted_deposits
  ) d WHERE rn = 1
),
deposits AS (
  SELECT u.user_id, CASE WHEN f.created_ts IS NULL THEN 0.0 ELSE f.amount_eur END AS initial_deposit,
         f.created_ts AS first_deposit_ts
  FROM users u LEFT JOIN first_deposit f ON u.user_id = f.user_id
)"""


def customer_value_cte(interval: int = WINDOW_DAYS, horizon: int = HORIZON_DAYS) -> str:
    return f"""trade_rows AS (
  SELECT trade_id, min(user_id) AS user_id, min(opened_ts) AS opened_ts,
         min(CASE WHEN isnan(commission_eur) THEN NULL ELSE commission_eur END) AS commission_eur
  FROM trades GROUP BY trade_id
),
customer_value AS (
  SELECT u.user_id, coalesce(sum(t.commission_eur), 0.0) AS value
  FROM users u LEFT JOIN trade_rows t
    ON t.user_id = u.user_id
   AND t.opened_ts >= u.signup_ts + INTERVAL {interval} DAY
   AND t.opened_ts < u.signup_ts + INTERVAL {horizon} DAY
  GROUP BY u.user_id
)"""


def value_labels_cte(medium: float = 5.0, high: float = 50.0, horizon: int = HORIZON_DAYS) -> str:
    return f"""value_labels AS (
  SELECT v.user_id, v.value AS reg_label,
         CAST(v.value >= {high} AS INTEGER) AS binaryclass_label,
         CASE WHEN v.value < {medium} THEN 0 WHEN v.value < {high} THEN 1 ELSE 2 END AS multiclass_label,
         u.signup_ts + INTERVAL {horizon} DAY AS time
  FROM customer_value v JOIN users u ON v.user_id = u.user_id
)"""


def secs_sql(start: str, end: str) -> str:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def with_sql(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


# ------------------------------------------------------------------ ingest jobs

def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a clean table into this run's own folder and read it back."""
    path = fresh_work_path(spark, f"warehouse-{name}")
    write_table(df, path)
    return spark.read.parquet(path)


def events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the app event log, write it and its quarantine, return the clean table."""
    clean, quarantine = Inputs(spark, folder).events_ingested
    _written(spark, quarantine, "app_events_quarantine")
    return _written(spark, clean, "app_events_clean")


EVENTS_INGEST_SQL = with_sql(CLEAN_EVENTS_CTE, body="SELECT * FROM clean_events")


def payments_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the payment status feed to current payments and write them."""
    current, quarantine = ingest.payments_ingest(Inputs(spark, folder).payments)
    _written(spark, quarantine, "payments_quarantine")
    return _written(spark, current, "payments_current")


PAYMENTS_INGEST_SQL = """WITH rows AS (
  SELECT DISTINCT payment_id, user_id, created_ts, updated_ts, kind,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency,
         CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END AS amount_eur, method,
         nullif(lower(trim(status)), '') AS status
  FROM payments
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_ts DESC,
    CASE status WHEN 'pending' THEN 0 WHEN 'failed' THEN 1 WHEN 'completed' THEN 2 WHEN 'reversed' THEN 3 ELSE -1 END DESC) AS rn
  FROM rows
),
per_payment AS (
  SELECT payment_id,
         min(updated_ts) FILTER (WHERE status = 'completed') AS completed_ts,
         CAST(count(DISTINCT status) AS INTEGER) AS n_statuses,
         count(DISTINCT user_id) > 1 OR count(DISTINCT kind) > 1 OR count(DISTINCT created_ts) > 1
           OR count(DISTINCT amount) > 1 OR (count(amount) > 0 AND count(amount) < count(*)) AS conflict
  FROM rows GROUP BY payment_id
)
SELECT r.payment_id, r.user_id, r.created_ts, r.kind, r.amount, r.currency, r.amount_eur, r.method,
       r.status, p.completed_ts, p.n_statuses
FROM ranked r JOIN per_payment p ON r.payment_id = p.payment_id
WHERE r.rn = 1 AND NOT p.conflict"""


def payments_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose rows conflict, each with the columns that disagree, as a table of its own."""
    return _written(spark, ingest.payments_quarantine(Inputs(spark, folder).payments), "payments_quarantine")


PAYMENTS_QUARANTINE_SQL = """WITH rows AS (SELECT DISTINCT * FROM payments),
differing AS (
  SELECT payment_id, count(*) AS n_rows, concat_ws(',',
    CASE WHEN count(DISTINCT coalesce(CAST(user_id AS VARCHAR), 'null')) > 1 THEN 'user_id' END,
    CASE WHEN count(DISTINCT coalesce(kind, 'null')) > 1 THEN 'kind' END,
    CASE WHEN count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'null')) > 1 THEN 'amount' END,
    CASE WHEN count(DISTINCT coalesce(CAST(created_ts AS VARCHAR), 'null')) > 1 THEN 'created_ts' END) AS reason
  FROM rows GROUP BY payment_id
)
SELECT payment_id, reason, n_rows FROM differing WHERE reason <> ''"""


def trades_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and clean trades, write them and their quarantine."""
    clean, quarantine = Inputs(spark, folder).trades_ingested
    _written(spark, quarantine, "trades_quarantine")
    return _written(spark, clean, "trades_clean")


TRADES_CLEAN_CTE = """trade_clean_rows AS (
  SELECT DISTINCT trade_id, user_id, instrument_id, opened_ts, closed_ts,
         nullif(lower(trim(direction)), '') AS direction,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
         CASE WHEN isnan(stake_eur) THEN NULL ELSE stake_eur END AS stake_eur, leverage,
         CASE WHEN isnan(commission_eur) THEN NULL ELSE commission_eur END AS commission_eur,
         CASE WHEN isnan(financing_eur) THEN NULL ELSE financing_eur END AS financing_eur,
         CASE WHEN isnan(pnl_eur) THEN NULL ELSE pnl_eur END AS pnl_eur
  FROM trades
),
trade_valid AS (
  SELECT *, count(*) OVER (PARTITION BY trade_id) AS n FROM trade_clean_rows
  WHERE direction IN ('buy', 'sell') AND stake_eur > 0 AND NOT coalesce(closed_ts < opened_ts, false)
),
trades_clean AS (
  SELECT trade_id, user_id, instrument_id, opened_ts, closed_ts, direction, quantity, stake_eur, leverage,
         commission_eur, financing_eur, pnl_eur, closed_ts IS NULL AS is_open
  FROM trade_valid WHERE n = 1
)"""

TRADES_INGEST_SQL = with_sql(TRADES_CLEAN_CTE, body="SELECT * FROM trades_clean")


def accounts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise account codes and write the clean users table."""
    return _written(spark, Inputs(spark, folder).accounts_clean, "accounts_clean")


ACCOUNTS_INGEST_SQL = with_sql(CLEAN_ACCOUNTS_CTE, body="SELECT * FROM accounts_clean")


def index_quotes_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the hourly volatility index and write the series."""
    return _written(spark, Inputs(spark, folder).quotes, "index_quotes_clean")


INDEX_QUOTES_INGEST_SQL = with_sql(CLEAN_QUOTES_CTE, body="SELECT * FROM quotes_clean")

LABELS_SQL = """SELECT user_id, reg_label, binaryclass_label, multiclass_label, time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY reg_label IS NULL, time DESC NULLS LAST,
    reg_label DESC NULLS LAST, binaryclass_label DESC NULLS LAST, multiclass_label DESC NULLS LAST) AS rn
  FROM user_labels
) l WHERE rn = 1"""

# ------------------------------------------------------------------ entity jobs


def users_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Users who signed up in the range, with their signup-week cohort."""
    return users.users_in_range(Inputs(spark, folder).accounts, R.start, R.end)


USERS_IN_RANGE_SQL = with_sql(users_cte(R.start, R.end), body="SELECT * FROM users")


def cohort_cap(spark: SparkSession, folder: str) -> DataFrame:
    """At most 3,000 users per cohort by a repeatable pseudo-random rank."""
    u = users.users_in_range(Inputs(spark, folder).accounts, R.start, R.end)
    return users.cohort_cap(u, COHORT_CAP, SEED)


COHORT_CAP_SQL = with_sql(users_cte(R.start, R.end), capped_users_cte(COHORT_CAP, SEED),
                          body="SELECT * FROM capped")


def cohort_index_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and z-scored volatility statistics per week of the range."""
    return cohorts.cohort_index_features(Inputs(spark, folder).quotes, R.start, R.end)


COHORT_INDEX_FEATURES_SQL = with_sql(CLEAN_QUOTES_CTE, cohort_index_cte(R.start, R.end),
                                     body="SELECT * FROM cohort_index")


def cohorts_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Every signup week of the range with its index features."""
    return cohorts.cohorts_entity(spark, Inputs(spark, folder).quotes, R.start, R.end)


COHORTS_ENTITY_SQL = with_sql(CLEAN_QUOTES_CTE, cohorts_cte(R.start, R.end), body="SELECT * FROM cohorts")


def _window_events(inp: Inputs, u: DataFrame) -> DataFrame:
    return behaviour.window_events_with_signup(u, inp.events, WINDOW_DAYS)


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's clean events in their first 21 days."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return behaviour.observation_window(u, inp.events, WINDOW_DAYS)


OBSERVATION_WINDOW_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE,
    body="SELECT event_id, user_id, event_ts, event_type, instrument_id, amount FROM window_events",
)


def daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and active day of the observation window."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return behaviour.daily_transactions(_window_events(inp, u))


DAILY_TRANSACTIONS_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE, DAILY_CTE, body="SELECT * FROM daily"
)


def time_to_event(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from signup to the first KYC, deposit, trade and nudge click."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return users.time_to_event(u, _window_events(inp, u))


TIME_TO_EVENT_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE, TIME_TO_EVENT_CTE,
    body="SELECT * FROM time_to",
)


def initial_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first completed deposit in euros."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return users.initial_deposit(u, inp.payments)


INITIAL_DEPOSIT_SQL = with_sql(users_cte(R.start, R.end), DEPOSITS_CTE, body="SELECT * FROM deposits")


def build_users_entity(inp: Inputs, start: str, end: str, cap: int | None, seed: int = SEED,
                       moments: cohorts.Moments | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(users entity, cohorts entity, daily rows) for a signup range."""
    from whalewatch.plans.features import build_entities

    ents = build_entities(inp.spark, inp.accounts, inp.accounts_clean, inp.events_near(start, end), inp.payments,
                          inp.quotes, start, end, cap, seed, moments)
    return ents.users, ents.cohorts, ents.daily


def merge_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """One users row joining details, deposit, time-to-event and cohort features."""
    return build_users_entity(Inputs(spark, folder), R.start, R.end, None)[0]


MERGED_USERS_CTE = """merged AS (
  SELECT u.user_id, u.cohort_id, u.signup_ts, a.platform, a.country, a.segment, a.birth_year,
         d.initial_deposit,
         t.secs_to_kyc, t.secs_to_deposit, t.secs_to_trade, t.secs_to_nudge_click,
         c.raw_mean, c.raw_std, c.z_mean, c.z_std
  FROM users u
  LEFT JOIN accounts_clean a ON u.user_id = a.user_id
  LEFT JOIN deposits d ON u.user_id = d.user_id
  LEFT JOIN time_to t ON u.user_id = t.user_id
  LEFT JOIN cohorts c ON u.cohort_id = c.cohort_id
)"""


def merged_users_sql_ctes(start: str, end: str, cap: int | None = None, seed: int = SEED) -> list[str]:
    """CTEs ending in ``merged``: the users entity for a range (capped if asked)."""
    ctes = [CLEAN_EVENTS_CTE, CLEAN_ACCOUNTS_CTE, CLEAN_QUOTES_CTE, cohorts_cte(start, end)]
    if cap is None:
        ctes.append(users_cte(start, end))
    else:
        ctes += [users_cte(start, end, "users_all"), capped_users_cte(cap, seed, "users_all", "users")]
    return ctes + [WINDOW_EVENTS_CTE, TIME_TO_EVENT_CTE, DEPOSITS_CTE, MERGED_USERS_CTE]


MERGE_USER_FEATURES_SQL = with_sql(*merged_users_sql_ctes(R.start, R.end), body="SELECT * FROM merged")


def users_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The users entity for the range, capped at 3,000 users per cohort."""
    return build_users_entity(Inputs(spark, folder), R.start, R.end, COHORT_CAP)[0]


USERS_ENTITY_SQL = with_sql(*merged_users_sql_ctes(R.start, R.end, COHORT_CAP), body="SELECT * FROM merged")


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Commission earned on each user's trades from day 21 to day 180."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return value.customer_value(u, inp.raw.trades)


CUSTOMER_VALUE_SQL = with_sql(users_cte(R.start, R.end), customer_value_cte(), body="SELECT * FROM customer_value")


def value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Regression value, whale flag and low/medium/high class per user."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return value.value_labels(u, value.customer_value(u, inp.raw.trades))


VALUE_LABELS_SQL = with_sql(users_cte(R.start, R.end), customer_value_cte(), value_labels_cte(),
                            body="SELECT * FROM value_labels")


def value_quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value quantiles at 1/3, 2/3 and 0.8."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return value.value_quantile_thresholds(value.customer_value(u, inp.raw.trades))


def cohort_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort: users, whales, whale share, mean deposit and mean value."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    labels = value.value_labels(u, value.customer_value(u, inp.raw.trades))
    return value.cohort_value_summary(u, users.initial_deposit(u, inp.payments), labels)


COHORT_VALUE_SUMMARY_SQL = with_sql(
    users_cte(R.start, R.end), DEPOSITS_CTE, customer_value_cte(), value_labels_cte(),
    body="""SELECT u.cohort_id, count(*) AS n_users,
       count(*) FILTER (WHERE l.binaryclass_label = 1) AS n_whales,
       count(*) FILTER (WHERE l.binaryclass_label = 1) / count(*) AS whale_share,
       count(*) FILTER (WHERE l.multiclass_label = 1) AS n_medium,
       avg(d.initial_deposit) AS mean_initial_deposit, avg(l.reg_label) AS mean_value
FROM users u LEFT JOIN deposits d ON u.user_id = d.user_id LEFT JOIN value_labels l ON u.user_id = l.user_id
GROUP BY u.cohort_id""",
)

# ------------------------------------------------------------------ feature jobs


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day, ISO week, month, weekday and weekend flag of each clean event."""
    return features.calendar_parts(Inputs(spark, folder).events)


CALENDAR_PARTS_SQL = with_sql(CLEAN_EVENTS_CTE, body="""SELECT event_id, CAST(day(event_ts) AS INTEGER) AS day,
       CAST(week(event_ts) AS INTEGER) AS week, CAST(month(event_ts) AS INTEGER) AS month,
       CAST(isodow(event_ts) - 1 AS INTEGER) AS weekday, isodow(event_ts) >= 6 AS weekend
FROM clean_events""")


def _daily_for_range(inp: Inputs):
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return u, behaviour.daily_transactions(_window_events(inp, u))


def user_daily_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The eight aggregation primitives over each user's daily rows."""
    u, daily = _daily_for_range(Inputs(spark, folder))
    return features.user_daily_aggregates(u, daily)


USER_DAILY_AGGREGATES_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE, DAILY_CTE,
    body="""SELECT u.user_id, coalesce(sum(d.amount), 0.0) AS sum_amount, stddev_pop(d.amount) AS std_amount,
       max(d.amount) AS max_amount, min(d.amount) AS min_amount, avg(d.amount) AS mean_amount,
       count(d.user_id) AS count_days,
       avg(CAST(coalesce(d.traded, false) AS INTEGER)) FILTER (WHERE d.user_id IS NOT NULL) AS pct_traded,
       count(DISTINCT isodow(d.date)) AS nunique_weekday
FROM users u LEFT JOIN daily d ON u.user_id = d.user_id GROUP BY u.user_id""",
)


def agg_of_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Share of weekend days and distinct calendar parts of each user's daily rows."""
    u, daily = _daily_for_range(Inputs(spark, folder))
    return features.agg_of_transform(u, daily)


AGG_OF_TRANSFORM_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE, DAILY_CTE,
    body="""SELECT u.user_id, avg(CAST(isodow(d.date) >= 6 AS INTEGER)) AS pct_weekend,
       count(DISTINCT day(d.date)) AS nunique_day, count(DISTINCT week(d.date)) AS nunique_week,
       count(DISTINCT month(d.date)) AS nunique_month, count(DISTINCT isodow(d.date)) AS nunique_weekday
FROM users u LEFT JOIN daily d ON u.user_id = d.user_id GROUP BY u.user_id""",
)


def direct_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort statistics and cohort start month copied onto each user."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return features.direct_features(u, cohorts.cohorts_entity(spark, inp.quotes, R.start, R.end))


DIRECT_FEATURES_SQL = with_sql(
    CLEAN_QUOTES_CTE, cohorts_cte(R.start, R.end), users_cte(R.start, R.end),
    body="""SELECT u.user_id, c.raw_mean AS cohort_raw_mean, c.raw_std AS cohort_raw_std,
       c.z_mean AS cohort_z_mean, c.z_std AS cohort_z_std, CAST(month(c.cohort_start) AS INTEGER) AS cohort_month
FROM users u LEFT JOIN cohorts c ON u.cohort_id = c.cohort_id""",
)


def stacked_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort aggregates of users and their daily rows, handed back to users."""
    inp = Inputs(spark, folder)
    ue, _, daily = build_users_entity(inp, R.start, R.end, COHORT_CAP)
    return features.stacked_features(ue, daily)


STACKED_FEATURES_SQL = with_sql(
    *merged_users_sql_ctes(R.start, R.end, COHORT_CAP), DAILY_CTE,
    body="""SELECT m.user_id, m.cohort_id, c.cohort_count_users, c.cohort_mean_initial_deposit,
       c.cohort_sum_amount, c.cohort_mean_user_amount
FROM merged m JOIN (
  SELECT cohort_id, count(*) AS cohort_count_users, avg(initial_deposit) AS cohort_mean_initial_deposit,
         coalesce(sum(amt), 0.0) AS cohort_sum_amount, avg(coalesce(amt, 0.0)) AS cohort_mean_user_amount
  FROM merged mm LEFT JOIN (SELECT user_id, sum(amount) AS amt FROM daily GROUP BY user_id) p
    ON mm.user_id = p.user_id
  GROUP BY cohort_id
) c ON m.cohort_id = c.cohort_id""",
)


def first_three_weeks_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregation primitives over each user's trades in the first 21 days."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return behaviour.first_three_weeks_trades(u, inp.trades, inp.instruments)


FIRST_THREE_WEEKS_TRADES_SQL = with_sql(
    TRADES_CLEAN_CTE, users_cte(R.start, R.end),
    body=f"""SELECT u.user_id, count(t.trade_id) AS n_trades, coalesce(sum(t.stake_eur), 0.0) AS sum_stake,
       stddev_pop(t.stake_eur) AS std_stake, max(t.stake_eur) AS max_stake, min(t.stake_eur) AS min_stake,
       avg(t.stake_eur) AS mean_stake,
       avg(CAST(t.direction = 'buy' AS INTEGER)) AS pct_buy,
       count(DISTINCT t.instrument_id) AS nunique_instruments,
       count(DISTINCT i.asset_class) AS nunique_asset_classes,
       coalesce(sum(t.commission_eur), 0.0) AS commission_eur
FROM users u
LEFT JOIN trades_clean t ON t.user_id = u.user_id AND t.opened_ts >= u.signup_ts
     AND t.opened_ts < u.signup_ts + INTERVAL {WINDOW_DAYS} DAY
LEFT JOIN instruments i ON t.instrument_id = i.instrument_id
GROUP BY u.user_id""",
)


def late_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, window events that arrived only after the window closed."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end)
    return behaviour.late_window_events(u, _window_events(inp, u))


LATE_WINDOW_EVENTS_SQL = with_sql(
    CLEAN_EVENTS_CTE, users_cte(R.start, R.end), WINDOW_EVENTS_CTE,
    body=f"""SELECT u.user_id, count(w.event_id) AS n_window_events,
       count(w.event_id) FILTER (WHERE w.ingest_ts >= w.signup_ts + INTERVAL {WINDOW_DAYS} DAY) AS n_late,
       max({secs_sql('w.event_ts', 'w.ingest_ts')}) AS max_lag_seconds,
       CASE WHEN count(w.event_id) > 0 THEN
         (count(w.event_id) FILTER (WHERE w.ingest_ts >= w.signup_ts + INTERVAL {WINDOW_DAYS} DAY)) / count(w.event_id)
       END AS late_share
FROM users u LEFT JOIN window_events w ON u.user_id = w.user_id GROUP BY u.user_id""",
)


def approx_num_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct instruments each user viewed or traded."""
    return behaviour.approx_num_unique(Inputs(spark, folder).events)


def entity_set_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Null keys, repeated keys and orphan references across the raw tables."""
    from whalewatch.operators.integrity import Reference, entity_set_integrity as check

    t = Inputs(spark, folder).raw
    tables = {n: t[n] for n in ("accounts", "app_events", "payments", "trades", "user_labels", "instruments")}
    keys = {"accounts": "user_id", "app_events": "event_id", "payments": "payment_id",
            "trades": "trade_id", "instruments": "instrument_id"}
    refs = [Reference(n, "user_id", "accounts", "user_id")
            for n in ("app_events", "payments", "trades", "user_labels")]
    refs += [Reference(n, "instrument_id", "instruments", "instrument_id") for n in ("app_events", "trades")]
    return check(tables, keys, refs)


def _key_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS entity, '{key}' AS "column", 'null_key' AS "check",
  CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS bad_rows, CAST(count(*) AS BIGINT) AS total_rows FROM {table}
UNION ALL
SELECT '{table}', '{key}', 'duplicate_key',
  CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT), CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key}) g"""


def _orphan_sql(table: str, col: str, parent: str, key: str) -> str:
    return f"""SELECT '{table}', '{col}', 'orphan',
  CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{col})) AS BIGINT),
  CAST(count(*) AS BIGINT) FROM {table} c"""


ENTITY_SET_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [_key_sql(t, k) for t, k in (("accounts", "user_id"), ("app_events", "event_id"), ("payments", "payment_id"),
                                 ("trades", "trade_id"), ("instruments", "instrument_id"))]
    + [_orphan_sql(t, "user_id", "accounts", "user_id") for t in ("app_events", "payments", "trades", "user_labels")]
    + [_orphan_sql(t, "instrument_id", "instruments", "instrument_id") for t in ("app_events", "trades")]
)

# Caller-given SQL of the extract job: monthly signups and their first-window
# activity per platform, written in SQL both Spark and DuckDB accept.
EXTRACT_EXAMPLE_SQL = """SELECT lower(trim(a.platform)) AS platform, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(count(e.user_id) AS BIGINT) AS n_active
FROM accounts a
LEFT JOIN (SELECT DISTINCT user_id FROM app_events WHERE lower(trim(event_type)) = 'trade_open') e
  ON a.user_id = e.user_id
GROUP BY lower(trim(a.platform))"""

SQL_EXTRACT_SQL = EXTRACT_EXAMPLE_SQL


def sql_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Caller-given SQL over the registered raw tables."""
    from whalewatch.sources.extract import sql_extract as run

    return run(spark, folder, EXTRACT_EXAMPLE_SQL)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each scored user on the score's report date."""
    from whalewatch.operators import history

    inp = Inputs(spark, folder)
    signups = inp.accounts.groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    return history.point_in_time_features(inp.published_scores, signups, inp.events, inp.trades, inp.payments)


POINT_IN_TIME_FEATURES_SQL = with_sql(
    CLEAN_EVENTS_CTE, TRADES_CLEAN_CTE,
    f"""asked AS (
  SELECT DISTINCT s.user_id, s.report_date, a.signup_ts, a.signup_ts + INTERVAL {WINDOW_DAYS} DAY AS closes
  FROM published_scores s JOIN (SELECT user_id, min(signup_ts) AS signup_ts FROM accounts GROUP BY user_id) a ON s.user_id = a.user_id
)""",
    """seen AS (
  SELECT q.user_id, q.report_date, count(*) FILTER (WHERE e.ingest_ts < q.report_date) AS n_events,
         count(*) FILTER (WHERE NOT coalesce(e.ingest_ts < q.report_date, false)) AS n_later_events
  FROM asked q JOIN clean_events e ON e.user_id = q.user_id AND e.event_ts >= q.signup_ts AND e.event_ts < q.closes
  GROUP BY q.user_id, q.report_date
)""",
    """opened AS (
  SELECT q.user_id, q.report_date, count(*) AS n_trades, sum(t.stake_eur) AS sum_stake
  FROM asked q JOIN trades_clean t ON t.user_id = q.user_id AND t.opened_ts >= q.signup_ts AND t.opened_ts < q.closes
    AND t.opened_ts < q.report_date
  GROUP BY q.user_id, q.report_date
)""",
    """paid AS (
  SELECT user_id, report_date, amount FROM (
    SELECT q.user_id, q.report_date, CASE WHEN isnan(p.amount_eur) THEN NULL ELSE p.amount_eur END AS amount,
           row_number() OVER (PARTITION BY q.user_id, q.report_date ORDER BY p.created_ts, p.payment_id,
             CASE WHEN isnan(p.amount_eur) THEN NULL ELSE p.amount_eur END NULLS LAST) AS rn
    FROM asked q JOIN payments p ON p.user_id = q.user_id AND p.updated_ts < q.closes AND p.updated_ts < q.report_date
    WHERE lower(trim(p.kind)) = 'deposit' AND lower(trim(p.status)) = 'completed'
  ) r WHERE rn = 1
)""",
    body="""SELECT q.user_id, q.report_date, q.closes <= q.report_date AS window_closed,
       coalesce(s.n_events, 0) AS n_events, coalesce(s.n_later_events, 0) AS n_later_events,
       coalesce(o.n_trades, 0) AS n_trades, coalesce(o.sum_stake, 0) AS sum_stake,
       CASE WHEN p.user_id IS NULL THEN 0 ELSE p.amount END AS initial_deposit
FROM asked q LEFT JOIN seen s ON q.user_id = s.user_id AND q.report_date = s.report_date
LEFT JOIN opened o ON q.user_id = o.user_id AND q.report_date = o.report_date
LEFT JOIN paid p ON q.user_id = p.user_id AND q.report_date = p.report_date""",
)
