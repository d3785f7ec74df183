"""Jobs that synthesise features, fit and evaluate forests, explain them,
and score new users with saved artifacts."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.config import (
    BINARY, BINARY_CLASS_NAMES, COHORT_CAP, HORIZON_DAYS, MULTICLASS, MULTICLASS_NAMES, REGRESSION, SEED, WINDOW_DAYS,
)
from whalewatch.operators import explain, modeling, users
from whalewatch.operators.synthesis import encode_expr, encoded_features, fill_expr, fit_vocabularies, Feature
from whalewatch.plans import scoring, training
from whalewatch.plans.features import range_entities
from whalewatch.queries.entities import build_users_entity
from whalewatch.queries.inputs import ALL_SIGNUPS, SCORE_RANGE, TRAIN_RANGE, Inputs
from whalewatch.session import fresh_work_path

R, TR, SR = ALL_SIGNUPS, TRAIN_RANGE, SCORE_RANGE
REPORT_DATE = "2018-12-31"

# ------------------------------------------------------------------ filled user rows

FILLED_COLUMNS = (
    "birth_year", "initial_deposit", "secs_to_kyc", "secs_to_deposit", "secs_to_trade",
    "secs_to_nudge_click", "raw_mean", "raw_std", "z_mean", "z_std",
)


def fill_missing_rows(users_entity: DataFrame) -> DataFrame:
    """Numeric user columns with missing values as 0; other text dropped."""
    types = dict((f.name, f.dataType) for f in users_entity.schema.fields)
    return users_entity.select("user_id", "cohort_id", *[fill_expr(c, types[c]).alias(c) for c in FILLED_COLUMNS])


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The merged users rows with missing numbers filled with 0."""
    return fill_missing_rows(build_users_entity(Inputs(spark, folder), R.start, R.end, None)[0])


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Filled user rows joined to one label row per user."""
    inp = Inputs(spark, folder)
    return modeling.attach_labels(fill_missing(spark, folder), inp.labels)


def select_target(spark: SparkSession, folder: str) -> DataFrame:
    """The whale flag as the label of each labelled user, null as 0."""
    return modeling.select_target(attach_labels(spark, folder), BINARY).select("user_id", "label")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 70/30 split of the labelled users by key hash."""
    return modeling.train_test_split(select_target(spark, folder), SEED).select("user_id", "part")


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot indicators of platform, country and segment."""
    inp = Inputs(spark, folder)
    u = users.users_in_range(inp.accounts, R.start, R.end).join(
        inp.accounts_clean.select("user_id", "platform", "country", "segment"), "user_id", "left")
    cats = [Feature(c, "identity", "users", 0, "categorical", column=c, safe=c)
            for c in ("platform", "country", "segment")]
    vocab = fit_vocabularies(u, cats)
    parts = []
    for f in encoded_features(cats, vocab):
        parts.append(F.struct(F.lit(f.base.safe).alias("column_name"),
                              F.lit(f.value if f.value is not None else "unknown").alias("category"),
                              encode_expr(f, vocab).cast("int").alias("indicator")))
    return u.select("user_id", F.explode(F.array(*parts)).alias("e")).select(
        "user_id", "e.column_name", "e.category", "e.indicator")


# ------------------------------------------------------------------ synthesis


def feature_synthesis(spark: SparkSession, folder: str) -> DataFrame:
    """Every depth-two feature of the training range, encoded and filled."""
    from whalewatch.operators.synthesis import feature_synthesis as dfs

    inp = Inputs(spark, folder)
    return dfs(range_entities(inp, TR.start, TR.end, None).entity_set())[0]


# A fixed, ordered list of features a caller may ask for.
SELECTED = (
    "COUNT(daily_transactions)", "SUM(daily_transactions.n_trades)", "MEAN(daily_transactions.n_logins)",
    "PERCENT_TRUE(daily_transactions.WEEKEND(date))", "initial_deposit", "platform = ios",
    "cohorts.MEAN(users.initial_deposit)", "cohorts.SUM(daily_transactions.amount)", "cohorts.raw_mean",
)


def selected_features(spark: SparkSession, folder: str) -> DataFrame:
    """A given ordered feature list, fitted on training signups, computed on later signups."""
    from whalewatch.operators.synthesis import feature_synthesis as dfs, model_matrix

    inp = Inputs(spark, folder)
    tr = range_entities(inp, TR.start, TR.end, COHORT_CAP)
    _, fs = dfs(tr.entity_set())
    chosen = fs.subset([n for n in SELECTED if n in set(fs.names)])
    sc = range_entities(inp, SR.start, SR.end, None, moments=tr.moments)
    return model_matrix(sc.entity_set(), chosen)


# ------------------------------------------------------------------ fits


@lru_cache(maxsize=8)
def _prepared(spark: SparkSession, folder: str, problem_type: str):
    inp = Inputs(spark, folder)
    return training.prepare(inp, TR.start, TR.end, problem_type, labels=inp.labels, cap=COHORT_CAP, seed=SEED)


def _first_fit(spark, folder, problem_type):
    data = _prepared(spark, folder, problem_type)
    return data, training.fit_on(data, data.feature_set)


def train_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Whale probability of each held-out user from a 50-tree forest."""
    data, model = _first_fit(spark, folder, BINARY)
    p = modeling.predict(model, data.test, BINARY)
    return p.select("user_id", F.col("label").cast("int").alias("label"), "prob",
                    (F.col("prob") > 0.5).cast("int").alias("class_prediction"))


def repeat_deposit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Which held-out users will deposit again after their first three weeks, from what they did in them."""
    inp = Inputs(spark, folder)
    again = users.deposits_again(users.users_in_range(inp.accounts, TR.start, TR.end), inp.payments, WINDOW_DAYS, HORIZON_DAYS)
    data = training.prepare(inp, TR.start, TR.end, BINARY, labels=modeling.as_labels(again), cap=None, seed=SEED)
    p = modeling.predict(training.fit_on(data, data.feature_set), data.test, BINARY)
    return p.select("user_id", F.col("label").cast("int").alias("label"), "prob", (F.col("prob") > 0.5).cast("int").alias("class_prediction"))


def train_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Low, medium or high value class of each held-out user."""
    data, model = _first_fit(spark, folder, MULTICLASS)
    p = modeling.predict(model, data.test, MULTICLASS)
    return p.select("user_id", F.col("label").cast("int").alias("label"), "class_prediction", "prob")


def train_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted customer value of each held-out user."""
    data, model = _first_fit(spark, folder, REGRESSION)
    return modeling.predict(model, data.test, REGRESSION).select("user_id", "label", "prediction")


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important features of the whale forest."""
    data, model = _first_fit(spark, folder, BINARY)
    top = modeling.top_features(model, data.feature_set.names, 10)
    return spark.createDataFrame([(r, n, i) for r, n, i, _ in top], "rank int, feature string, importance double")


def cv_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy, F1, precision and recall of the whale forest."""
    data = _prepared(spark, folder, BINARY)
    return modeling.cross_validate(data.rows, data.feature_set.columns, BINARY)


def cv_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold R² and RMSE of the value forest."""
    data = _prepared(spark, folder, REGRESSION)
    return modeling.cross_validate(data.rows, data.feature_set.columns, REGRESSION)


def oob_score(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-bag accuracy of a bagged whale forest."""
    data = _prepared(spark, folder, BINARY)
    return modeling.oob_score(data.train, data.feature_set.columns, BINARY)


# ------------------------------------------------------------------ training and scoring jobs


@lru_cache(maxsize=8)
def _trained(spark, folder, problem_type):
    """Train once per session, folder and problem type; later jobs load the saved artifacts."""
    inp = Inputs(spark, folder)
    path = fresh_work_path(spark, "artifacts")
    res = training.training_job(inp, TR.start, TR.end, problem_type, labels=inp.labels, artifacts=path)
    return inp, res, path


def training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the whale model on the training range; the 20 kept features."""
    _trained.cache_clear()
    _, res, _ = _trained(spark, folder, BINARY)
    return res.top_frame(spark)


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the training range, then score every later signup and export CSV."""
    inp, _, path = _trained(spark, folder, BINARY)
    return scoring.scoring_job(inp, SR.start, SR.end, path, REPORT_DATE, output_root=fresh_work_path(spark, "exports"))


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Value class of every later signup from the saved multiclass model."""
    inp, _, path = _trained(spark, folder, MULTICLASS)
    model, fs = training.load_artifacts(spark, path)
    p = scoring.score_users(inp, SR.start, SR.end, model, fs)
    names = F.element_at(F.array(*[F.lit(n) for n in MULTICLASS_NAMES]), F.col("class_prediction") + 1)
    return p.select("user_id", "class_prediction", names.alias("class_name"))


def predict_value(spark: SparkSession, folder: str) -> DataFrame:
    """Customer value of every later signup from the saved regression model."""
    inp, _, path = _trained(spark, folder, REGRESSION)
    model, fs = training.load_artifacts(spark, path)
    return scoring.score_users(inp, SR.start, SR.end, model, fs).select("user_id", "prediction")


def model_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the fitted model and of the same model saved and loaded in a new session."""
    inp, res, path = _trained(spark, folder, BINARY)
    before = scoring.score_users(inp, SR.start, SR.end, res.model, res.feature_set)
    fresh = spark.newSession()
    model, fs = training.load_artifacts(fresh, path)
    after = scoring.score_users(Inputs(fresh, folder), SR.start, SR.end, model, fs)
    return before.select("user_id", F.col("prob").alias("score_before")).join(
        after.select("user_id", F.col("prob").alias("score_after")), "user_id", "full")


def features_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Saved kept features recomputed on later signups from their definitions alone."""
    from whalewatch.operators.synthesis import model_matrix

    inp, _, path = _trained(spark, folder, BINARY)
    _, fs = training.load_artifacts(spark, path)
    ents = range_entities(inp, SR.start, SR.end, None, moments=training.saved_moments(fs))
    return model_matrix(ents.entity_set(), fs)


# ------------------------------------------------------------------ explanations


def _filled_training_rows(spark, folder):
    return fill_missing_rows(build_users_entity(Inputs(spark, folder), R.start, R.end, None)[0])


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartile bins of every numeric training column."""
    return explain.feature_bins(_filled_training_rows(spark, folder), list(FILLED_COLUMNS))


def approx_feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile bins with approximate cut points."""
    return explain.approx_feature_bins(_filled_training_rows(spark, folder), list(FILLED_COLUMNS))


def extreme_users(spark: SparkSession, folder: str) -> DataFrame:
    """The five users with the highest and the five with the lowest initial deposit."""
    return explain.extreme_users(_filled_training_rows(spark, folder), "initial_deposit", 10)


def local_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Five weighted conditions explaining the whale model for the extreme users of its leading feature."""
    inp, res, _ = _trained(spark, folder, BINARY)
    data = res.data
    fs = res.feature_set
    lead = fs.columns[0]
    chosen_ids = explain.extreme_users(data.rows, lead, 10).select("user_id").distinct()
    chosen = data.rows.join(chosen_ids, "user_id", "inner")
    return explain.local_explanations(res.model, data.train, chosen, fs.columns, fs.names,
                                      BINARY_CLASS_NAMES, n_samples=5000, seed=SEED)


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The binary training report as (section, metric, value) rows."""
    from whalewatch.plans.report import model_report as report

    inp, res, _ = _trained(spark, folder, BINARY)
    return report(res)


# ------------------------------------------------------------------ reference SQL
# The same results in plain SQL over the raw tables, for the jobs that have one.

def _sql():
    from whalewatch.queries.entities import LABELS_SQL, merged_users_sql_ctes, with_sql

    def num(c, double=False):
        if double:
            return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"
        return f"coalesce({c}, 0) AS {c}"

    doubles = {"initial_deposit", "raw_mean", "raw_std", "z_mean", "z_std"}
    filled = "filled AS (SELECT user_id, cohort_id, " + ", ".join(
        num(c, c in doubles) for c in FILLED_COLUMNS) + " FROM merged)"
    ctes = merged_users_sql_ctes(R.start, R.end) + [filled]
    labels = f"labels AS ({LABELS_SQL})"
    attached = """attached AS (SELECT f.*, l.reg_label, l.binaryclass_label, l.multiclass_label, l.time
  FROM filled f JOIN labels l ON f.user_id = l.user_id)"""
    target = "target AS (SELECT user_id, CAST(coalesce(binaryclass_label, 0) AS DOUBLE) AS label FROM attached)"
    out = {
        "fill_missing": with_sql(*ctes, body="SELECT * FROM filled"),
        "attach_labels": with_sql(*ctes, labels, attached, body="SELECT * FROM attached"),
        "select_target": with_sql(*ctes, labels, attached, target, body="SELECT * FROM target"),
        "train_test_split": with_sql(*ctes, labels, attached, target, body=f"""SELECT user_id,
  CASE WHEN CAST('0x' || substr(md5('{SEED}:split:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.3
       THEN 'test' ELSE 'train' END AS part FROM target"""),
    }
    long = "long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM filled" for c in FILLED_COLUMNS) + ")"
    cuts = """cum AS (
  SELECT feature, v, sum(n) OVER (PARTITION BY feature ORDER BY v) AS c, sum(n) OVER (PARTITION BY feature) AS total
  FROM (SELECT feature, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY feature, v) g
),
cuts AS (
  SELECT feature, min(v) FILTER (WHERE c >= 0.25 * total) AS c25, min(v) FILTER (WHERE c >= 0.5 * total) AS c50,
         min(v) FILTER (WHERE c >= 0.75 * total) AS c75 FROM cum GROUP BY feature
)"""
    out["feature_bins"] = with_sql(*ctes, long, cuts, body="""SELECT feature, bin, count(*) AS n,
  count(*) / max(total) AS share, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
  stddev_pop(v) AS std_value
FROM (SELECT l.feature, l.v, CAST(CASE WHEN l.v <= c.c25 THEN 1 WHEN l.v <= c.c50 THEN 2 WHEN l.v <= c.c75 THEN 3 ELSE 4 END AS INTEGER) AS bin,
             count(*) OVER (PARTITION BY l.feature) AS total
      FROM long l JOIN cuts c ON l.feature = c.feature WHERE l.v IS NOT NULL) b
GROUP BY feature, bin""")
    out["extreme_users"] = with_sql(*ctes, body="""SELECT side, CAST(rk AS INTEGER) AS rank, user_id, value FROM (
  SELECT 'high' AS side, row_number() OVER (ORDER BY initial_deposit DESC, user_id) AS rk, user_id,
         CAST(initial_deposit AS DOUBLE) AS value FROM filled
  UNION ALL
  SELECT 'low', row_number() OVER (ORDER BY initial_deposit, user_id), user_id, CAST(initial_deposit AS DOUBLE) FROM filled
) r WHERE rk <= 5""")
    users_sql = f"""enc_users AS (
  SELECT u.user_id, a.platform, a.country, a.segment FROM users u LEFT JOIN accounts_clean a ON u.user_id = a.user_id
),
enc_long AS (
  SELECT user_id, 'platform' AS column_name, platform AS value FROM enc_users
  UNION ALL SELECT user_id, 'country', country FROM enc_users
  UNION ALL SELECT user_id, 'segment', segment FROM enc_users
),
vocab AS (
  SELECT column_name, value FROM (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
    FROM enc_long WHERE value IS NOT NULL GROUP BY column_name, value
  ) r WHERE rk <= 10
)"""
    from whalewatch.queries.entities import CLEAN_ACCOUNTS_CTE, users_cte

    out["encode_features"] = with_sql(CLEAN_ACCOUNTS_CTE, users_cte(R.start, R.end), users_sql, body="""
SELECT e.user_id, e.column_name, v.value AS category, CAST(coalesce(e.value = v.value, false) AS INTEGER) AS indicator
FROM enc_long e JOIN vocab v ON e.column_name = v.column_name
UNION ALL
SELECT e.user_id, e.column_name, 'unknown',
       CAST(e.value IS NULL OR e.value NOT IN (SELECT value FROM vocab v WHERE v.column_name = e.column_name) AS INTEGER)
FROM enc_long e""")
    return out


REFERENCE_SQL = _sql()
FILL_MISSING_SQL = REFERENCE_SQL["fill_missing"]
ATTACH_LABELS_SQL = REFERENCE_SQL["attach_labels"]
SELECT_TARGET_SQL = REFERENCE_SQL["select_target"]
TRAIN_TEST_SPLIT_SQL = REFERENCE_SQL["train_test_split"]
FEATURE_BINS_SQL = REFERENCE_SQL["feature_bins"]
EXTREME_USERS_SQL = REFERENCE_SQL["extreme_users"]
ENCODE_FEATURES_SQL = REFERENCE_SQL["encode_features"]
