"""Jobs that evaluate the published prediction table against the labels
file, and jobs that maintain that table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.operators import evaluation as ev
from whalewatch.queries.inputs import Inputs
from whalewatch.session import fresh_work_path
from whalewatch.sources import sinks
from whalewatch.sources.schemas import PREDICTION_COLUMNS

SCORED_PAIRS_CTE = """scored AS (
  SELECT user_id, label, score FROM (
    SELECT s.user_id, l.label, s.score,
           row_number() OVER (PARTITION BY s.user_id ORDER BY s.report_date DESC, s.score DESC) AS rn
    FROM (
      SELECT user_id, report_date,
             CASE WHEN prob = 0 AND class_prediction > 0 AND class_prediction < 1
                  THEN class_prediction ELSE prob END AS score
      FROM published_scores WHERE model_type = 'randomforest'
    ) s
    JOIN (SELECT user_id, max(binaryclass_label) AS label FROM user_labels GROUP BY user_id) l
      ON s.user_id = l.user_id
  ) r WHERE rn = 1
)"""


def _with(*ctes, body):
    return "WITH " + ",\n".join(ctes) + "\n" + body


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return ev.scored_pairs(inp.published_scores, inp.raw.user_labels)


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Published scores of labelled users as classes at the strict threshold 0.5."""
    return ev.apply_threshold(pairs(spark, folder), 0.5).select("user_id", "label", "score", "predicted")


PREDICTED_CTE = """predicted AS (
  SELECT user_id, label, score, CAST(score > {t} AS INTEGER) AS predicted FROM scored
)"""

APPLY_THRESHOLD_SQL = _with(SCORED_PAIRS_CTE, PREDICTED_CTE.format(t=0.5), body="SELECT * FROM predicted")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Users by true and predicted class at 0.5, all four cells present."""
    return ev.confusion_matrix(ev.apply_threshold(pairs(spark, folder), 0.5))


def confusion_sql(t: float, extra: str = "") -> str:
    return f"""SELECT {extra}g.label, g.predicted, CAST(count(p.user_id) AS BIGINT) AS n
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, predicted)) g
LEFT JOIN (SELECT user_id, label, CAST(score > {t} AS INTEGER) AS predicted FROM scored) p
  ON g.label = p.label AND g.predicted = p.predicted
GROUP BY g.label, g.predicted"""


CONFUSION_MATRIX_SQL = _with(SCORED_PAIRS_CTE, body=confusion_sql(0.5))


def threshold_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Nudge profit at thresholds 0.1 to 0.9 (revenue 25, cost 5)."""
    return ev.threshold_profit(pairs(spark, folder))


PROFIT_CTE = """profit AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s.label = 1 AND s.score > t.threshold) AS tp,
         count(*) FILTER (WHERE s.label <> 1 AND s.score > t.threshold) AS fp,
         count(*) FILTER (WHERE s.label = 1 AND NOT s.score > t.threshold) AS fn,
         count(*) FILTER (WHERE s.label <> 1 AND NOT s.score > t.threshold) AS tn
  FROM (SELECT i / 10.0 AS threshold FROM range(1, 10) r(i)) t, scored s
  GROUP BY t.threshold
)"""

THRESHOLD_PROFIT_SQL = _with(SCORED_PAIRS_CTE, PROFIT_CTE, body="""SELECT threshold, tp, fp, fn, tn,
       CAST(20 * (tp - fn) - 5 * fp AS DOUBLE) AS profit FROM profit""")


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold of highest nudge profit, 0 when no profit is positive."""
    return ev.best_threshold(ev.threshold_profit(pairs(spark, folder)))


BEST_CTE = """best AS (
  SELECT threshold, profit FROM (
    SELECT threshold, CAST(20 * (tp - fn) - 5 * fp AS DOUBLE) AS profit, 0 AS fb FROM profit
    WHERE 20 * (tp - fn) - 5 * fp > 0
    UNION ALL SELECT 0.0, 0.0, 1
  ) c ORDER BY fb, profit DESC, threshold LIMIT 1
)"""

BEST_THRESHOLD_SQL = _with(SCORED_PAIRS_CTE, PROFIT_CTE, BEST_CTE, body="SELECT * FROM best")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of the whale class at 0.5."""
    return ev.binary_metrics(ev.apply_threshold(pairs(spark, folder), 0.5))


BINARY_METRICS_SQL = _with(SCORED_PAIRS_CTE, PREDICTED_CTE.format(t=0.5), body="""SELECT
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
           / nullif(coalesce(tp / nullif(tp + fp, 0), 0) + coalesce(tp / nullif(tp + fn, 0), 0), 0), 0.0) AS f1,
  CAST(tp + fn AS BIGINT) AS support
FROM (SELECT CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE label <> 1 AND predicted = 1) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE label = 1 AND predicted <> 1) AS DOUBLE) AS fn FROM predicted) c""")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return ev.classification_report(ev.apply_threshold(pairs(spark, folder), 0.5))


CLASSIFICATION_REPORT_SQL = _with(SCORED_PAIRS_CTE, PREDICTED_CTE.format(t=0.5), """per_class AS (
  SELECT CAST(k AS VARCHAR) AS class_name,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         CAST(tp + fn AS BIGINT) AS support
  FROM (SELECT k.k,
               CAST(count(*) FILTER (WHERE p.label = k.k AND p.predicted = k.k) AS DOUBLE) AS tp,
               CAST(count(*) FILTER (WHERE p.label <> k.k AND p.predicted = k.k) AS DOUBLE) AS fp,
               CAST(count(*) FILTER (WHERE p.label = k.k AND p.predicted <> k.k) AS DOUBLE) AS fn
        FROM (VALUES (0), (1)) k(k), predicted p GROUP BY k.k) c
),
rows AS (
  SELECT class_name, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, support FROM per_class
)""", body="""SELECT * FROM rows
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM rows
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), CAST(sum(support) AS BIGINT) FROM rows""")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points at every distinct published score, plus the origin."""
    return ev.roc_curve(pairs(spark, folder))


ROC_CURVE_SQL = _with(SCORED_PAIRS_CTE, body="""SELECT v.threshold,
  (SELECT count(*) FILTER (WHERE label <> 1 AND score >= v.threshold) FROM scored)
    / nullif((SELECT count(*) FILTER (WHERE label <> 1) FROM scored), 0) AS fpr,
  (SELECT count(*) FILTER (WHERE label = 1 AND score >= v.threshold) FROM scored)
    / nullif((SELECT count(*) FILTER (WHERE label = 1) FROM scored), 0) AS tpr
FROM (SELECT DISTINCT score AS threshold FROM scored) v
UNION ALL SELECT NULL, 0.0, 0.0""")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the published scores and of their classes at 0.5."""
    return ev.roc_auc(pairs(spark, folder), 0.5)


def auc_sql(score: str) -> str:
    return f"""(SELECT CASE WHEN sum(CAST(p.label = 1 AS INTEGER)) > 0 AND sum(CAST(p.label <> 1 AS INTEGER)) > 0 THEN
   (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END)
    FROM (SELECT {score} AS s FROM scored WHERE label = 1) a, (SELECT {score} AS s FROM scored WHERE label <> 1) b)
   / (sum(CAST(p.label = 1 AS INTEGER)) * sum(CAST(p.label <> 1 AS INTEGER))) END FROM scored p)"""


ROC_AUC_SQL = _with(SCORED_PAIRS_CTE, body=f"SELECT {auc_sql('score')} AS auc, "
                    f"{auc_sql('CAST(score > 0.5 AS INTEGER)')} AS auc_thresholded")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the published scores from binned score counts."""
    return ev.approx_roc_auc(pairs(spark, folder))


def tuned_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrices at 0.5 and at the profit-optimal threshold."""
    return ev.tuned_confusion_matrix(pairs(spark, folder))


TUNED_CONFUSION_MATRIX_SQL = _with(
    SCORED_PAIRS_CTE, PROFIT_CTE, BEST_CTE,
    body="SELECT * FROM (" + confusion_sql(0.5, "'default' AS stage, 0.5 AS threshold, ") + ") d\nUNION ALL\n"
    + "SELECT * FROM (" + confusion_sql("(SELECT threshold FROM best)",
                                        "'tuned' AS stage, (SELECT threshold FROM best) AS threshold, ") + ") t",
)


def prediction_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of labelled users shaped into the six-column prediction layout."""
    from whalewatch.plans.scoring import prediction_records as shape

    return shape(pairs(spark, folder).select("user_id", "score"), report_date="2019-01-01")


PREDICTION_RECORDS_SQL = _with(SCORED_PAIRS_CTE, body="""SELECT 'clv_prediction' AS topic_type,
  DATE '2019-01-01' AS report_date, 'randomforest' AS model_type, user_id,
  CAST(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS class_prediction, score AS prob FROM scored""")

# ------------------------------------------------------------------ prediction table jobs


def latest_run(published: DataFrame) -> DataFrame:
    """The published rows of the latest report date."""
    last = published.agg(F.max("report_date").alias("d")).first()["d"]
    return published.where(F.col("report_date") == F.lit(last))


LATEST_REPORT_ROWS_SQL = "SELECT * FROM published_scores WHERE report_date = (SELECT max(report_date) FROM published_scores)"


def predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the latest run as headed CSV per signup range and read it back."""
    rows = latest_run(Inputs(spark, folder).published_scores)
    out = sinks.predictions_folder(fresh_work_path(spark, "exports"), "2018-10-01", "2018-10-31")
    sinks.write_predictions_csv(rows, out)
    sinks.write_predictions_csv(rows, out)  # a rerun replaces, never appends
    return sinks.read_predictions_csv(spark, out)


PREDICTIONS_CSV_SQL = LATEST_REPORT_ROWS_SQL


def _table_from_published(spark: SparkSession, folder: str) -> tuple[sinks.PredictionTable, DataFrame]:
    published = Inputs(spark, folder).published_scores
    table = sinks.PredictionTable(spark, fresh_work_path(spark, "predictions"))
    table.replace(published)
    return table, published


def table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the latest run to a copy of the prediction table, by column name."""
    table, published = _table_from_published(spark, folder)
    new = latest_run(published)
    shuffled = new.select(*reversed(PREDICTION_COLUMNS))
    sinks.table_load(table, shuffled, truncate=False)
    return table.read()


TABLE_LOAD_SQL = f"SELECT * FROM published_scores UNION ALL {LATEST_REPORT_ROWS_SQL}"


def published_scores_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the old layout and remove double loads, replacing the table atomically."""
    table, published = _table_from_published(spark, folder)
    table.replace(sinks.cleanup_published_scores(table.read()))
    return table.read()


PUBLISHED_SCORES_CLEANUP_SQL = """SELECT topic_type, report_date, model_type, user_id, class_prediction, prob FROM (
  SELECT *, row_number() OVER (PARTITION BY topic_type, report_date, model_type, user_id
                               ORDER BY prob DESC NULLS LAST, class_prediction DESC NULLS LAST) AS rn
  FROM (
    SELECT DISTINCT topic_type, report_date, model_type, user_id,
      CASE WHEN prob = 0 AND class_prediction > 0 AND class_prediction < 1
           THEN CASE WHEN class_prediction > 0.5 THEN 1.0 ELSE 0.0 END ELSE class_prediction END AS class_prediction,
      CASE WHEN prob = 0 AND class_prediction > 0 AND class_prediction < 1 THEN class_prediction ELSE prob END AS prob
    FROM published_scores
  ) r
) d WHERE rn = 1"""
