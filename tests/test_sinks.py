import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from whalewatch.sources import sinks
from whalewatch.sources.schemas import PREDICTION_COLUMNS, PUBLISHED_SCORES

D = dt.date(2018, 10, 1)


def rows(spark, data):
    return spark.createDataFrame(data, PUBLISHED_SCORES)


def test_load_append_truncate_and_count(spark, tmp_path):
    t = sinks.PredictionTable(spark, str(tmp_path / "pred"))
    a = rows(spark, [("clv_prediction", D, "randomforest", 1, 1.0, 0.9), ("clv_prediction", D, "randomforest", 1, 1.0, 0.9)])
    assert sinks.table_load(t, a) == 2
    b = rows(spark, [("clv_prediction", D, "randomforest", 2, 0.0, None)]).select(*reversed(PREDICTION_COLUMNS))
    assert sinks.table_load(t, b) == 1
    assert t.read().count() == 3
    assert sinks.table_load(t, b, truncate=True) == 1
    assert [r.user_id for r in t.read().collect()] == [2]


def test_upsert_is_idempotent(spark, tmp_path):
    t = sinks.PredictionTable(spark, str(tmp_path / "pred"))
    t.replace(rows(spark, [("clv_prediction", D, "randomforest", 1, 1.0, 0.9),
                           ("clv_prediction", D, "randomforest", 1, 1.0, 0.9),
                           ("clv_prediction", D, "randomforest", 2, 0.0, 0.1)]))
    new = rows(spark, [("clv_prediction", D, "randomforest", 1, 0.0, 0.2), ("clv_prediction", D, "randomforest", 1, 0.0, 0.3)])
    sinks.upsert_predictions(t, new)
    once = sorted(map(tuple, t.read().collect()))
    sinks.upsert_predictions(t, new)
    assert sorted(map(tuple, t.read().collect())) == once
    assert [(r[3], r[5]) for r in once] == [(1, 0.3), (2, 0.1)]


def test_cleanup_repairs_old_layout(spark):
    got = sinks.cleanup_published_scores(rows(spark, [
        ("clv_prediction", D, "randomforest", 1, 0.7, 0.0), ("clv_prediction", D, "randomforest", 1, 0.7, 0.0),
        ("clv_prediction", D, "randomforest", 2, 1.0, 0.0), ("clv_prediction", D, "randomforest", 3, 0.4, 0.0),
    ])).orderBy("user_id").collect()
    assert [(r.user_id, r.class_prediction, r.prob) for r in got] == [(1, 1.0, 0.7), (2, 1.0, 0.0), (3, 0.0, 0.4)]


def test_predictions_csv_round_trip(spark, tmp_path):
    df = rows(spark, [("clv_prediction", D, "randomforest", 1, 1.0, 0.123456789012345),
                      ("clv_prediction", D, "randomforest", 2, 0.0, None)])
    folder = sinks.predictions_folder(str(tmp_path), "2018-10-01", "2018-10-31")
    assert folder.endswith("results2018-10-01-2018-10-31")
    sinks.write_predictions_csv(df, folder)
    sinks.write_predictions_csv(df, folder)
    back = sinks.read_predictions_csv(spark, folder)
    assert back.columns == list(PREDICTION_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.where(F.col("prob").isNull()).count() == 1


def test_clean_table_rerun_replaces(spark, tmp_path):
    df = rows(spark, [("clv_prediction", D, "randomforest", 1, 1.0, 0.9)])
    path = str(tmp_path / "clean")
    sinks.write_table(df, path)
    sinks.write_table(df, path)
    assert spark.read.parquet(path).count() == 1


def test_upsert_starts_a_table(spark, tmp_path):
    t = sinks.PredictionTable(spark, str(tmp_path / "pred"))
    new = rows(spark, [("clv_prediction", D, "randomforest", 1, 1.0, 0.9)])
    assert sinks.upsert_predictions(t, new) == sinks.upsert_predictions(t, new) == 1


def files(root):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).glob("data=*/**/*.parquet")}


def test_appends_and_merges_leave_other_files_alone(spark, tmp_path):
    t = sinks.PredictionTable(spark, str(tmp_path / "pred"))
    month = lambda m, user, prob: ("clv_prediction", dt.date(2018, m, 1), "randomforest", user, 0.0, prob)
    sinks.table_load(t, rows(spark, [month(8, 1, 0.1), month(9, 1, 0.2)]))
    first = files(t.root)
    sinks.table_load(t, rows(spark, [month(9, 2, 0.3), month(10, 1, 0.4)]))
    assert first.items() < files(t.root).items()
    assert sinks.upsert_predictions(t, rows(spark, [month(9, 1, 0.9)])) == 2  # the rows of September
    assert sorted((r.report_date.month, r.user_id, r.prob) for r in t.read().collect()) == [
        (8, 1, 0.1), (9, 1, 0.9), (9, 2, 0.3), (10, 1, 0.4)]
    _, folders = t.current()
    assert sum("2018-09-01" in f for f in folders) == 1 and first.items() < files(t.root).items()


def test_one_of_two_simultaneous_loads_fails(spark, tmp_path):
    t, other = (sinks.PredictionTable(spark, str(tmp_path / "pred")) for _ in range(2))
    row = lambda user: rows(spark, [("clv_prediction", D, "randomforest", user, 0.0, 0.5)])
    t.replace(row(1))
    seen = other.current()
    other.current = lambda: seen  # the other writer read the table before the next load
    t.append(row(2))
    with pytest.raises(sinks.ConcurrentCommit):
        other.append(row(3))
    assert sorted(r.user_id for r in t.read().collect()) == [1, 2]


def test_empty_table_and_load(spark, tmp_path):
    t = sinks.PredictionTable(spark, str(tmp_path / "pred"))
    assert not t.exists() and t.replace(rows(spark, [])) == 0
    assert t.exists() and t.read().count() == 0
