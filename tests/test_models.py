import pytest
from pyspark.sql import functions as F

from whalewatch.config import BINARY, MULTICLASS, REGRESSION
from whalewatch.operators import evaluation as ev
from whalewatch.operators import modeling


def planted(spark, n=600):
    # Made-up users: the label follows x closely; y is noise.
    df = spark.range(n).select(
        F.col("id").alias("user_id"),
        (F.col("id") % 97).cast("double").alias("x"),
        ((F.col("id") * 7919) % 13).cast("double").alias("y"),
    )
    return df.withColumn("label", (F.col("x") > 70).cast("double"))


def test_planted_signal_ranks_first_and_scores_well(spark):
    df = modeling.train_test_split(planted(spark), seed=1)
    train, test = df.where("part = 'train'"), df.where("part = 'test'")
    model = modeling.fit_forest(train, ["x", "y"], BINARY, n_trees=20, max_depth=5, seed=1)
    assert modeling.top_features(model, ["x", "y"], 2)[0][1] == "x"
    pred = modeling.predict(model, test, BINARY)
    pairs = pred.select("user_id", F.col("label").cast("int").alias("label"), F.col("prob").alias("score"))
    assert ev.roc_auc_of(pairs).first().auc > 0.95


def test_one_class_and_unknown_type_raise(spark):
    df = planted(spark).withColumn("label", F.lit(0.0))
    with pytest.raises(ValueError):
        modeling.fit_forest(df, ["x"], BINARY, n_trees=2)
    with pytest.raises(ValueError):
        modeling.fit_forest(df, ["x"], "ranking", n_trees=2)


def test_missing_class_keeps_three_probabilities(spark):
    df = planted(spark).withColumn("label", (F.col("x") > 50).cast("double"))
    model = modeling.fit_forest(df, ["x"], MULTICLASS, n_trees=3)
    out = model.transform(df).select("probability").first()[0]
    assert len(out) == 3


def test_split_and_folds_are_repeatable(spark):
    df = planted(spark, 1000)
    a = {r.user_id: r.part for r in modeling.train_test_split(df, 0).collect()}
    b = {r.user_id: r.part for r in modeling.train_test_split(df.repartition(3), 0).collect()}
    assert a == b and 0.25 < sum(p == "test" for p in a.values()) / 1000 < 0.35
    folds = modeling.assign_folds(df, 5, 0)
    sizes = [r[1] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert max(sizes) - min(sizes) <= 2
    per_class = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in per_class)


def test_select_target_truncates_on_request(spark):
    df = spark.createDataFrame([(1, 0.5, -2.7, 0, 0, None)],
                               "user_id long, x double, reg_label double, binaryclass_label int, multiclass_label int, time timestamp_ntz")
    assert modeling.select_target(df, REGRESSION).first().label == -2.7
    assert modeling.select_target(df, REGRESSION, truncate_label=True).first().label == -2.0
    with pytest.raises(ValueError):
        modeling.select_target(df, "clustering")


def test_cross_validation_and_oob(spark):
    df = planted(spark, 400)
    cv = {r.metric: r for r in modeling.cross_validate(df, ["x", "y"], BINARY, k=3, n_trees=5, max_depth=4).collect()}
    assert set(cv) == {"accuracy", "f1", "precision", "recall"} and cv["accuracy"].mean > 0.9
    oob = modeling.oob_score(df, ["x", "y"], BINARY, n_trees=6, max_depth=4).first()
    assert oob.metric == "accuracy" and oob.value > 0.85 and 0 < oob.n_scored <= 400


def test_rows_to_fit_are_dealt_by_their_number(spark):
    df = planted(spark, 1000)
    large = modeling.in_fixed_order(df, 3 * modeling.ROWS_PER_TASK, "user_id")
    assert large.rdd.getNumPartitions() == 3 and large.count() == 1000
    assert [r.user_id for r in modeling.in_fixed_order(df, 1000, "user_id").collect()] == list(range(1000))


def test_cross_validation_fits_small_data_in_one_part(spark, monkeypatch):
    parts, fit = [], modeling.fit_forest

    def counted(train, *args, **kwargs):
        parts.append(train.rdd.getNumPartitions())
        return fit(train, *args, **kwargs)

    monkeypatch.setattr(modeling, "fit_forest", counted)
    modeling.cross_validate(planted(spark, 400), ["x", "y"], REGRESSION, k=2, n_trees=2, max_depth=2)
    assert parts == [1, 1]
