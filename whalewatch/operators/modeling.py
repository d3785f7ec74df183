"""Labels, splits and random forests on MLlib.

Forests are fitted by MLlib's distributed tree learner; feature vectors are
assembled only at the model, so every other step works on named columns and
keeps the user key. Randomness comes from key hashes, so splits and folds
do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import (
    BINARY, MAX_DEPTH, MULTICLASS, N_TREES, REGRESSION, SEED, TEST_SHARE, check_problem_type,
)
from whalewatch.functions.hashing import key_uniform

LABEL_COLUMNS = ("reg_label", "binaryclass_label", "multiclass_label", "time")
TARGET_OF = {BINARY: "binaryclass_label", MULTICLASS: "multiclass_label", REGRESSION: "reg_label"}
N_CLASSES = {BINARY: 2, MULTICLASS: 3}


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "user_id") -> DataFrame:
    """Inner join of feature rows and one label row per user."""
    return features.join(labels.select(key, *LABEL_COLUMNS), key, "inner")


def as_labels(flags: DataFrame, key: str = "user_id") -> DataFrame:
    """Any 0/1 ``label`` by user in the layout of the label file, so that the same jobs can learn it."""
    return flags.select(key, F.col("label").cast("double").alias("reg_label"), F.col("label").alias("binaryclass_label"),
                        F.col("label").alias("multiclass_label"), F.lit(None).cast("timestamp_ntz").alias("time"))


def select_target(labelled: DataFrame, problem_type: str, truncate_label: bool = False,
                  key: str = "user_id") -> DataFrame:
    """Keep one label as ``label`` (null as 0) and drop the others and the label time."""
    check_problem_type(problem_type)
    y = F.coalesce(F.col(TARGET_OF[problem_type]).cast("double"), F.lit(0.0))
    if problem_type == REGRESSION and truncate_label:
        y = F.when(y < 0, F.ceil(y)).otherwise(F.floor(y)).cast("double")
    feats = [c for c in labelled.columns if c not in (key, *LABEL_COLUMNS)]
    return labelled.select(key, *feats, y.alias("label"))


def train_test_split(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
                     key: str = "user_id") -> DataFrame:
    """Adds ``part``: 'test' when the key's hash draw is below ``test_share``."""
    u = key_uniform(key, seed, "split")
    return df.withColumn("part", F.when(u < F.lit(test_share), "test").otherwise("train"))


def _with_class_count(df: DataFrame, n_classes: int) -> DataFrame:
    """Declare the class count on the label, so a class missing from the
    training rows still gets its place in the probability vector."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": "label"}}
    return df.withColumn("label", F.col("label").alias("label", metadata=meta))


def forest(problem_type: str, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
           weight_col: str | None = None, bootstrap: bool = True):
    check_problem_type(problem_type)
    # More memory per pass lets each pass over the data grow more nodes;
    # cached node ids spare re-walking the trees for every row at depth.
    args = dict(featuresCol="features", labelCol="label", numTrees=n_trees, maxDepth=max_depth,
                seed=seed, bootstrap=bootstrap, maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)
    if weight_col:
        args["weightCol"] = weight_col
    if problem_type == REGRESSION:
        return RandomForestRegressor(featureSubsetStrategy="all", **args)
    # named, as a forest of one tree would otherwise search all features at each split
    return RandomForestClassifier(featureSubsetStrategy="sqrt", **args)


def fit_forest(train: DataFrame, feature_columns: list[str], problem_type: str,
               n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
               weight_col: str | None = None, bootstrap: bool = True) -> PipelineModel:
    """Assemble the named columns in order and fit a seeded forest.

    Raises ``ValueError`` for an unknown problem type or classification
    labels with a single class.
    """
    check_problem_type(problem_type)
    if problem_type != REGRESSION:
        classes = [r[0] for r in train.select("label").distinct().limit(2).collect()]
        if len(classes) < 2:
            raise ValueError(f"training labels have one class only ({classes}); cannot fit a classifier")
        train = _with_class_count(train, N_CLASSES[problem_type])
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, forest(problem_type, n_trees, max_depth, seed, weight_col, bootstrap)])
    return model.fit(train)


def predict(model: PipelineModel, df: DataFrame, problem_type: str, key: str = "user_id",
            keep=("label",)) -> DataFrame:
    """Scores by key: ``prob`` and ``class_prediction`` for classes, ``prediction`` for values.

    For classification ``prob`` is the probability of class 1 in the binary
    case and of the predicted class otherwise; the predicted class is the
    most probable, ties to the lower class.
    """
    out = model.transform(df)
    kept = [c for c in keep if c in df.columns]
    if problem_type == REGRESSION:
        return out.select(key, *kept, F.col("prediction").cast("double").alias("prediction"))
    p = vector_to_array("probability")
    cls = F.col("prediction").cast("int")
    if problem_type == BINARY:
        prob = p[1]
    else:
        prob = F.element_at(p, cls + 1)
    return out.select(key, *kept, prob.cast("double").alias("prob"), cls.alias("class_prediction"))


def importances(model: PipelineModel) -> list[float]:
    """Feature importances of the fitted forest, in assembler order (they sum to 1)."""
    return [float(x) for x in model.stages[-1].featureImportances.toArray()]


def top_features(model: PipelineModel, names: list[str], n: int = 10) -> list[tuple[int, str, float, int]]:
    """(rank, name, importance, position) of the n most important features.

    Ties keep the feature order. Importances come from the fitted model, a
    vector as long as the feature list.
    """
    imp = importances(model)
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))[:n]
    return [(r + 1, names[i], imp[i], i) for r, i in enumerate(order)]


# How many rows a task of a forest's fit works on at most.
ROWS_PER_TASK = 200_000


def in_fixed_order(rows: DataFrame, at_most: int, *order: str) -> DataFrame:
    """The rows dealt by the first column of ``order`` to one part per ROWS_PER_TASK, and sorted in each.

    Forests draw their samples in row order, so the order must follow from the data
    alone. ``at_most`` bounds the number of rows, so that it need not be counted.
    Each part sends statistics of every tree node, feature and bin to the others,
    however few rows it has, so a fit wants few parts.
    """
    parts = max(1, -(-at_most // ROWS_PER_TASK))
    return rows.repartition(parts, order[0]).sortWithinPartitions(*order)


# ---------------------------------------------------------------- cross-validation

def assign_folds(df: DataFrame, k: int = 5, seed: int = SEED, stratify: bool = True,
                 key: str = "user_id", n_buckets: int = 1024) -> DataFrame:
    """Deal users to folds 0..k-1 in turn, ordered by a key hash (within each class).

    The deal needs each user's global rank in hash order. A single ordered
    window would put every user in one task, so users are split into hash
    ranges (the hash is uniform, so ranges are even), ranked inside each
    range, and offset by the counts of the ranges before it, a table of at
    most ``n_buckets`` rows per class.
    """
    from pyspark.sql import Window

    from whalewatch.functions.hashing import key_hash

    strata = ["label"] if stratify else []
    h = key_hash(key, seed, "fold")
    slim = df.select(key, "label", h.alias("_h"))
    slim = slim.withColumn("_b", F.floor(F.col("_h") / F.lit(2 ** 32 / n_buckets)).cast("int"))
    counts = slim.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    ranked = slim.withColumn("_r", F.row_number().over(inside)).join(F.broadcast(offsets), [*strata, "_b"])
    folds = ranked.select(key, ((F.col("_r") + F.col("_off") - 1) % k).cast("int").alias("fold"))
    return df.join(folds, key, "inner")


def _fold_metrics(pred: DataFrame, problem_type: str) -> dict:
    if problem_type == REGRESSION:
        r = pred.agg(
            F.avg("label").alias("m"),
            F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        sst = pred.agg(F.sum((F.col("label") - F.lit(r["m"])) ** 2).alias("sst")).first()["sst"]
        r2 = 1.0 - r["sse"] / sst if sst else 0.0
        return {"r2": r2, "rmse": (r["sse"] / r["n"]) ** 0.5 if r["n"] else 0.0}
    hit = (F.col("prob") > 0.5).cast("int") if problem_type == BINARY else F.col("class_prediction")
    r = pred.agg(
        F.avg((hit == F.col("label").cast("int")).cast("double")).alias("acc"),
        F.count_if((hit == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((hit == 1) & (F.col("label") != 1)).alias("fp"),
        F.count_if((hit != 1) & (F.col("label") == 1)).alias("fn"),
    ).first()
    tp, fp, fn = r["tp"], r["fp"], r["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"accuracy": r["acc"] or 0.0, "f1": f1, "precision": precision, "recall": recall}


def cross_validate(rows: DataFrame, feature_columns: list[str], problem_type: str, k: int = 5,
                   n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
                   parallelism: int = 5) -> DataFrame:
    """Mean and population deviation of fold metrics over ``k`` seeded fits.

    Folds are stratified by class for classification. One fit per fold is
    shared by all metrics of that fold.
    """
    from concurrent.futures import ThreadPoolExecutor

    check_problem_type(problem_type)
    folded = assign_folds(rows, k, seed, stratify=problem_type != REGRESSION)
    folded = in_fixed_order(folded, rows.count(), "user_id").cache()

    def one(i: int) -> dict:
        model = fit_forest(folded.where(F.col("fold") != i), feature_columns, problem_type,
                           n_trees, max_depth, seed)
        return _fold_metrics(predict(model, folded.where(F.col("fold") == i), problem_type), problem_type)

    # The fold fits are independent Spark jobs; running them side by side
    # keeps the cluster busy while each fit waits on its small stages.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        per_fold = list(pool.map(one, range(k)))
    folded.unpersist()
    out = []
    for metric in per_fold[0]:
        vals = [m[metric] for m in per_fold]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        out.append((metric, float(mean), float(std)))
    return rows.sparkSession.createDataFrame(out, "metric string, mean double, std double")


# ---------------------------------------------------------------- out of bag

# Poisson(1) cumulative probabilities for k = 0..9, the bootstrap weight law.
POISSON1_CDF = (0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015,
                0.99940582, 0.99991676, 0.99998975, 0.99999887, 0.99999989)


def bootstrap_weight(key: str, seed: int, tree: int) -> "F.Column":
    """A Poisson(1) draw per key and tree: how often a bootstrap sample holds the key."""
    from whalewatch.functions.hashing import key_uniform

    u = key_uniform(key, seed, f"bag{tree}")
    w = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        w = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w.cast("double")


def oob_score(train: DataFrame, feature_columns: list[str], problem_type: str, n_trees: int = N_TREES,
              max_depth: int = MAX_DEPTH, seed: int = SEED, key: str = "user_id", parallelism: int = 8) -> DataFrame:
    """Out-of-bag accuracy (classification) or R² (regression) of a bagged forest.

    Each tree fits a seeded bootstrap sample given as Poisson weights; a user
    is scored only by the trees whose sample left it out, by majority class
    or mean. Trees are fitted as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce

    check_problem_type(problem_type)
    base = train.select(key, "label", *feature_columns).cache()

    def one(b: int) -> DataFrame:
        weighted = base.withColumn("_w", bootstrap_weight(key, seed, b))
        if problem_type != REGRESSION:
            classes = [r[0] for r in weighted.where(F.col("_w") > 0).select("label").distinct().limit(2).collect()]
            if len(classes) == 1:  # a tree grown on one class always votes for it
                return weighted.where(F.col("_w") == 0).select(key, "label", F.lit(classes[0]).alias("vote"), F.lit(b).alias("tree"))
        model = fit_forest(weighted.where(F.col("_w") > 0), feature_columns, problem_type, 1, max_depth,
                           seed + b, weight_col="_w", bootstrap=False)
        out = weighted.where(F.col("_w") == 0)
        p = predict(model, out, problem_type)
        col = F.col("prediction") if problem_type == REGRESSION else F.col("class_prediction").cast("double")
        return p.select(key, "label", col.alias("vote"), F.lit(b).alias("tree"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        votes = list(pool.map(one, range(n_trees)))
    allv = reduce(DataFrame.unionByName, votes)
    if problem_type == REGRESSION:
        per = allv.groupBy(key, "label").agg(F.avg("vote").alias("pred"))
        m = per.agg(F.avg("label")).first()[0]
        r = per.agg(F.sum((F.col("label") - F.col("pred")) ** 2).alias("sse"),
                    F.sum((F.col("label") - F.lit(m)) ** 2).alias("sst"), F.count(F.lit(1)).alias("n")).first()
        val = (1.0 - r["sse"] / r["sst"]) if r["sst"] else None
        metric, n = "r2", r["n"]
    else:
        counts = allv.groupBy(key, "label", "vote").agg(F.count(F.lit(1)).alias("c"))
        per = counts.groupBy(key, "label").agg(
            F.min_by("vote", F.struct((-F.col("c")).alias("nc"), F.col("vote"))).alias("pred"))
        r = per.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc"),
                    F.count(F.lit(1)).alias("n")).first()
        val, metric, n = r["acc"], "accuracy", r["n"]
    base.unpersist()
    return train.sparkSession.createDataFrame([(metric, val, int(n or 0))], "metric string, value double, n_scored bigint")
