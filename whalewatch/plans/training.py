"""The training job.

For a signup range: build the entities (users capped per cohort), derive
labels, synthesise every feature up to depth two, encode and fill them, fit
a forest on a seeded 70/30 split, keep the most important features, refit
on those and save the model with the feature definitions, their frozen
vocabularies and the index moments.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.config import (
    BINARY, COHORT_CAP, HIGH_VALUE, HORIZON_DAYS, MAX_DEPTH, MEDIUM_VALUE, N_FEATURES, N_TREES, SEED,
    TEST_SHARE, WINDOW_DAYS, check_problem_type,
)
from whalewatch.operators import modeling, users, value
from whalewatch.operators.cohorts import Moments
from whalewatch.operators.synthesis import FeatureSet, feature_synthesis
from whalewatch.plans.features import RangeEntities, UserHistory, range_entities
from whalewatch.session import cut_lineage
from whalewatch.sources.catalog import Sources


@dataclass
class TrainingData:
    """Labelled, filled feature rows of a range with their split part."""

    rows: DataFrame           # user_id, features..., label, part
    feature_set: FeatureSet   # every synthesised feature
    entities: RangeEntities
    problem_type: str

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("part") == "test")


@dataclass
class TrainingResult:
    top: list[tuple[int, str, float, int]]   # rank, feature, importance, position
    model: PipelineModel                     # refitted on the kept features
    feature_set: FeatureSet                  # kept features
    first_model: PipelineModel               # fitted on every feature
    data: TrainingData

    def top_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(r, n, i) for r, n, i, _ in self.top], "rank int, feature string, importance double"
        )


def range_labels(src: Sources, start: str, end: str, medium: float = MEDIUM_VALUE,
                 high: float = HIGH_VALUE, horizon: int = HORIZON_DAYS, interval: int = WINDOW_DAYS) -> DataFrame:
    """Labels from customer value: commission between window end and horizon."""
    u = users.users_in_range(src.accounts, start, end)
    values = value.customer_value(u, src.raw.trades, interval, horizon, start, end)
    return value.value_labels(u, values, medium, high, horizon)


def prepare(
    src: Sources, start: str, end: str, problem_type: str = BINARY, labels: DataFrame | None = None,
    cap: int | None = COHORT_CAP, seed: int = SEED, test_share: float = TEST_SHARE,
    truncate_label: bool = False, history: UserHistory | None = None,
) -> TrainingData:
    """Entities, features, labels and split of a training range.

    The labelled rows are checkpointed to the shared folder: both fits,
    the evaluation and the explanations reuse them without recomputing the
    synthesis, and a lost executor does not send the job back to the scan.
    """
    check_problem_type(problem_type)
    ents = range_entities(src, start, end, cap, seed, history=history)
    matrix, fs = feature_synthesis(ents.entity_set())
    if labels is None:
        labels = range_labels(src, start, end)
    labelled = modeling.select_target(modeling.attach_labels(matrix, labels), problem_type, truncate_label)
    split = modeling.train_test_split(labelled, seed, test_share)
    rows = cut_lineage(modeling.in_fixed_order(split, ents.users.count(), "user_id"))
    fs.extra.update({"moments": ents.moments.to_dict(), "problem_type": problem_type})
    return TrainingData(rows, fs, ents, problem_type)


def fit_on(data: TrainingData, fs: FeatureSet, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH,
           seed: int = SEED) -> PipelineModel:
    return modeling.fit_forest(data.train, fs.columns, data.problem_type, n_trees, max_depth, seed)


def training_job(
    src: Sources, start: str, end: str, problem_type: str = BINARY, labels: DataFrame | None = None,
    cap: int | None = COHORT_CAP, n_features: int = N_FEATURES, n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH, seed: int = SEED, artifacts: str | None = None,
    history: UserHistory | None = None,
) -> TrainingResult:
    """Fit on every feature, keep the ``n_features`` most important, refit and save."""
    data = prepare(src, start, end, problem_type, labels, cap, seed, history=history)
    n_labelled = data.rows.limit(1).count()
    if n_labelled == 0:
        raise ValueError(f"no labelled user signed up in {start} to {end}")
    first = fit_on(data, data.feature_set, n_trees, max_depth, seed)
    top = modeling.top_features(first, data.feature_set.names, n_features)
    kept = data.feature_set.subset([name for _, name, _, _ in top])
    model = fit_on(data, kept, n_trees, max_depth, seed)
    result = TrainingResult(top, model, kept, first, data)
    if artifacts is not None:
        save_artifacts(src.spark, artifacts, model, kept)
    return result


# ---------------------------------------------------------------- artifacts

def save_artifacts(spark: SparkSession, path: str, model: PipelineModel, fs: FeatureSet) -> None:
    """Save the model and the feature definitions under ``path``.

    The model folder is written last, so its presence marks a complete save.
    """
    text = json.dumps(fs.to_dict(), sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/features")
    model.write().save(f"{path}/model")


def load_artifacts(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSet]:
    """The saved model and feature set; fails when training artifacts are missing."""
    from pyspark.errors import AnalysisException

    try:
        text = spark.read.text(f"{path}/features").first()["value"]
    except AnalysisException as e:
        raise FileNotFoundError(f"no saved features at {path}/features") from e
    try:
        model = PipelineModel.load(f"{path}/model")
    except Exception as e:
        raise FileNotFoundError(f"no saved model at {path}/model") from e
    return model, FeatureSet.from_dict(json.loads(text))


def saved_moments(fs: FeatureSet) -> Moments:
    return Moments.from_dict(fs.extra["moments"])
