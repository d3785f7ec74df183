"""Revaluing existing customers each month, with one model for users of any age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import BINARY, HIGH_VALUE, HORIZON_DAYS, MAX_DEPTH, N_TREES, SEED, WINDOW_DAYS
from whalewatch.operators import modeling
from whalewatch.operators.panel import user_month_panel
from whalewatch.operators.synthesis import encoded_columns, encoded_matrix
from whalewatch.plans.backtest import GAP_MONTHS, TRAIN_MONTHS_BACK, add_months, month_start
from whalewatch.plans.training import save_artifacts
from whalewatch.session import cut_lineage
from whalewatch.sources import ingest

KEPT = ("user_id", "month", "label")
PROFILE = ("platform", "country", "segment")


def month_panel(src, first: str, last: str) -> DataFrame:
    """The user-month panel of a folder of raw tables; only events that it can count leave the scan."""
    from_day = F.date_sub(F.lit(month_start(first)), WINDOW_DAYS).cast("timestamp_ntz")
    till = F.lit(month_start(last)).cast("timestamp_ntz")
    events = src.raw.app_events.where((F.col("event_ts") >= from_day) & (F.col("event_ts") < till))
    trades = src.raw.trades.where(F.col("opened_ts") < till + F.make_interval(days=F.lit(HORIZON_DAYS)))
    return user_month_panel(src.accounts, ingest.trades_ingest(trades)[0], ingest.events_ingest(events)[0], first, last)


def revalue_existing_users(
    src, month: str, artifacts: str | None = None, high: float = HIGH_VALUE, n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH, seed: int = SEED,
) -> DataFrame:
    """Who of the users known at the start of ``month`` will be worth ``high`` or more in the value horizon after it.

    The forest learns from earlier months of the same panel, of which one user may
    have several, but only from those whose outcome was known by ``month``. With
    ``artifacts`` the model and its features are saved there. Raises ``ValueError``
    when the training rows have one label only.
    """
    scored = month_start(month)
    first, known = add_months(scored, -TRAIN_MONTHS_BACK), add_months(scored, -GAP_MONTHS)
    panel = month_panel(src, first.isoformat(), scored.isoformat())
    panel = panel.where((F.col("month") < F.lit(known)) | (F.col("month") == F.lit(scored)))
    profile = src.accounts_clean.select("user_id", *PROFILE)
    rows = panel.join(profile, "user_id", "left").withColumn("label", (F.col("next_value") >= high).cast("int"))
    n_months = TRAIN_MONTHS_BACK - GAP_MONTHS + 1
    rows = cut_lineage(modeling.in_fixed_order(rows, src.accounts.count() * n_months, "user_id", "month"))

    train = rows.where(F.col("month") < F.lit(known))
    numeric = [c for c in panel.columns if c not in ("user_id", "month", "next_value")]
    features = encoded_columns(train, numeric, list(PROFILE))
    features.extra["problem_type"] = BINARY
    model = modeling.fit_forest(encoded_matrix(train, features, *KEPT), features.columns, BINARY, n_trees, max_depth, seed)
    if artifacts is not None:
        save_artifacts(src.spark, artifacts, model, features)
    now = encoded_matrix(rows.where(F.col("month") == F.lit(scored)), features, *KEPT)
    scores = modeling.predict(model, now, BINARY, keep=("month", "label"))
    return scores.select(*KEPT, "prob", (F.col("prob") > 0.5).cast("int").alias("class_prediction"))
