"""How long new users must be watched before a model can tell the whales."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.config import BINARY, HIGH_VALUE, HORIZON_DAYS, SEED
from whalewatch.operators import behaviour, evaluation, modeling, users, value
from whalewatch.plans import training
from whalewatch.plans.features import user_history
from whalewatch.session import cut_lineage


def observation_window_study(
    src, start: str, end: str, windows: tuple[int, ...] = (7, 14, 21, 28), high: float = HIGH_VALUE, seed: int = SEED,
) -> DataFrame:
    """The same model for each window length in days, trained and tested on the same users and labels.

    A whale earns the app ``high`` or more between the end of the longest window
    and the value horizon. The longest window is read from the raw tables once;
    shorter ones are cut from it. Returns window_days, n_test, n_positive and auc,
    which is null when the training or test users have one label only.
    """
    longest = max(windows)
    signups = cut_lineage(users.users_in_range(src.accounts, start, end))
    values = value.customer_value(signups, src.raw.trades, longest, HORIZON_DAYS, start, end)
    labels = cut_lineage(modeling.as_labels(values.select("user_id", (F.col("value") >= high).cast("int").alias("label"))))
    events = cut_lineage(behaviour.window_events_with_signup(signups, src.events_near(start, end, longest), longest).drop("signup_ts"))
    trades = cut_lineage(behaviour.window_trades(signups, src.trades_near(start, end, longest), longest).drop("signup_ts"))

    def study(days: int) -> tuple[int, int, int, float | None]:
        history = user_history(src, start, end, days, events, trades)
        data = training.prepare(src, start, end, BINARY, labels, cap=None, seed=seed, history=history)
        counts = {(r["part"], r["label"]): r["count"] for r in data.rows.groupBy("part", "label").count().collect()}
        n = lambda part, label: counts.get((part, float(label)), 0)
        auc = None
        if all(n(part, label) for part in ("train", "test") for label in (0, 1)):
            scored = modeling.predict(training.fit_on(data, data.feature_set, seed=seed), data.test, BINARY)
            auc = evaluation.roc_auc_of(scored.select("label", F.col("prob").alias("score"))).first()["auc"]
        return days, n("test", 0) + n("test", 1), n("test", 1), auc

    with ThreadPoolExecutor(max_workers=len(windows)) as pool:  # windows don't depend on each other
        rows = list(pool.map(study, windows))
    return src.spark.createDataFrame(rows, "window_days int, n_test bigint, n_positive bigint, auc double")
