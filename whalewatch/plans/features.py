"""The customer-value entity set: signup-week cohorts, users and their daily
behaviour rows, built for a signup range."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.config import SEED, WINDOW_DAYS
from whalewatch.operators import behaviour, cohorts, users
from whalewatch.operators.synthesis import Entity, EntitySet, roll_up, synthesize
from whalewatch.session import cut_lineage, fresh_work_path

# Cohort statistics copied onto users by the users entity; synthesis reaches
# them through the cohorts relationship instead.
COPIED_COHORT_COLUMNS = ("raw_mean", "raw_std", "z_mean", "z_std")


# First-window trading aggregates added to the users synthesis sees.
TRADING_COLUMNS = ("n_trades", "sum_stake", "mean_stake", "max_stake", "pct_buy", "nunique_instruments",
                   "nunique_asset_classes", "commission_eur")


@dataclass
class RangeEntities:
    users: DataFrame      # users entity (merge_user_features rows)
    cohorts: DataFrame    # cohorts entity
    window_events: DataFrame
    daily: DataFrame
    moments: cohorts.Moments
    trading: DataFrame | None = None  # per-user first-window trade aggregates
    totals: DataFrame | None = None   # per-user aggregates of the daily rows, if they are kept

    def synthesis_users(self) -> DataFrame:
        if self.trading is None:
            return self.users
        t = self.trading.select("user_id", *[F.col(c).alias(f"window_{c}") for c in TRADING_COLUMNS])
        return self.users.join(t, "user_id", "left")

    def entity_set(self) -> EntitySet:
        return EntitySet(
            parent=Entity("cohorts", self.cohorts, "cohort_id", "cohort_start"),
            target=Entity("users", self.synthesis_users(), "user_id", "signup_ts", foreign_keys=("cohort_id",),
                          ignore=COPIED_COHORT_COLUMNS),
            child=Entity("daily_transactions", self.daily, "transaction_id", "date", foreign_keys=("user_id",)),
            parent_key="cohort_id",
            child_key="user_id",
            rolled_up=self.totals,
        )


def build_entities(
    spark: SparkSession, accounts: DataFrame, accounts_clean: DataFrame, events: DataFrame,
    payments: DataFrame, quotes: DataFrame, start: str, end: str, cap: int | None,
    seed: int = SEED, moments: cohorts.Moments | None = None, window_days: int = WINDOW_DAYS,
    trades: DataFrame | None = None, instruments: DataFrame | None = None, deposits_in_window: bool = False,
) -> RangeEntities:
    """Entities of a signup range; ``cap`` users per cohort (None keeps all).

    ``moments`` scale the index features; by default they are fitted on the
    range itself, which is what training does. Scoring passes the saved
    training moments.
    """
    if moments is None:
        moments = cohorts.fit_moments(quotes, start, end)
    in_range = users.users_in_range(accounts, start, end)
    kept = users.cohort_cap(in_range, cap, seed)
    return entities_for_users(spark, kept, accounts_clean, events, payments, quotes, start, end, moments,
                              window_days, trades=trades, instruments=instruments,
                              deposits_in_window=deposits_in_window)


def entities_for_users(
    spark: SparkSession, kept: DataFrame, accounts_clean: DataFrame, events: DataFrame, payments: DataFrame,
    quotes: DataFrame, start: str, end: str, moments: cohorts.Moments, window_days: int = WINDOW_DAYS,
    materialize: bool = True, trades: DataFrame | None = None, instruments: DataFrame | None = None, deposits_in_window: bool = False,
) -> RangeEntities:
    """Entities of given users (user_id, signup_ts, cohort_id) who signed up in [start, end].

    The users, their daily rows and the cohorts are checkpointed to the
    shared folder: every later step (synthesis, both fits, scoring) reads
    these small tables instead of re-deriving them from the event log, and
    a lost executor costs a re-read, not a rerun of the joins. A caller that
    uses the entities once (a streaming micro-batch) can skip this.
    """
    keep = cut_lineage if materialize else (lambda df: df)
    kept = keep(kept.select("user_id", "signup_ts", "cohort_id"))
    wev = behaviour.window_events_with_signup(kept, events, window_days, start, end)
    daily_firsts = keep(behaviour.daily_with_first_times(wev))
    coh = keep(cohorts.cohorts_entity(spark, quotes, start, end, moments))
    if deposits_in_window:
        # models must not see what became of a payment after the window
        payments = users.payments_in_window(kept, payments, window_days)
    merged = keep(users.merge_user_features(
        kept, accounts_clean, users.initial_deposit(kept, payments),
        users.time_to_event_from_daily(kept, daily_firsts), coh,
    ))
    daily = daily_firsts.select(*behaviour.DAILY_COLUMNS)
    trading = None
    if trades is not None and instruments is not None:
        trading = keep(behaviour.first_three_weeks_trades(kept, trades, instruments, window_days))
    return RangeEntities(merged, coh, wev, daily, moments, trading)


def keep_by_signup(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, which have a signup_ts, kept in the shared folder by month of signup; see :func:`signed_up_between`."""
    path = fresh_work_path(rows.sparkSession, name)
    dated = rows.withColumn("signup_month", F.trunc(F.to_date("signup_ts"), "month"))
    dated.hint("rebalance", "signup_month").write.partitionBy("signup_month").parquet(path)
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


def signed_up_between(kept: DataFrame, start: str, end: str) -> DataFrame:
    """The rows of users who signed up in [start, end]; other months are not read."""
    months = F.col("signup_month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"))
    return kept.where(months & users.signup_between("signup_ts", start, end)).drop("signup_month")


@dataclass
class UserHistory:
    """What the users who signed up in a span did in their windows, built once for many ranges within it.

    The tables are kept by month of signup, so a range reads its own months only.
    Only what depends on the user alone is here; cohorts, the cap and the index
    scaling follow from each range, see :meth:`entities`.
    """

    start: str
    end: str
    details: DataFrame
    daily: DataFrame
    trading: DataFrame
    quotes: DataFrame
    totals: DataFrame | None = None

    def with_totals(self) -> UserHistory:
        """The same history, which also keeps each user's aggregates of daily rows for all ranges that have the user."""
        es = self.entities(self.start, self.end, None).entity_set()
        signups = self.details.select("user_id", "signup_ts").distinct()
        return replace(self, totals=keep_by_signup(roll_up(es, synthesize(es)).join(signups, "user_id"), "history-totals"))

    def entities(self, start: str, end: str, cap: int | None, seed: int = SEED,
                 moments: cohorts.Moments | None = None) -> RangeEntities:
        """The same entities as :func:`build_entities` makes for the range."""
        if start < self.start or end > self.end:
            raise ValueError(f"{start} to {end} is outside the span {self.start} to {self.end}")
        if moments is None:
            moments = cohorts.fit_moments(self.quotes, start, end)
        coh = cut_lineage(cohorts.cohorts_entity(self.details.sparkSession, self.quotes, start, end, moments))
        kept = users.cohort_cap(signed_up_between(self.details, start, end), cap, seed)
        in_range = signed_up_between(self.daily, start, end)
        totals = None if self.totals is None else signed_up_between(self.totals, start, end).drop("signup_ts")
        return RangeEntities(users.with_cohort_features(kept, coh), coh, in_range, in_range.select(*behaviour.DAILY_COLUMNS),
                             moments, signed_up_between(self.trading, start, end), totals)


def user_history(src, start: str, end: str, window_days: int = WINDOW_DAYS,
                 events: DataFrame | None = None, trades: DataFrame | None = None) -> UserHistory:
    """Read the raw tables once for all users who signed up in [start, end].

    Clean ``events`` and ``trades`` that cover the windows spare reading those.
    """
    events = src.events_near(start, end, window_days) if events is None else events
    trades = src.trades_near(start, end, window_days) if trades is None else trades
    kept = cut_lineage(users.users_in_range(src.accounts, start, end))
    events = behaviour.window_events_with_signup(kept, events, window_days)
    daily = keep_by_signup(behaviour.daily_with_first_times(events), "history-daily")
    deposits = users.initial_deposit(kept, users.payments_in_window(kept, src.payments, window_days))
    details = users.user_details(kept, src.accounts_clean, deposits, users.time_to_event_from_daily(kept, daily))
    trading = behaviour.first_three_weeks_trades(kept, trades, src.instruments, window_days)
    trading = trading.join(kept.select("user_id", "signup_ts").distinct(), "user_id")
    return UserHistory(start, end, keep_by_signup(details, "history-details"), daily,
                       keep_by_signup(trading, "history-trading"), src.quotes)


def range_entities(src, start: str, end: str, cap: int | None, seed: int = SEED,
                   moments: cohorts.Moments | None = None, history: UserHistory | None = None) -> RangeEntities:
    """What models see of a range: deposits and trades of the window only. ``history`` spares reading the raw tables."""
    if history is not None:
        return history.entities(start, end, cap, seed, moments)
    return build_entities(src.spark, src.accounts, src.accounts_clean, src.events_near(start, end), src.payments,
                          src.quotes, start, end, cap, seed, moments, trades=src.trades_near(start, end),
                          instruments=src.instruments, deposits_in_window=True)
