"""Clean the raw feeds into the tables the feature jobs read.

Each function is a pure DataFrame transformation; ``write_*`` helpers put
the result in place. Rows that cannot be used go to a quarantine frame with
a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.config import EVENT_TYPES
from whalewatch.functions.cleaning import lower_trim, nan_to_null, upper_trim

EVENT_COLUMNS = (
    "event_id", "user_id", "event_ts", "ingest_ts", "event_type", "platform",
    "instrument_id", "amount", "currency", "props",
)


def _first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ---------------------------------------------------------------- events

def clean_event_columns(raw: DataFrame) -> DataFrame:
    """Normalise event type and amount and attach a quarantine reason."""
    t = lower_trim("event_type")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("event_ts").isNull(), F.lit("null_event_ts"))
        .when(t.isNull() | ~t.isin(*EVENT_TYPES), F.lit("invalid_event_type"))
    )
    return raw.select(
        "event_id", "user_id", "event_ts", "ingest_ts",
        t.alias("event_type"), "platform", "instrument_id",
        nan_to_null("amount").alias("amount"), "currency", "props",
        reason.alias("reason"),
        F.col("event_type").alias("raw_event_type"),
    )


def dedupe_events(valid: DataFrame) -> DataFrame:
    """One row per event_id: the earliest ingest_ts, then the smallest amount."""
    return _first_per_key(
        valid, ["event_id"], [F.col("ingest_ts").asc(), F.col("amount").asc_nulls_last()]
    ).select(*EVENT_COLUMNS)


def events_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean app events: (one row per valid event_id, quarantined rows)."""
    tagged = clean_event_columns(raw)
    clean = dedupe_events(tagged.where(F.col("reason").isNull()))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "event_ts", "ingest_ts",
        F.col("raw_event_type").alias("event_type"), "platform", "instrument_id",
        "amount", "currency", "props", "reason",
    )
    return clean, quarantine


# ---------------------------------------------------------------- payments

# Status order on equal update times: a later status wins.
STATUS_RANK = {"pending": 0, "failed": 1, "completed": 2, "reversed": 3}

PAYMENT_COLUMNS = (
    "payment_id", "user_id", "created_ts", "kind", "amount", "currency",
    "amount_eur", "method", "status", "completed_ts", "n_statuses",
)


def _status_rank(status: Column) -> Column:
    expr = F.lit(-1)
    for name, rank in STATUS_RANK.items():
        expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr


# Rows of a payment must agree on these, as stored.
PAYMENT_IDENTITY = ("user_id", "kind", "amount", "created_ts")


def disagreeing(columns: tuple[str, ...]) -> Column:
    """The columns in which the rows of a group differ, joined by commas; NaN equals NaN, and null differs from values."""
    def differs(c: str) -> Column:
        some_null = (F.count(c) < F.count(F.lit(1))) & (F.count(c) > 0)
        return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null

    return F.concat_ws(",", *(F.when(differs(c), F.lit(c)) for c in columns))


def payment_states(raw: DataFrame) -> DataFrame:
    """One current row per payment from its status rows, and in ``reason`` the columns on which they disagree.

    A single grouped aggregation does everything, so the feed is shuffled once and
    a stream keeps one small row per payment. Exact repeats are left in, as every
    aggregate gives the same result with them.
    """
    rows = raw.withColumn("status", lower_trim("status"))
    latest = F.max_by(
        F.struct("user_id", "created_ts", "kind", nan_to_null("amount").alias("amount"), "currency",
                 nan_to_null("amount_eur").alias("amount_eur"), "method", "status"),
        F.struct(F.col("updated_ts"), _status_rank(F.col("status"))),
    )
    g = rows.groupBy("payment_id").agg(
        latest.alias("row"),
        F.min(F.when(F.col("status") == "completed", F.col("updated_ts"))).alias("completed_ts"),
        F.size(F.collect_set("status")).cast("int").alias("n_statuses"),
        disagreeing(PAYMENT_IDENTITY).alias("reason"),
    )
    return g.select(
        "payment_id", "row.user_id", "row.created_ts", "row.kind", "row.amount",
        "row.currency", "row.amount_eur", "row.method", "row.status", "completed_ts", "n_statuses", "reason",
    )


def current_payments(raw: DataFrame) -> DataFrame:
    """Collapse status rows to one current row per payment; payments whose rows conflict are left out."""
    return payment_states(raw).where("reason = ''").drop("reason")


def payments_quarantine(raw: DataFrame) -> DataFrame:
    """The payments that :func:`current_payments` leaves out: the columns their rows disagree on, and how many different rows they have."""
    g = raw.distinct().groupBy("payment_id").agg(
        disagreeing(PAYMENT_IDENTITY).alias("reason"), F.count(F.lit(1)).alias("n_rows"))
    return g.where("reason <> ''")


def payments_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return current_payments(raw), payments_quarantine(raw)


# ---------------------------------------------------------------- trades

TRADE_COLUMNS = (
    "trade_id", "user_id", "instrument_id", "opened_ts", "closed_ts", "direction",
    "quantity", "stake_eur", "leverage", "commission_eur", "financing_eur",
    "pnl_eur", "is_open",
)


def trades_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean trades: (one row per valid trade_id, quarantined rows)."""
    d = lower_trim("direction")
    cleaned = raw.select(
        "trade_id", "user_id", "instrument_id", "opened_ts", "closed_ts",
        d.alias("direction"),
        *[nan_to_null(c).alias(c) for c in ("quantity", "stake_eur")],
        "leverage",
        *[nan_to_null(c).alias(c) for c in ("commission_eur", "financing_eur", "pnl_eur")],
    ).dropDuplicates()
    reason = (
        F.when(F.col("direction").isNull() | ~F.col("direction").isin("buy", "sell"),
               F.lit("invalid_direction"))
        .when(F.col("stake_eur").isNull() | (F.col("stake_eur") <= 0), F.lit("invalid_stake"))
        .when(F.col("closed_ts") < F.col("opened_ts"), F.lit("closed_before_open"))
    )
    tagged = cleaned.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("trade_id"))
    )
    clean = valid.where("_n = 1").select(
        *TRADE_COLUMNS[:-1], F.col("closed_ts").isNull().alias("is_open")
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).unionByName(
        valid.where("_n > 1").drop("_n").withColumn("reason", F.lit("conflicting_rows"))
    )
    return clean, quarantine


# ---------------------------------------------------------------- accounts

ACCOUNT_COLUMNS = (
    "user_id", "signup_ts", "signup_date", "country", "platform", "segment",
    "birth_year", "referral_code", "marketing_opt_in", "updated_ts",
)

PLACEHOLDER_BIRTH_YEAR = 1900


def accounts_ingest(raw: DataFrame) -> DataFrame:
    """One clean row per user: the latest profile version."""
    latest = _first_per_key(raw, ["user_id"], [F.col("updated_ts").desc()])
    return latest.select(
        "user_id", "signup_ts", F.to_date("signup_ts").alias("signup_date"),
        upper_trim("country").alias("country"),
        lower_trim("platform").alias("platform"),
        lower_trim("segment").alias("segment"),
        F.when(F.col("birth_year") == PLACEHOLDER_BIRTH_YEAR, None)
        .otherwise(F.col("birth_year")).alias("birth_year"),
        "referral_code", "marketing_opt_in", "updated_ts",
    )


# ---------------------------------------------------------------- index quotes

INDEX_CODE = "VLX"
SPIKE_FACTOR = 5.0
SOURCE_PREFERENCE = ("feed_a", "feed_b")


def index_quotes_ingest(raw: DataFrame, spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """One value per hour of the volatility index, without repeats or spikes.

    The spike rule compares each value to the median of its source and
    calendar date. A day holds at most 24 hourly values per source, so the
    exact median works on small bounded groups.
    """
    rows = raw.where(upper_trim("index_code") == INDEX_CODE).select(
        "quote_ts", nan_to_null("value").alias("value"), "source", "ingest_ts"
    ).where(F.col("value").isNotNull())
    day = Window.partitionBy("source", F.to_date("quote_ts"))
    rows = rows.withColumn("_median", F.percentile("value", 0.5).over(day))
    kept = rows.where(F.col("value") <= F.col("_median") * spike_factor)
    pref = F.lit(len(SOURCE_PREFERENCE))
    for i, s in reversed(list(enumerate(SOURCE_PREFERENCE))):
        pref = F.when(F.col("source") == s, F.lit(i)).otherwise(pref)
    best = _first_per_key(
        kept, ["quote_ts"], [pref.asc(), F.col("ingest_ts").asc(), F.col("value").asc()]
    )
    return best.select("quote_ts", "value", "source")


# ---------------------------------------------------------------- labels

LABEL_COLUMNS = ("user_id", "reg_label", "binaryclass_label", "multiclass_label", "time")


def dedupe_labels(rows: DataFrame) -> DataFrame:
    """One label row per user.

    Exact repeats count once; otherwise prefer a known value, then the
    latest time, then the largest value.
    """
    return _first_per_key(
        rows.select(*LABEL_COLUMNS),
        ["user_id"],
        [F.col("reg_label").isNull().asc(), F.col("time").desc_nulls_last(),
         F.col("reg_label").desc_nulls_last(),
         F.col("binaryclass_label").desc_nulls_last(),
         F.col("multiclass_label").desc_nulls_last()],
    )
