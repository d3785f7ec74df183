"""Declared schemas of the raw tables.

Reading with a declared schema means a changed upstream file fails loudly at
the scan instead of silently changing column types downstream. Timestamps
are wall-clock times without a zone.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _schema(
    ("user_id", T.LongType()), ("signup_ts", TS), ("country", T.StringType()),
    ("platform", T.StringType()), ("segment", T.StringType()),
    ("birth_year", T.IntegerType()), ("referral_code", T.StringType()),
    ("marketing_opt_in", T.BooleanType()), ("updated_ts", TS),
)

APP_EVENTS = _schema(
    ("event_id", T.LongType()), ("user_id", T.LongType()), ("event_ts", TS),
    ("ingest_ts", TS), ("event_type", T.StringType()), ("platform", T.StringType()),
    ("instrument_id", T.IntegerType()), ("amount", T.DoubleType()),
    ("currency", T.StringType()), ("props", T.StringType()),
)

PAYMENTS = _schema(
    ("payment_id", T.StringType()), ("user_id", T.LongType()), ("created_ts", TS),
    ("updated_ts", TS), ("kind", T.StringType()), ("amount", T.DoubleType()),
    ("currency", T.StringType()), ("amount_eur", T.DoubleType()),
    ("method", T.StringType()), ("status", T.StringType()),
)

TRADES = _schema(
    ("trade_id", T.LongType()), ("user_id", T.LongType()),
    ("instrument_id", T.IntegerType()), ("opened_ts", TS), ("closed_ts", TS),
    ("direction", T.StringType()), ("quantity", T.DoubleType()),
    ("stake_eur", T.DoubleType()), ("leverage", T.IntegerType()),
    ("commission_eur", T.DoubleType()), ("financing_eur", T.DoubleType()),
    ("pnl_eur", T.DoubleType()),
)

USER_LABELS = _schema(
    ("user_id", T.LongType()), ("reg_label", T.DoubleType()),
    ("binaryclass_label", T.IntegerType()), ("multiclass_label", T.IntegerType()),
    ("time", TS),
)

PUBLISHED_SCORES = _schema(
    ("topic_type", T.StringType()), ("report_date", T.DateType()),
    ("model_type", T.StringType()), ("user_id", T.LongType()),
    ("class_prediction", T.DoubleType()), ("prob", T.DoubleType()),
)

INSTRUMENTS = _schema(
    ("instrument_id", T.IntegerType()), ("symbol", T.StringType()),
    ("name", T.StringType()), ("asset_class", T.StringType()),
    ("quote_currency", T.StringType()), ("max_leverage", T.IntegerType()),
    ("listed_ts", TS), ("is_active", T.BooleanType()),
)

INDEX_QUOTES = _schema(
    ("quote_ts", TS), ("index_code", T.StringType()), ("value", T.DoubleType()),
    ("source", T.StringType()), ("ingest_ts", TS),
)

RAW = {
    "accounts": ACCOUNTS,
    "app_events": APP_EVENTS,
    "payments": PAYMENTS,
    "trades": TRADES,
    "user_labels": USER_LABELS,
    "published_scores": PUBLISHED_SCORES,
    "instruments": INSTRUMENTS,
    "index_quotes": INDEX_QUOTES,
}

# The six-column prediction layout, in order.
PREDICTION_COLUMNS = (
    "topic_type", "report_date", "model_type", "user_id", "class_prediction", "prob",
)
