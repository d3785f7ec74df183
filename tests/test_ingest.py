import datetime as dt
import math

from whalewatch.sources import ingest
from whalewatch.sources.labels import read_labels_csv, write_labels_csv
from whalewatch.sources.schemas import APP_EVENTS, PAYMENTS, TRADES, USER_LABELS, INDEX_QUOTES

T = dt.datetime(2017, 3, 1, 10, 0)


def test_events_clean_dedupe_and_quarantine(spark):
    rows = [
        (1, 7, T, T, " Deposit", "ios", None, float("nan"), "EUR", '{"a": 1'),   # truncated JSON is kept
        (1, 7, T, T, " Deposit", "ios", None, float("nan"), "EUR", '{"a": 1'),   # exact repeat
        (2, None, T, T, "login", "web", None, None, None, None),                 # anonymous
        (3, 7, None, T, "login", "web", None, None, None, None),                 # no event time
        (4, 7, T, T, "test_ping", "api", None, None, None, None),                # junk type
        (5, 7, T, T + dt.timedelta(days=40), "TRADE_OPEN", "web", 12, 3.5, "EUR", None),
    ]
    clean, quarantine = ingest.events_ingest(spark.createDataFrame(rows, APP_EVENTS))
    got = {r.event_id: r for r in clean.collect()}
    assert set(got) == {1, 5}
    assert got[1].event_type == "deposit" and got[1].amount is None and got[1].props == '{"a": 1'
    assert got[5].event_type == "trade_open"
    reasons = {r.event_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "null_user_id", 3: "null_event_ts", 4: "invalid_event_type"}


def test_payments_current_row_and_conflicts(spark):
    t = [T + dt.timedelta(hours=i) for i in range(4)]
    rows = [
        ("pm_a", 1, T, t[0], "deposit", 10.0, "EUR", 10.0, "card", "pending"),
        ("pm_a", 1, T, t[1], "deposit", 10.0, "EUR", 10.0, "card", " Completed"),
        ("pm_a", 1, T, t[1], "deposit", 10.0, "EUR", 10.0, "card", " Completed"),   # repeat
        ("pm_a", 1, T, t[2], "deposit", 10.0, "EUR", 10.0, "card", "reversed"),
        ("pm_b", 2, T, t[0], "deposit", 5.0, "GBP", None, "card", "pending"),
        ("pm_b", 2, T, t[0], "deposit", 5.0, "GBP", None, "card", "failed"),       # same time: failed wins
        ("pm_c", 3, T, t[0], "deposit", 5.0, "EUR", 5.0, "card", "pending"),
        ("pm_c", 3, T, t[1], "deposit", 6.0, "EUR", 6.0, "card", "completed"),     # amount disagrees
    ]
    current, quarantine = ingest.payments_ingest(spark.createDataFrame(rows, PAYMENTS))
    got = {r.payment_id: r for r in current.collect()}
    assert set(got) == {"pm_a", "pm_b"}
    assert got["pm_a"].status == "reversed" and got["pm_a"].completed_ts == t[1] and got["pm_a"].n_statuses == 3
    assert got["pm_b"].status == "failed" and got["pm_b"].completed_ts is None and got["pm_b"].amount_eur is None
    assert [r.payment_id for r in quarantine.collect()] == ["pm_c"]


def test_trades_validation(spark):
    rows = [
        (1, 1, 5, T, None, " BUY", 1.0, 10.0, 2, -0.1, None, None),
        (2, 1, 5, T, T - dt.timedelta(hours=1), "sell", 1.0, 10.0, 2, 0.1, 0.0, 1.0),
        (3, 1, 5, T, T, "hold", 1.0, 10.0, 2, 0.1, 0.0, 1.0),
        (4, 1, 5, T, T, "sell", 1.0, 0.0, 2, 0.1, 0.0, float("nan")),
    ]
    clean, quarantine = ingest.trades_ingest(spark.createDataFrame(rows, TRADES))
    got = {r.trade_id: r for r in clean.collect()}
    assert set(got) == {1} and got[1].is_open and got[1].direction == "buy" and got[1].commission_eur == -0.1
    assert {r.trade_id: r.reason for r in quarantine.collect()} == {
        2: "closed_before_open", 3: "invalid_direction", 4: "invalid_stake"}


def test_index_quotes_spikes_and_sources(spark):
    day = [T.replace(hour=h) for h in range(4)]
    rows = [
        (day[0], "VLX", 10.0, "feed_b", T), (day[0], "vlx ", 11.0, "feed_a", T),
        (day[1], "VLX", 12.0, "feed_a", T), (day[1], "VLX", 12.5, "feed_a", T - dt.timedelta(minutes=1)),
        (day[2], "VLX", 120.0, "feed_a", T),                  # spike: above 5x the day's median
        (day[3], "VLX", None, "feed_a", T), (day[3], "VLX", float("nan"), "feed_b", T),
    ]
    got = {r.quote_ts: (r.value, r.source) for r in ingest.index_quotes_ingest(spark.createDataFrame(rows, INDEX_QUOTES)).collect()}
    assert got == {day[0]: (11.0, "feed_a"), day[1]: (12.5, "feed_a")}


def test_labels_csv_round_trip(spark, tmp_path):
    # Made-up label rows for the test; user 2 has two differing rows.
    rows = [(1, 3.25, 0, 0, T), (1, 3.25, 0, 0, T), (2, None, 1, 2, T + dt.timedelta(days=1)),
            (2, 60.0, 1, 2, T), (3, -2.5, 0, 0, T)]
    df = spark.createDataFrame(rows, USER_LABELS)
    path = str(tmp_path / "labels")
    write_labels_csv(df, path)
    got = {r.user_id: r for r in read_labels_csv(spark, path).collect()}
    assert len(got) == 3 and got[2].reg_label == 60.0 and got[3].reg_label == -2.5
    assert got[1].time == T and isinstance(got[1].binaryclass_label, int)
    assert not math.isnan(got[1].reg_label)
