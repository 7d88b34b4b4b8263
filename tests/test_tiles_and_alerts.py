"""Tile look-back bounds, empty input, and alert thresholds on rows built by the test."""

from __future__ import annotations

import datetime as dt

from usagemart.streaming import tiles

AS_OF = "2026-05-10 12:00:00"
T0 = dt.datetime(2026, 5, 10, 12, 0, 0)


def messages(spark, rows):
    return spark.createDataFrame(rows, "created_at timestamp_ntz, is_error boolean, conversation_id string")


def test_lookback_is_inclusive_and_open_ended(spark):
    rows = [(T0 - dt.timedelta(minutes=5), True, "c"),                          # exactly at the bound: counts
            (T0 - dt.timedelta(minutes=5, microseconds=1), True, "c"),          # a microsecond earlier: no
            (T0 + dt.timedelta(days=200), False, "c")]                          # future-dated: counts
    df = messages(spark, rows)
    assert tiles.messages_last_5m(df, AS_OF).first()[0] == 2
    assert tiles.errors_last_5m(df, AS_OF).first()[0] == 1


def test_empty_input_gives_zero(spark):
    df = messages(spark, [])
    assert tiles.messages_last_5m(df, AS_OF).collect()[0][0] == 0


def test_vip_tile_counts_rows_not_users(spark):
    subs = spark.createDataFrame(
        [("u1", "plan_basic", T0 - dt.timedelta(minutes=10)), ("u1", "plan_ultra", T0 - dt.timedelta(minutes=20)),
         ("u2", "plan_free", T0), ("u3", " plan_basic", T0)],
        "user_id string, plan_id string, start_time timestamp_ntz")
    assert tiles.vip_subscriptions_last_1h(subs, AS_OF).first()[0] == 2


def burst(spark, start: dt.datetime, n: int, step_seconds: float):
    return [(start + dt.timedelta(seconds=i * step_seconds), True, "c") for i in range(n)]


def _minute_series(spark):
    """Per-minute message and error counts of the sample change feed, every minute present."""
    import pandas as pd
    from tests.conftest import data_dir
    from usagemart.sources.tables import read_table
    from usagemart.streaming import events as ev
    e = ev.counting(ev.message_events(ev.distinct_changes(read_table(spark, data_dir("sf0.01"), "cdc_log"))))
    pdf = e.select("created_at", "is_error").toPandas()
    minute = pdf["created_at"].dt.floor("min")
    idx = pd.date_range(minute.min(), minute.max(), freq="min")
    msgs = pdf.groupby(minute).size().reindex(idx, fill_value=0)
    errs = pdf[pdf["is_error"].fillna(False).astype(bool)].groupby(minute).size().reindex(idx, fill_value=0)
    return e, msgs, errs


def test_latency_profile_within_rank_error(spark):
    from tests.conftest import data_dir
    from usagemart import jobs
    from usagemart.sources.tables import read_table
    from usagemart.streaming import events as ev
    got = jobs.model_latency_profile(spark, data_dir("sf0.01")).toPandas()
    e = ev.message_events(ev.distinct_changes(read_table(spark, data_dir("sf0.01"), "cdc_log"))).toPandas()
    e = e[e["latency_ms"].notna()]
    e["model_id"] = e["model_id"].str.rstrip()
    e["day"] = e["created_at"].dt.date
    assert got["events"].sum() == len(e)
    for _, row in got.iterrows():
        vals = e[(e.model_id == row.model_id) & (e.day == row.day)]["latency_ms"]
        assert len(vals) == row.events and vals.max() == row.max_latency_ms
        for q in (50, 90, 99):
            v = row[f"latency_p{q}_ms"]
            assert (vals <= v).mean() >= q / 100 - 0.01 and (vals < v).mean() <= q / 100 + 0.01
