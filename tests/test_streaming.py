"""Streaming jobs equal their batch forms, whatever the batch split, across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import diff
from tests.conftest import data_dir
from usagemart.sources.tables import read_table
from usagemart.streaming import events as ev
from usagemart.streaming import alerts, runner


@pytest.fixture(scope="module")
def feed_parts():
    """The sf0.01 change feed cut into five files, delivered out of order and with late redeliveries."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "cdc_log.parquet")).sort_by("lsn")
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(5)]
    # Changes of the first part come again with the next one and, weeks later, with the last.
    import pyarrow as pa
    parts[1] = pa.concat_tables([parts[0].slice(parts[0].num_rows - 25, 25), parts[1]])
    parts[4] = pa.concat_tables([parts[4], parts[0].slice(0, 40)])
    parts = [parts[i] for i in (3, 0, 4, 1, 2)]
    folder = tempfile.mkdtemp(prefix="usagemart-feed-")
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(p, path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, paths, start_fn):
    """Feed the first two files, stop, add the rest, restart from the same checkpoint."""
    src = tempfile.mkdtemp(prefix="usagemart-src-")
    ckpt = tempfile.mkdtemp(prefix="usagemart-sckpt-")
    for p in paths[:2]:
        shutil.copy(p, src)
    start_fn(runner.change_stream(spark, src, max_files_per_trigger=1), ckpt)
    for p in paths[2:]:
        shutil.copy(p, src)
    start_fn(runner.change_stream(spark, src, max_files_per_trigger=1), ckpt)


def _batch_changes(spark):
    return ev.distinct_changes(read_table(spark, data_dir("sf0.01"), "cdc_log"))


def test_landed_messages_equal_batch(spark, feed_parts):
    dest = tempfile.mkdtemp(prefix="usagemart-land-")
    _stream_in_two_runs(spark, feed_parts, lambda s, c: runner.land_changes(s, dest, c))
    got = runner.landed_messages(spark, dest)
    want = ev.message_events(_batch_changes(spark))
    assert got.count() == got.select("lsn").distinct().count()
    assert not diff(got.collect(), want.select(*got.columns).collect())


def test_landed_deletes_keep_their_id(spark, feed_parts):
    dest = tempfile.mkdtemp(prefix="usagemart-landdel-")
    _stream_in_two_runs(spark, feed_parts, lambda s, c: runner.land_changes(s, dest, c))
    changes = _batch_changes(spark)
    for table in ("messages", "users"):
        landed = runner.landed_changes(spark, dest, table).select("lsn", "op", "id")
        want = changes.filter(F.col("source_table") == table).select("lsn", "op", F.col("row_id").alias("id"))
        assert not diff(landed.collect(), want.collect())


@pytest.mark.parametrize("as_folder", [False, True])
def test_feed_is_read_as_file_or_folder(spark, feed_parts, as_folder, tmp_path):
    from usagemart import jobs
    target = tmp_path / "cdc_log.parquet"
    if as_folder:
        target.mkdir()
        for p in feed_parts:
            shutil.copy(p, target)
    else:
        shutil.copy(os.path.join(data_dir("sf0.01"), "cdc_log.parquet"), target)
    want = ev.message_events(_batch_changes(spark))
    assert jobs.cdc_land_changes(spark, str(tmp_path)).count() == want.count()


def test_subscription_state_equals_batch(spark, feed_parts):
    state = tempfile.mkdtemp(prefix="usagemart-state-")
    _stream_in_two_runs(spark, feed_parts, lambda s, c: runner.merge_subscriptions(s, state, c))
    got = runner.current_subscriptions_table(spark, state)
    want = ev.current_subscriptions(ev.subscription_events(_batch_changes(spark), creates_only=False))
    assert not diff(got.collect(), want.collect())


def test_subscription_state_survives_compaction(spark, feed_parts):
    state = tempfile.mkdtemp(prefix="usagemart-state-")
    merged = []

    def run(stream, checkpoint):
        runner.merge_subscriptions(stream, state, checkpoint)
        merged.append(runner.compact_subscriptions(spark, state))

    _stream_in_two_runs(spark, feed_parts, run)
    assert merged == [1, 4] and runner.compact_subscriptions(spark, state) == 4
    os.remove(f"{state}/changes_merged/upto=4/_SUCCESS")  # as if the last compaction had stopped
    want = ev.current_subscriptions(ev.subscription_events(_batch_changes(spark), creates_only=False))
    assert not diff(runner.current_subscriptions_table(spark, state).collect(), want.collect())


def _in_order(paths):
    """The feed's files in order of their changes, as a feed without delays brings them."""
    return [paths[i] for i in (1, 3, 4, 0, 2)]


def test_a_late_batch_reads_no_more_than_an_early_one(spark, tmp_path):
    import datetime as dt
    totals = alerts.DayTotals(spark, str(tmp_path), "b", {"errors": "bigint"})
    day, read = dt.date(2025, 12, 1), []
    for i in range(20):
        one = spark.createDataFrame([(dt.datetime(2025, 12, 1, 0, i % 3), 1)], "b timestamp_ntz, errors bigint")
        read.append(len(totals.read([day], i).inputFiles()))
        totals.add(one, i)
        if i == 7:
            totals.add(one, i)  # run again after a stop
    assert read == [0] + [1] * 19
    assert sorted(r.errors for r in totals.read([day], 99).collect()) == [6, 7, 7]


def test_failure_notices_sent_once(spark):
    """Audit rows arrive in three files; each failed or superseded run is reported exactly once."""
    import datetime as dt
    from usagemart.schemas import PIPELINE_LOGS

    def t(h):
        return dt.datetime(2026, 1, 1, h)

    files = [
        [("sp_a", "RUNNING", t(1), None, None, None), ("sp_a", "FAILED", t(1), t(2), None, "boom"),
         ("sp_b", "RUNNING", t(1), None, None, None)],
        [("sp_b", "RUNNING", t(5), None, None, None), ("sp_b", "SUCCESS", t(5), t(6), 7, None)],
        [("sp_a", "RUNNING", t(9), None, None, None), ("sp_a", "SUCCESS", t(9), t(10), 3, None)],
    ]
    src = tempfile.mkdtemp(prefix="usagemart-log-")
    dest = tempfile.mkdtemp(prefix="usagemart-notice-")
    ckpt = tempfile.mkdtemp(prefix="usagemart-nckpt-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PIPELINE_LOGS).coalesce(1).write.parquet(f"{src}/part{i}")
        runner.failure_alert_stream(spark, f"{src}/part*", dest, ckpt)
    sent = sorted((r.proc_name, r.start_time.hour, r.kind)
                  for r in spark.read.parquet(f"{dest}/alerts").collect())
    assert sent == [("sp_a", 1, "failed"), ("sp_b", 1, "unfinished")]


def test_tiles_over_landed_tables_prune_dates(spark, feed_parts):
    from usagemart.streaming import tiles
    dest = tempfile.mkdtemp(prefix="usagemart-landtile-")
    _stream_in_two_runs(spark, feed_parts, lambda s, c: runner.land_changes(s, dest, c))
    as_of = "2025-12-15 12:00:00"
    recent = runner.landed_since(spark, dest, "messages", as_of, 300)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan
    got = tiles.messages_last_5m(recent, as_of).first()[0]
    want = tiles.messages_last_5m(ev.message_events(_batch_changes(spark)), as_of).first()[0]
    assert got == want
    users = runner.landed_since(spark, dest, "users", as_of, 3600)
    assert tiles.new_users_last_1h(users, as_of).first()[0] == \
        tiles.new_users_last_1h(ev.user_events(_batch_changes(spark)), as_of).first()[0]


def test_new_payload_fields_become_columns(spark, tmp_path):
    """A made-up field joins the payloads midway; its values land, and older rows have none."""
    feed = read_table(spark, data_dir("sf0.001"), "cdc_log").where("payload is not null and source_table != 'users'").dropDuplicates(["lsn"]).limit(200).checkpoint()
    top = feed.agg(F.max("lsn")).first()[0]
    grown = feed.withColumn("lsn", F.col("lsn") + top).withColumn(
        "payload", F.concat(F.lit('{"region": "north", "Id": 3, "tags": [1, 2], '), F.expr("substring(payload, 2)")))
    source, dest = str(tmp_path / "feed"), str(tmp_path / "landed")
    for part in (feed, grown):
        part.coalesce(1).write.mode("append").parquet(source)
        runner.land_changes(runner.change_stream(spark, source), dest, str(tmp_path / "checkpoint"))
    for table in ("messages", "user_subscriptions"):
        rows = runner.landed_changes(spark, dest, table)
        assert {c for c in rows.columns if c in ("region", "tags", "Id")} == {"region", "tags"}
        found = {(r.new, r.region, r.tags) for r in rows.select((F.col("lsn") > top).alias("new"), "region", "tags").collect()}
        assert found == {(False, None, None), (True, "north", "[1,2]")}
    assert runner.landed_messages(spark, dest).count() == 2 * feed.where("source_table = 'messages' and op = 'c'").count()
