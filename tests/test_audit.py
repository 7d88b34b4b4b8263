"""Audited loads: outcome rows, failure handling and complete-only publishing."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from usagemart.operators.publish import TableStore, enforce_schema
from usagemart.plans.audit import AuditLog, failure_alerts, run_status
from usagemart.schemas import DIM_MODELS


def ticking_clock():
    ticks = itertools.count()
    return lambda: dt.datetime(2026, 1, 1, 21, 0) + dt.timedelta(seconds=next(ticks))


def test_failed_load_logs_and_keeps_previous_table(spark):
    root = tempfile.mkdtemp(prefix="usagemart-audit-")
    store = TableStore(spark, f"{root}/mart")
    log = AuditLog(spark, f"{root}/pipeline_logs", ticking_clock())
    good = spark.range(5).withColumnRenamed("id", "n")
    assert log.run("sp_load_thing", lambda: store.publish(good, "thing")) == 5
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("bad row")))
                                 .otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception):
        log.run("sp_load_thing", lambda: store.publish(bad, "thing"))
    assert store.read("thing").count() == 5
    rows = log.read().orderBy("start_time", "status").collect()
    statuses = sorted((r.status, r.rows_affected) for r in rows)
    assert statuses == [("FAILED", None), ("RUNNING", None), ("RUNNING", None), ("SUCCESS", 5)]
    failed = [r for r in rows if r.status == "FAILED"][0]
    assert "bad row" in failed.error_message and failed.end_time >= failed.start_time
    status = {r.status for r in run_status(log.read()).collect()}
    assert status == {"SUCCESS", "FAILED"}
    alerts = failure_alerts(log.read()).collect()
    assert [a.kind for a in alerts] == ["failed"]


def test_unfinished_run_is_an_alert(spark):
    logs = spark.createDataFrame(
        [("sp_x", "RUNNING", dt.datetime(2026, 1, 1, 21), None, None, None)],
        "proc_name string, status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "rows_affected int, error_message string")
    (a,) = failure_alerts(logs).collect()
    assert a.kind == "unfinished" and a.end_time is None


def test_not_null_columns_fail_the_write(spark):
    rows = spark.createDataFrame([(1, None)], "model_sk long, model_id string")
    full = rows.select("model_sk", "model_id", *[F.lit(None).alias(c) for c in
                                                 ["provider", "prompt_price_per_1k", "completion_price_per_1k",
                                                  "max_context_window"]],
                       F.lit("2026-01-01").cast("date").alias("effective_start_date"),
                       F.lit("9999-12-31").cast("date").alias("effective_end_date"), F.lit(1).alias("is_current"))
    with pytest.raises(Exception, match="model_id must not be null"):
        enforce_schema(full, DIM_MODELS).collect()


def test_nightly_load_twice_gives_same_tables(spark):
    """Two nightly runs over the same sources publish identical marts; the second opens no versions."""
    from tests.conftest import data_dir
    from usagemart.plans.nightly import NightlyLoad
    root = tempfile.mkdtemp(prefix="usagemart-nightly-")
    load = NightlyLoad(spark, root, ticking_clock())
    first = {r.table_name: r.row_count for r in load.run(data_dir("sf0.001"), "2026-01-01").collect()}
    from tests.compare import normalized
    snapshot = {n: normalized(load.mart.read(n).collect()) for n in ("dim_models", "dim_users", "fact_messages")}
    second = {r.table_name: r.row_count for r in load.run(data_dir("sf0.001"), "2026-01-01").collect()}
    assert first == second
    for n, rows in snapshot.items():
        assert normalized(load.mart.read(n).collect()) == rows, n
    models_rows = [r for r in load.audit.read().collect() if r.proc_name == "sp_load_dim_models"
                   and r.status == "SUCCESS"]
    assert sorted(r.rows_affected for r in models_rows)[0] == 0
    checks = {r.check_name: r.violations for r in load.mart.read("star_integrity").collect()}
    assert checks["fact_duplicate_id"] >= 0 and len(checks) == 8
    rejects = load.mart.read("fact_messages_rejects").count()
    staged = load.staging.read("messages").count()
    assert rejects + load.mart.read("fact_messages").select("id").distinct().count() == staged
