"""The nightly load under failures, and the model dimension after each daily copy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from tests.test_audit import ticking_clock
from usagemart import jobs
from usagemart.plans import models_dim
from usagemart.plans.drill import fail_once, rehearse
from usagemart.plans.model_history import dimension_after, replay
from usagemart.plans.nightly import ACTIVITIES, NightlyLoad
from usagemart.schemas import RAW_TABLES
from usagemart.sources.tables import read_table


def mart_tables(load: NightlyLoad) -> dict:
    names = ("dim_models", "dim_users", "dim_date", "fact_messages", "fact_messages_rejects", "star_integrity")
    tables = {n: normalized(load.mart.read(n).collect()) for n in names}
    return tables | {n: normalized(load.reports.read_member("dashboard", n).collect()) for n in ("total_token_cost", "calendar_drilldown")}


def test_drill_ends_with_the_tables_of_a_night_without_failures(spark, tmp_path):
    root, text = data_dir("sf0.001"), "made-up failure:\n" + "x" * 5000 + " 'quoted' "
    calm = NightlyLoad(spark, str(tmp_path / "calm"), ticking_clock())
    calm.run(root, "2026-01-01")
    told = []
    load = NightlyLoad(spark, str(tmp_path / "drill"), ticking_clock(), before_step=fail_once(text))

    def announce():
        rows = load.audit.read().where("status = 'FAILED'").collect()
        told.append(len(rows))
        failed = ACTIVITIES[len(rows) - 1]
        started = {r.proc_name for r in load.audit.read().collect()}
        assert started == set(ACTIVITIES[:len(rows)])  # none after the one that failed
        if failed == "sp_load_dim_users":
            assert load.mart.exists("dim_models") and not load.mart.exists("dim_users")

    assert rehearse(load, root, "2026-01-01", announce) == 7 and told == list(range(1, 8))
    assert mart_tables(load) == mart_tables(calm)
    log = load.audit.read().collect()
    assert sorted((r.proc_name, r.status) for r in log) == sorted(
        (a, s) for a in ACTIVITIES for s in ("RUNNING", "RUNNING", "FAILED", "SUCCESS"))  # completed activities are not repeated
    assert {r.error_message for r in log if r.status == "FAILED"} == {text}
    counts = [{r.proc_name: r.rows_affected for r in rows if r.status == "SUCCESS"} for rows in (log, calm.audit.read().collect())]
    assert counts[0] == counts[1]


def test_drill_job(spark):
    text = "  made-up text, kept as it is\n"
    rows = jobs.nightly_failure_drill(spark, data_dir("sf0.001"), text).orderBy("position").collect()
    assert [(r.position, r.activity, r.notices, r.error_message) for r in rows] == [(i, a, 1, text) for i, a in enumerate(ACTIVITIES, 1)]
    root = data_dir("sf0.001")
    raw = sum(read_table(spark, root, n).count() for n in RAW_TABLES)
    staged = sum(getattr(jobs, f"stage_{n}")(spark, root).count() for n in (
        "users", "subscriptions", "conversations", "messages", "message_reviews", "app_reviews", "model_snapshot"))
    assert [r.rows_affected for r in rows[:2]] == [raw, staged]
    assert rows[2].rows_affected == 0  # the dimension held all earlier copies, and the last one reprices nothing


def test_night_resumes_after_its_last_completed_activity(spark, tmp_path):
    load = NightlyLoad(spark, str(tmp_path), ticking_clock())
    for name in ACTIVITIES[:3]:
        load.audit.run(name, lambda: 1, "2026-01-01")
    assert load.audit.finished("2026-01-01", ACTIVITIES) == list(ACTIVITIES[:3])
    assert load.audit.finished("2026-01-02", ACTIVITIES) == []  # another night begins at the start
    for name in ACTIVITIES[3:]:
        load.audit.run(name, lambda: 1, "2026-01-01")
    assert load.audit.finished("2026-01-01", ACTIVITIES) == []  # a complete night runs anew
    load.audit.run(ACTIVITIES[0], lambda: 1, "2026-01-01")
    assert load.audit.finished("2026-01-01", ACTIVITIES) == [ACTIVITIES[0]]


def test_history_holds_the_dimension_after_every_copy(spark, tmp_path):
    snaps = read_table(spark, data_dir("sf0.001"), "model_snapshots")
    times = sorted(r[0] for r in models_dim.copy_times(snaps).collect())[:14]
    snaps = snaps.where(F.col("copied_at") <= F.lit(times[-1]))
    load = NightlyLoad(spark, str(tmp_path), ticking_clock())
    history = replay(load, snaps)
    logged = load.audit.read().where("status = 'SUCCESS'").orderBy("start_time").collect()
    assert len(logged) == len(times) == load.audit.read().where("status = 'RUNNING'").select("start_time").distinct().count()
    dim = models_dim.initial_dimension(models_dim.stage_copy(snaps, str(times[0])))
    opened = dim.count()
    for at, row in zip(times, logged):
        if at != times[0]:
            dim, inserted = models_dim.apply_copy(dim, models_dim.stage_copy(snaps, str(at)))
            dim = dim.checkpoint()
            opened = inserted.count()
        assert normalized(dimension_after(history, at).collect()) == normalized(dim.collect()), at
        assert row.rows_affected == opened
    assert dimension_after(history, times[0] - dt.timedelta(days=1)).count() == 0
    assert normalized(load.mart.read("dim_models").collect()) == normalized(dim.collect())


def test_model_without_id_stops_the_first_dimension(spark, tmp_path):
    snaps = read_table(spark, data_dir("sf0.001"), "model_snapshots")
    unnamed = models_dim.stage_copy(snaps).limit(1).withColumn("id", F.lit(None).cast("string"))
    load = NightlyLoad(spark, str(tmp_path))
    with pytest.raises(Exception, match="model_id must not be null"):
        load.publish_models(models_dim.initial_dimension(unnamed))
    assert not load.mart.exists("dim_models")
