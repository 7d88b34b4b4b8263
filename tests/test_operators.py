"""Generic operators: dense keys, top-1 per key, typed staging, appends and the star join."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from usagemart.operators.keys import dense_key, latest_per_key
from usagemart.operators.publish import append_rows
from usagemart.plans import reports
from usagemart.plans.mart import Mart
from usagemart.plans.staging import stage_types
from usagemart.schemas import PIPELINE_LOGS


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.text(alphabet="ab9Z ", min_size=0, max_size=4), min_size=1, max_size=60, unique=True),
       parts=st.integers(min_value=1, max_value=9))
def test_dense_key_is_a_global_row_number(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.sk for r in dense_key(df, ["k"], "sk", partitions=parts).collect()}
    want = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    assert got == want


def test_latest_per_key_breaks_ties_by_greatest_id(spark):
    df = spark.createDataFrame([("u", 1, "a", "x"), ("u", 2, "b", "y"), ("u", 2, "c", "z"), ("v", None, "d", "w")],
                               "k string, t int, id string, payload string")
    got = {r.k: (r.t, r.id, r.payload) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {"u": (2, "c", "z"), "v": (None, "d", "w")}


def test_stage_types_routes_bad_values(spark):
    raw = spark.createDataFrame([("1", "2026-01-01 00:00:00"), ("x", "2026-01-02 00:00:00"), (None, "nope")],
                                "grade string, created_at string")
    schema = __import__("pyspark.sql.types", fromlist=["StructType"]).StructType.fromJson(
        {"type": "struct", "fields": [{"name": "grade", "type": "integer", "nullable": True, "metadata": {}},
                                      {"name": "created_at", "type": "timestamp_ntz", "nullable": True,
                                       "metadata": {}}]})
    good, rejects = stage_types(raw, schema, on_error="reject")
    assert [(r.grade, r.created_at.day) for r in good.collect()] == [(1, 1)]
    assert sorted(tuple(r.reject_columns) for r in rejects.collect()) == [("created_at",), ("grade",)]
    strict, _ = stage_types(raw, schema)
    with pytest.raises(Exception):
        strict.collect()


def test_append_rows_fills_omitted_columns(spark):
    path = tempfile.mkdtemp(prefix="usagemart-append-") + "/log"
    n = append_rows(spark.createDataFrame([("sp_x", "RUNNING")], "proc_name string, status string"), path,
                    PIPELINE_LOGS)
    assert n == 1
    (row,) = spark.read.parquet(path).collect()
    assert row.proc_name == "sp_x" and row.end_time is None and row.rows_affected is None


def test_star_join_keeps_every_fact_row(spark):
    m = Mart(spark, data_dir("sf0.001"))
    star = reports.star_join(m.fact, m.dim_users, m.dim_models, m.dim_date)
    assert star.count() == m.fact.count()
    assert star.filter(F.col("user_sk").isNotNull() & F.col("user_id").isNull()).count() == 0


def test_plan_history_splits_a_hot_user(spark):
    """One made-up user holds most subscriptions; versions and next starts still follow (start, id) order."""
    import datetime as dt
    from usagemart.plans.users_dim import plan_history
    base = dt.datetime(2026, 1, 1)
    rows = [(f"s{i:04d}", "hot", "plan_free", base + dt.timedelta(days=i // 2), None, "Active") for i in range(400)]
    rows += [("t1", "cold", "plan_basic", base, None, "Active"), ("t0", "cold", "plan_ultra", base, None, "Active")]
    df = spark.createDataFrame(rows, "id string, user_id string, plan_id string, start_time timestamp_ntz, "
                                     "end_time timestamp_ntz, active_status string").repartition(8)
    got = {(r.user_id, r.version): (r.subscription_id, r.valid_to) for r in plan_history(df).collect()}
    assert got[("cold", 1)] == ("t0", base) and got[("cold", 2)] == ("t1", None)
    assert got[("hot", 1)] == ("s0000", base) and got[("hot", 2)] == ("s0001", base + dt.timedelta(days=1))
    assert got[("hot", 400)] == ("s0399", None) and len(got) == 402
