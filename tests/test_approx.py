"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from usagemart import jobs
from usagemart.plans import approx
from usagemart.plans.mart import Mart


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_users_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = jobs.daily_active_users(spark, root)
    est = jobs.approx_daily_active_users(spark, root)
    j = exact.join(est, "date_key", "full")
    assert j.filter(F.col("active_users").isNull() | F.col("approx_users").isNull()).count() == 0
    bad = j.filter(F.abs(F.col("approx_users") - F.col("active_users")) > 0.05 * F.col("active_users"))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_token_percentiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    fact = Mart(spark, root).fact.select("model_id", "prompt_tokens", "completion_tokens").toPandas()
    est = approx.approx_token_percentiles(Mart(spark, root).fact).toPandas()
    for _, row in est.iterrows():
        g = fact[fact.model_id.isna()] if row.model_id is None else fact[fact.model_id == row.model_id]
        for col, prefix in [("prompt_tokens", "prompt"), ("completion_tokens", "completion")]:
            vals = g[col].dropna()
            for q in (50, 90, 99):
                v = row[f"{prefix}_p{q}"]
                if vals.empty:
                    assert v is None or v != v
                    continue
                assert (vals <= v).mean() >= q / 100 - 0.01
                assert (vals < v).mean() <= q / 100 + 0.01
                assert v in set(vals)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_heavy_users_guarantee(spark, scale):
    root = data_dir(scale)
    m = Mart(spark, root)
    conv = m.conversations.select(F.col("id").alias("_cid"), "user_id")
    owned = m.messages.join(conv, F.col("conversation_id") == F.col("_cid"), "left")
    total = m.messages.count()
    exact = {r.user_id: r.n for r in owned.filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.user_id: r.approx_messages for r in jobs.approx_heavy_users(spark, root).collect()}
    for u, n in exact.items():
        if n >= 0.01 * total:
            assert u in got
    for u, est in got.items():
        assert exact[u] >= 0.005 * total
        assert abs(est - exact[u]) <= 0.001 * total


def test_heavy_users_with_more_users_than_the_sketch_tracks(spark):
    """The sketch drops rare users, and misses a frequent one's count by no more than its bound."""
    rows = [("hot", "hot")] * 300 + [(f"c{i}", f"u{i}") for i in range(650)] + [("nobody", None)] * 50  # made-up ids
    sent = spark.createDataFrame(rows, "conversation_id string, user_id string").repartition(4)
    conversations = sent.select(F.col("conversation_id").alias("id"), "user_id").distinct()
    found = approx.approx_heavy_users(sent, conversations, report_share=0.1, tracked=64).collect()
    assert [r.user_id for r in found] == ["hot"]
    assert abs(found[0].approx_messages - 300) <= 3.5 * 1000 / 64


def test_sampled_cost_keeps_about_one_percent(spark):
    root = data_dir("sf0.1")
    fact_rows = Mart(spark, root).fact.count()
    kept = jobs.sampled_cost_estimate(spark, root).agg(F.sum("sample_rows")).first()[0]
    assert abs(kept - 0.01 * fact_rows) <= 5 * (0.01 * fact_rows) ** 0.5 + 5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_sessions_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = jobs.active_sessions(spark, root)
    est = jobs.approx_active_sessions_stream(spark, root)
    j = exact.join(est, "bucket_start", "full")
    assert j.filter(F.col("sessions").isNull() | F.col("approx_sessions").isNull()).count() == 0
    assert j.filter(F.abs(F.col("approx_sessions") - F.col("sessions")) > 0.05 * F.col("sessions")).count() == 0
