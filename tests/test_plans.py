"""Physical plans of the jobs avoid the operators that do not scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from usagemart import jobs

# Jobs that write tables or train a model are checked elsewhere; their plans are not one DataFrame.
WRITERS = {"ingest_raw_snapshot", "nightly_mart_refresh", "audited_mart_load", "refresh_reports",
           "cdc_land_changes", "churn_risk_scores"}

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
              and n not in WRITERS and n not in {"source_fingerprint"})


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_nested_loop_or_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan, op


def test_reports_read_only_their_columns_of_the_fact(spark):
    plan = jobs.total_token_cost(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "prompt_token_prices" in plan and "last_category" not in plan and "conversation_id" not in plan


def test_report_on_one_month_reads_one_month(spark):
    root = data_dir("sf0.001")
    report = jobs.slice_star_measures(spark, root, by=("provider",), months=("202511", "202511"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    of_month = jobs._mart(spark, root).fact_of_months("202511", "202511")
    assert {f.rsplit("/", 2)[1] for f in of_month.inputFiles()} > {"month=202511"}  # all files, before pruning
    assert {r[0].rsplit("/", 2)[1] for r in of_month.selectExpr("input_file_name()").distinct().collect()} == {"month=202511"}
    want = jobs.load_fact_messages(spark, root).where("date_key like '202511%'").count()
    assert report.where("sliced_by = ''").first().messages == want > 0


def test_integrity_check_reads_the_fact_once(spark):
    plan = jobs.check_star_integrity(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("usagemart-fact-") == 1


def test_quota_breaches_order_messages_by_day_only(spark):
    from usagemart.plans import spend
    # Made-up usage: 60 tokens on the first day, 30 and 30 on the second, 5 on the third, of 100 allowed.
    messages = spark.sql("""SELECT id, 1L AS conversation_id, CAST(at AS timestamp) AS created_at, tokens AS prompt_tokens, 0 AS completion_tokens
        FROM VALUES (1L, '2024-03-01 10:00:00', 60), (2L, '2024-03-02 09:00:00', 30), (3L, '2024-03-02 11:00:00', 30),
                    (4L, '2024-03-03 08:00:00', 5), (5L, '2024-04-01 08:00:00', 90) AS t(id, at, tokens)""")
    conversations = spark.sql("SELECT 1L AS id, 7L AS user_id, timestamp'2024-03-01 00:00:00' AS created_at")
    subscriptions = spark.sql("SELECT 1L AS id, 7L AS user_id, 1L AS plan_id, timestamp'2024-01-01 00:00:00' AS start_time")
    found = spend.quota_breaches(messages, conversations, subscriptions, spark.sql("SELECT 1L AS id, 100 AS monthly_token_limit"))
    assert [(r.month, r.message_id, r.tokens_used, r.tokens_after) for r in found.collect()] == [("2024-03", 3, 120, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    ordered = [line for line in plan.splitlines() if "Window [" in line and "created_at" in line]
    assert ordered and all("day#" in line for line in ordered)


def test_messages_are_shuffled_before_repeats_collapse(spark):
    from usagemart.plans import staging
    from usagemart.sources.tables import Sources
    staged = staging.stage_messages(Sources(spark, data_dir("sf0.001")).messages)
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" in plan
    assert "Aggregate" not in plan[plan.index("Exchange"):] and "Sort" not in plan[plan.index("Exchange"):]


def test_fact_does_not_store_messages_first(spark):
    from usagemart.plans.mart import Mart
    mart = Mart(spark, data_dir("sf0.001"))
    assert mart.fact.count() > 0 and "messages" not in vars(mart)


def test_tasks_get_parts_that_fit_in_memory(spark):
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:  # about 35 MB of text that does not compress
        rows = spark.range(500_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition("id")
        assert rows.select(F.spark_partition_id().alias("part"), "text").where("text > ''").groupBy("part").count().count() > 1
    finally:
        spark.conf.set(setting, before)


def test_conversations_join_without_sorting_messages(spark):
    from usagemart.plans import fact
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if conversations were too many to broadcast
    try:
        messages = spark.range(1000).selectExpr("id", "id % 50 AS conversation_id", "timestamp'2025-01-02 00:00:00' AS created_at")
        talks = spark.range(40).selectExpr("id AS _c_id", "timestamp'2025-01-01 00:00:00' AS _c_at", "id AS user_sk")
        joined = fact.attach_conversations(messages, talks)
        assert sum(r.user_sk is not None for r in joined.collect()) == 800
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ShuffledHashJoin" in plan and "Sort " not in plan
    finally:
        spark.conf.set(setting, before)


def test_past_facts_get_prices_after_their_shuffles(spark):
    from usagemart.plans.backfill import Nights
    rows = jobs._night_tables(spark, data_dir("sf0.001"), Nights())["fact_messages"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 3 and "model_id" in joins[0] and "staged-messages" not in plan


@pytest.mark.parametrize("name", ["quota_breaches", "orphan_report"])
def test_jobs_read_messages_without_storing_them(spark, name):
    found = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert found.inputFiles() and not [f for f in found.inputFiles() if "staged-messages" in f]
