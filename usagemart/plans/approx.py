"""Approximate reports for very large histories.

* distinct users per day: HyperLogLog sketches (``hll_sketch_agg``, exact coupon lists
  at small counts, about 0.8% relative error at large ones);
* token percentiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy users: a frequent-items sketch (``approx_top_k``);
* monthly cost: a Bernoulli sample of fact rows scaled back up.

All of them are single-pass aggregations with bounded per-group state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import month_key, row_cost

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error


def approx_daily_active_users(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null user_sk per day from one HyperLogLog sketch per day."""
    return (fact.groupBy("date_key")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_sk", lg_k)).cast("double").alias("approx_users")))


def approx_token_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of prompt and completion tokens per model_id (rank error 1 / accuracy)."""
    qs = [0.5, 0.9, 0.99]
    g = fact.groupBy("model_id").agg(
        F.percentile_approx("prompt_tokens", qs, accuracy).alias("p"),
        F.percentile_approx("completion_tokens", qs, accuracy).alias("c"))
    return g.select(
        "model_id",
        *[F.col("p")[i].cast("int").alias(f"prompt_p{int(q * 100)}") for i, q in enumerate(qs)],
        *[F.col("c")[i].cast("int").alias(f"completion_p{int(q * 100)}") for i, q in enumerate(qs)])


def approx_heavy_users(messages: DataFrame, conversations: DataFrame, report_share: float = 0.0075,
                       tracked: int = 10_000) -> DataFrame:
    """Users behind at least ``report_share`` of all messages, estimated with a frequent-items sketch.

    A sketch of ``tracked`` items misses a count by a few hundredths of a percent
    of all messages, so reporting at 0.75% returns every user above 1% and none
    below 0.5%. One pass gives the sketch and the total.
    """
    conv = conversations.select(F.col("id").alias("_cid"), "user_id")
    owned = messages.select("conversation_id").join(conv, F.col("conversation_id") == F.col("_cid"), "left")
    most = int(1 / report_share) + 2  # more users cannot have that share, with one place for messages of nobody
    top = owned.agg(F.call_function("approx_top_k", F.col("user_id"), F.lit(most), F.lit(tracked)).alias("top"),
                    F.count(F.lit(1)).alias("total"))
    return (top.select("total", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= report_share * F.col("total")))
               .select(F.col("item").alias("user_id"), F.col("count").cast("double").alias("approx_messages")))


def sampled_cost_estimate(fact: DataFrame, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """Monthly cost estimated from an independent ``fraction`` sample of fact rows."""
    kept = fact.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (kept.groupBy(month_key("message_created_at").alias("month"))
                .agg(F.count(F.lit(1)).alias("sample_rows"),
                     (F.sum(row_cost()).cast("double") / F.lit(fraction)).alias("est_cost")))
