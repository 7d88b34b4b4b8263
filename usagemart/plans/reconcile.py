"""Comparing the live track, fed by changes, with the fact that the nightly load builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import rtrim_id
from usagemart.operators.keys import latest_per_key
from usagemart.plans.staging import consistency_reason
from usagemart.schemas import MESSAGE_PAYLOAD

_COMPARED = ["prompt_tokens", "completion_tokens", "is_error", "is_attached_file", "is_ai_generated_file"]


def live_messages(landed: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages as the last change of each left them; ``changes`` come after all that has landed, deleted ones go."""
    newer = (changes.where("source_table = 'messages'").withColumn("p", F.from_json("payload", MESSAGE_PAYLOAD))
                    .select("lsn", "op", rtrim_id("row_id").alias("id"), *[F.col(f"p.{c}").alias(c) for c in _COMPARED],
                            F.col("p.created_at").cast("timestamp_ntz").alias("created_at"), F.lit(1).alias("feed")))
    older = landed.select("lsn", "op", rtrim_id("id").alias("id"), *_COMPARED, "created_at", F.lit(0).alias("feed"))
    return latest_per_key(older.unionByName(newer), ["id"], ["feed", "lsn"]).where("op != 'd'")


def reconcile(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Messages, errors and tokens of both sides per day and outcome of the comparison.

    Outcomes: ``same``, ``differs``, ``rejected`` (staged, but not fit for the
    fact), ``only_live`` and ``only_batch``.
    """
    a = live.select("id", F.struct(*_COMPARED).alias("live"), F.to_date("created_at").alias("live_day"))
    b = staged.select("id", F.when(consistency_reason().isNull(), F.struct(*_COMPARED)).alias("batch"),
                      F.to_date("created_at").alias("staged_day"), F.lit(True).alias("is_staged"))
    has_live, has_batch = F.col("live").isNotNull(), F.col("batch").isNotNull()
    outcome = (F.when(has_live & has_batch, F.when(F.col("live") == F.col("batch"), "same").otherwise("differs"))
                .when(has_live & F.col("is_staged"), "rejected").when(has_live, "only_live").when(has_batch, "only_batch"))

    def tokens(side: str):
        both = F.coalesce(f"{side}.prompt_tokens", F.lit(0)).cast("bigint") + F.coalesce(f"{side}.completion_tokens", F.lit(0))
        return F.sum(both).alias(f"{side}_tokens")

    return (a.join(b, "id", "full").withColumn("outcome", outcome).where("outcome is not null")
             .groupBy(F.coalesce("staged_day", "live_day").alias("day"), "outcome")
             .agg(F.count(F.lit(1)).alias("messages"), F.count_if("live.is_error").alias("live_errors"),
                  F.count_if("batch.is_error").alias("batch_errors"), tokens("live"), tokens("batch")))
