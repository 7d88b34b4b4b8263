"""The message fact: consistent messages with keys, exact costs and latest feedback.

Plan shape (two shuffles of the message side, none for the dimensions):

* staged messages are de-duplicated by id, which leaves them hash-partitioned
  by id; reviews, reduced to the newest per message with a map-side
  combining aggregation, join on that id with the "review at or after the
  message" test in the join condition, so only the reviews side shuffles.
  If any review passes that test the newest one does, so ranking before the
  join is exact and saves a second scan of messages;
* conversations join dim_users first (the smaller side shuffles on user_id),
  then messages join that on conversation_id with the time guard as part of
  the join condition; adaptive skew handling splits the conversation that
  holds a tenth of all messages;
* price versions are broadcast (checked size) and matched by model and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import date_key, token_cost
from usagemart.operators.joins import join_point_in_time
from usagemart.operators.keys import latest_per_key
from usagemart.plans.staging import consistent_messages
from usagemart.schemas import FACT_MESSAGES


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per message, the newest review (ties to the greatest review id)."""
    top = latest_per_key(reviews.select("message_id", "created_at", "id", "rating", "category"),
                         ["message_id"], ["created_at", "id"])
    return top.select(F.col("message_id").alias("_r_message_id"), F.col("created_at").alias("_r_at"),
                      F.col("rating").alias("last_rating"), F.col("category").alias("last_category"))


def conversation_users(convos: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Each conversation with its start time and its user's surrogate key (null when unsubscribed)."""
    du = dim_users.select(F.col("user_id").alias("_du_user_id"), "user_sk")
    c = convos.select(F.col("id").alias("_c_id"), F.col("user_id").alias("_c_user_id"),
                      F.col("created_at").alias("_c_at"))
    return (c.join(du, c["_c_user_id"] == du["_du_user_id"], "left")
             .select("_c_id", "_c_at", "_c_user_id", "user_sk"))


def attach_conversations(messages: DataFrame, conv_users: DataFrame) -> DataFrame:
    """Left join messages to their conversation, valid only if it began no later than the message."""
    cond = (F.col("conversation_id") == F.col("_c_id")) & (F.col("_c_at") <= F.col("created_at"))
    return messages.join(conv_users, cond, "left")


def build_fact(messages: DataFrame, convos: DataFrame, reviews: DataFrame, dim_users: DataFrame,
               dim_models: DataFrame, boundary: str = "midnight") -> DataFrame:
    """The fact from staged messages, conversations and reviews plus the two dimensions.

    One row per consistent message and matching price version; a message with
    no matching version gives one row with null model key, model id and costs.
    """
    m = consistent_messages(messages)
    # Reviews first: staged messages are already hash-partitioned by id, so this
    # join shuffles only the reviews side.
    r = latest_reviews(reviews)
    with_reviews = m.join(
        r, (F.col("id") == F.col("_r_message_id")) & (F.col("_r_at") >= F.col("created_at")), "left")
    with_users = attach_conversations(with_reviews, conversation_users(convos, dim_users))
    versions = dim_models.select(
        "model_sk", F.col("model_id").alias("_v_model_id"), "effective_start_date", "effective_end_date",
        F.col("prompt_price_per_1k").alias("_v_pp"), F.col("completion_price_per_1k").alias("_v_cp"))
    priced = join_point_in_time(with_users, versions, "model_id", "_v_model_id", "created_at",
                                "effective_start_date", "effective_end_date", boundary)
    return priced.select("user_sk", *fact_columns()).select(*[F.col(f.name).cast(f.dataType) for f in FACT_MESSAGES.fields])


def fact_columns() -> list[Column]:
    """The fact's columns but the user key, from messages with their review and their price version (``_v_`` columns)."""
    return [date_key("created_at").alias("date_key"), F.col("model_sk"), F.col("id"), F.col("conversation_id"),
            F.col("_v_model_id").alias("model_id"), F.col("prompt_tokens"), F.col("completion_tokens"), F.col("is_error"),
            F.col("is_attached_file"), F.col("is_ai_generated_file"),
            token_cost("prompt_tokens", "_v_pp").alias("prompt_token_prices"),
            token_cost("completion_tokens", "_v_cp").alias("completion_token_prices"),
            F.col("last_rating"), F.col("last_category"), F.col("created_at").alias("message_created_at")]
