"""Staging: prune free text, trim identifiers, derive message flags.

Each function maps one raw table to its staged form. They are projections
and, for messages, one distinct, so Catalyst prunes the dropped text columns
straight out of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import WHITE_SPACE, has_text, rtrim_id


def stage_users(users: DataFrame) -> DataFrame:
    """Drop handle and bio; trim the id; keep grade, source and times as they are."""
    return users.select(rtrim_id("id").alias("id"), "grade", "signup_source", "created_at", "updated_at")


def stage_subscriptions(subs: DataFrame) -> DataFrame:
    """Trim trailing space from the ids; statuses and times stay as given."""
    return subs.select(
        rtrim_id("id").alias("id"), rtrim_id("user_id").alias("user_id"),
        rtrim_id("plan_id").alias("plan_id"), "start_time", "end_time", "active_status")


def stage_conversations(convos: DataFrame) -> DataFrame:
    """Drop titles; keep id, user and start time (even when later than its messages)."""
    return convos.select(rtrim_id("id").alias("id"), rtrim_id("user_id").alias("user_id"), "created_at")


def stage_message_reviews(reviews: DataFrame) -> DataFrame:
    """Drop comments; rating and category stay raw text; the fact load decides validity."""
    return reviews.select(rtrim_id("id").alias("id"), rtrim_id("message_id").alias("message_id"),
                          "rating", "category", "created_at")


def stage_app_reviews(reviews: DataFrame) -> DataFrame:
    """Drop comment and app version; the rating stays raw text."""
    return reviews.select(rtrim_id("id").alias("id"), rtrim_id("user_id").alias("user_id"),
                          "rating", "created_at")


def stage_messages(messages: DataFrame) -> DataFrame:
    """Drop content and text logs, derive the three flags, collapse exact repeats.

    A flag is true when its text log holds a non-white-space character. Token
    counts stay as given (negatives and nulls included). Rows that share an id
    are exact copies, so repeats collapse by id. Repeats are rare, so combining
    them before the shuffle would sort every row for nothing: rows are shuffled
    first. The stage stays hash-partitioned by id, which the fact's review join
    reuses without another shuffle.
    """
    return messages.select(
        rtrim_id("id").alias("id"),
        rtrim_id("conversation_id").alias("conversation_id"),
        rtrim_id("model_id").alias("model_id"),
        "prompt_tokens", "completion_tokens",
        has_text("error_text").alias("is_error"),
        has_text("attached_file").alias("is_attached_file"),
        has_text("generated_file").alias("is_ai_generated_file"),
        "created_at",
    ).repartition("id").dropDuplicates(["id"])


def stage_types(df: DataFrame, schema, on_error: str = "fail") -> tuple[DataFrame, DataFrame | None]:
    """Cast raw columns to the declared types.

    ``on_error="fail"`` uses strict casts, so a value that does not convert
    fails the job. ``on_error="reject"`` uses ``try_cast``: rows where a
    non-null value does not convert go to the returned rejects frame, with
    the names of the offending columns in ``reject_columns``; the others are
    returned typed.
    """
    if on_error == "fail":
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), None
    if on_error != "reject":
        raise ValueError(f"unknown on_error {on_error!r}")
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
           for f in schema.fields]
    marked = df.select("*", F.array_compact(F.array(*bad)).alias("reject_columns"))
    good = marked.filter(F.size("reject_columns") == 0).select(*typed)
    rejects = marked.filter(F.size("reject_columns") > 0)
    return good, rejects


def typed_feedback(message_reviews: DataFrame, app_reviews: DataFrame) -> DataFrame:
    """Every review with its rating as an integer, or marked as rejected when the text is not a whole number.

    White space around the number and zeros after a decimal point are accepted;
    a missing rating is no error. ``rating_text`` keeps what was given.
    """
    def of(name: str, reviews: DataFrame) -> DataFrame:
        return reviews.select(F.lit(name).alias("source_table"), rtrim_id("id").alias("id"), F.col("rating").alias("rating_text"))

    number = F.regexp_extract(F.trim("rating_text", F.lit(WHITE_SPACE)), r"^([+-]?[0-9]+)(\.0+)?$", 1)
    rows = of("message_reviews", message_reviews).unionByName(of("app_reviews", app_reviews))
    return (rows.withColumn("rating", number.try_cast("int"))
                .withColumn("rejected", F.col("rating_text").isNotNull() & F.col("rating").isNull()))


def consistency_reason(is_error: str = "is_error", completion: str = "completion_tokens"):
    """Why a staged message fails the token rule, or null when it is consistent.

    Errors must have exactly 0 completion tokens and successes more than 0.
    """
    c = F.col(completion)
    e = F.col(is_error)
    return (F.when(c.isNull(), "null_completion")
             .when(e & (c != 0), "error_with_completion")
             .when(~e & (c <= 0), "success_without_completion"))


def consistent_messages(staged: DataFrame) -> DataFrame:
    """Staged messages that satisfy the token rule; the input of the fact."""
    e = F.col("is_error")
    c = F.col("completion_tokens")
    return staged.filter((e & (c == 0)) | (~e & (c > 0)))


def quarantine_inconsistent(staged: DataFrame) -> DataFrame:
    """Staged messages the fact drops, with the reason; together with the fact input they partition the stage."""
    return (staged.withColumn("reason", consistency_reason())
                  .filter(F.col("reason").isNotNull())
                  .select("id", "reason", "is_error", "prompt_tokens", "completion_tokens", "created_at"))
