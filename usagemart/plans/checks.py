"""Data-quality reports: star integrity, subscription terms, orphans, unpriced facts.

Each check is a count over a join or grouping; every report lists all its
checks, zeros included, so a dashboard can alert on any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_rows(counts: list[DataFrame], value: str) -> DataFrame:
    """One (check_name, value) row per column of these single-row frames of counts."""
    return reduce(DataFrame.unionByName, [
        c.select(*[F.col(n).cast("bigint").alias(n) for n in c.columns]).unpivot([], c.columns, "check_name", value)
        for c in counts])


def overlapping_version_pairs(dim_models: DataFrame) -> DataFrame:
    """Unordered pairs of versions of one model whose inclusive date ranges share a day.

    A self-join per model, but only versions that can overlap meet: the join
    is on model_id plus range intersection. The dimension is small and its
    versions per model grow with price changes only.
    """
    a = dim_models.select(F.col("model_id").alias("m"), F.col("model_sk").alias("a_sk"),
                          F.col("effective_start_date").alias("a_s"), F.col("effective_end_date").alias("a_e"))
    b = dim_models.select(F.col("model_id").alias("m2"), F.col("model_sk").alias("b_sk"),
                          F.col("effective_start_date").alias("b_s"), F.col("effective_end_date").alias("b_e"))
    cond = ((F.col("m") == F.col("m2")) & (F.col("a_sk") < F.col("b_sk"))
            & (F.col("a_s") <= F.col("b_e")) & (F.col("b_s") <= F.col("a_e"))
            & (F.col("a_s") <= F.col("a_e")) & (F.col("b_s") <= F.col("b_e")))
    return a.join(F.broadcast(b), cond)


def star_integrity(fact: DataFrame, dim_users: DataFrame, dim_models: DataFrame,
                   dim_date: DataFrame) -> DataFrame:
    """Duplicate keys, null keys, orphan dates and bad price intervals, one row per check."""
    # The calendar has one row per day. One grouping by id answers all questions about the fact.
    dates = dim_date.select(F.col("date_key").alias("_date")).distinct()
    per_id = (fact.select("id", "user_sk", "model_sk", "date_key")
                  .join(F.broadcast(dates), F.col("date_key") == F.col("_date"), "left").groupBy("id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("user_sk").isNull()).alias("no_user"),
                       F.count_if(F.col("model_sk").isNull()).alias("no_model"), F.count_if(F.col("_date").isNull()).alias("no_date")))
    of_fact = per_id.agg(F.count_if(F.col("n") > 1).alias("fact_duplicate_id"),
                         F.coalesce(F.sum("no_user"), F.lit(0)).alias("fact_null_user_sk"),
                         F.coalesce(F.sum("no_model"), F.lit(0)).alias("fact_null_model_sk"),
                         F.coalesce(F.sum("no_date"), F.lit(0)).alias("fact_orphan_date_key"))
    current = (dim_models.groupBy("model_id")
                         .agg(F.count_if(F.col("effective_end_date") < F.col("effective_start_date")).alias("inverted"),
                              F.count_if(F.col("is_current") == 1).alias("current")))
    of_models = current.agg(F.coalesce(F.sum("inverted"), F.lit(0)).alias("models_inverted_interval"),
                            F.count_if(F.col("current") > 1).alias("models_multiple_current"))
    overlaps = overlapping_version_pairs(dim_models).agg(F.count(F.lit(1)).alias("models_overlapping_pair"))
    of_users = (dim_users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                         .agg(F.count_if(F.col("n") > 1).alias("users_duplicate_id")))
    return _as_rows([of_fact, of_models, overlaps, of_users], "violations")


STANDARD_TERM_MONTHS = {"Basic": 3, "Ultra": 12, "Free": 18}  # documented plan lengths


def subscription_term_breaches(dim_users: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Latest subscriptions whose end differs from the plan's standard term, or Active past their end.

    The standard end adds calendar months to start_time and keeps the time of
    day (make_ym_interval; a missing day becomes the month's last day).
    """
    months = F.lit(None).cast("int")
    for plan_type, n in STANDARD_TERM_MONTHS.items():
        months = F.when(F.col("plan_type") == plan_type, n).otherwise(months)
    expected = F.col("start_time") + F.make_ym_interval(F.lit(0), months)
    base = dim_users.select("user_id", "plan_type", "start_time", "end_time", "active_status",
                            expected.alias("expected_end_time"))
    term = (base.filter(months.isNotNull() & ~F.col("end_time").eqNullSafe(F.col("expected_end_time")))
                .withColumn("issue", F.lit("term")))
    past = (base.filter((F.col("active_status") == "Active")
                        & (F.col("end_time") <= F.lit(as_of).cast("timestamp_ntz")))
                .withColumn("issue", F.lit("active_past_end")))
    cols = ["user_id", "issue", "plan_type", "start_time", "end_time", "expected_end_time"]
    return term.select(*cols).unionByName(past.select(*cols))


def orphan_counts(messages: DataFrame, conversations: DataFrame, users: DataFrame,
                  subscriptions: DataFrame, plans: DataFrame, reviews: DataFrame,
                  app_reviews: DataFrame) -> DataFrame:
    """Rows whose references or times break the source relationships, one row per check."""
    conv = conversations.select(F.col("id").alias("_cid"), F.col("created_at").alias("_cat"))
    of_messages = messages.join(conv, F.col("conversation_id") == F.col("_cid"), "left").agg(
        F.count_if(F.col("_cid").isNull()).alias("message_unknown_conversation"),
        F.count_if(F.col("_cat") > F.col("created_at")).alias("message_before_conversation"))
    user_ids = users.select(F.col("id").alias("_uid")).distinct()
    of_conversations = conversations.join(user_ids, F.col("user_id") == F.col("_uid"), "left").agg(
        F.count_if(F.col("user_id").isNotNull() & F.col("_uid").isNull()).alias("conversation_unknown_user"),
        F.count_if(F.col("user_id").isNull()).alias("conversation_null_user"))
    plan_ids = plans.select(F.col("id").alias("_pid"))
    of_subscriptions = (subscriptions.join(user_ids, F.col("user_id") == F.col("_uid"), "left")
                        .join(F.broadcast(plan_ids), F.col("plan_id") == F.col("_pid"), "left").agg(
        F.count_if(F.col("_uid").isNull()).alias("subscription_unknown_user"),
        F.count_if(F.col("_pid").isNull()).alias("subscription_unknown_plan")))
    times = messages.select(F.col("id").alias("_mid"), F.col("created_at").alias("_mat"))
    of_reviews = reviews.join(times, F.col("message_id") == F.col("_mid"), "left").agg(
        F.count_if(F.col("_mid").isNull()).alias("review_unknown_message"),
        F.count_if(F.col("created_at") < F.col("_mat")).alias("review_before_message"))
    of_app_reviews = (app_reviews.join(user_ids, F.col("user_id") == F.col("_uid"), "left_anti")
                                 .agg(F.count(F.lit(1)).alias("app_review_unknown_user")))
    return _as_rows([of_messages, of_conversations, of_subscriptions, of_reviews, of_app_reviews], "rows")


def users_without_subscription(users: DataFrame, subscriptions: DataFrame, conversations: DataFrame,
                               messages: DataFrame) -> DataFrame:
    """Users with no subscription row, with the number of their messages.

    A message belongs to a user through a conversation created no later than
    the message. Messages are counted per conversation first, so the join
    to users carries one row per conversation instead of one per message.
    """
    subscribed = subscriptions.select(F.col("user_id").alias("_su")).distinct()
    lonely = users.join(subscribed, users["id"] == subscribed["_su"], "left_anti") \
                  .select(F.col("id").alias("user_id"), "created_at")
    conv = conversations.select(F.col("id").alias("_cid"), F.col("user_id").alias("_cu"),
                                F.col("created_at").alias("_cat"))
    m = messages.select("conversation_id", F.col("created_at").alias("_mat"))
    per_conv = (m.join(conv, (m["conversation_id"] == conv["_cid"]) & (conv["_cat"] <= m["_mat"]))
                 .groupBy("_cu").agg(F.count(F.lit(1)).alias("messages")))
    return (lonely.join(per_conv, lonely["user_id"] == per_conv["_cu"], "left")
                  .select("user_id", "created_at", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def unpriced_reasons(fact: DataFrame, staged_messages: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Why fact rows carry no price version, counted per (message model_id, reason)."""
    unpriced = fact.filter(F.col("model_sk").isNull()).select("id", "message_created_at")
    m = staged_messages.select(F.col("id").alias("_id"), F.col("model_id").alias("m"))
    rows = unpriced.join(m, unpriced["id"] == m["_id"])
    first = dim_models.groupBy(F.col("model_id").alias("_vm")).agg(
        F.min("effective_start_date").alias("_first"))
    j = rows.join(F.broadcast(first), rows["m"] == first["_vm"], "left")
    reason = (F.when(F.col("m").isNull(), "no_model_id")
               .when(F.col("_vm").isNull(), "unknown_model")
               .when(F.col("message_created_at") < F.col("_first").cast("timestamp_ntz"), "before_history")
               .otherwise("gap"))
    return (j.groupBy(F.col("m").alias("model_id"), reason.alias("reason"))
             .agg(F.count(F.lit(1)).alias("messages")))
