"""The user dimension (type 1: rebuilt on every load) and the plan history view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.operators.keys import dense_key, latest_per_key
from usagemart.schemas import DIM_USERS


def latest_subscription(subs: DataFrame) -> DataFrame:
    """Per user, the subscription with the greatest start_time, ties to the greatest id.

    Status and future starts are not considered: the latest term wins as it is.
    """
    return latest_per_key(subs.select("user_id", "start_time", "id", "plan_id", "end_time", "active_status"),
                          ["user_id"], ["start_time", "id"])


def latest_app_rating(app_reviews: DataFrame) -> DataFrame:
    """Per user, the rating text of the newest app review, ties to the greatest id."""
    latest = latest_per_key(app_reviews.select("user_id", "created_at", "id", "rating"),
                            ["user_id"], ["created_at", "id"])
    return latest.select("user_id", F.col("rating").alias("user_last_rating"))


def plan_lookup(plans: DataFrame) -> DataFrame:
    """The plan attributes the dimension carries, keyed by exact plan id."""
    return plans.select(F.col("id").alias("plan_id"), "plan_type", "monthly_token_limit")


def build_dim_users(subs: DataFrame, app_reviews: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per subscribed user: latest subscription, its plan, latest app rating and a dense key.

    plans is a small reference table but it still joins without a broadcast
    hint; adaptive execution broadcasts it from its measured size.
    """
    latest = latest_subscription(subs)
    rows = (latest.join(latest_app_rating(app_reviews), "user_id", "left")
                  .join(plan_lookup(plans), "plan_id", "left"))
    keyed = dense_key(rows, ["user_id"], "user_sk")
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in DIM_USERS.fields])


def plan_history(subs: DataFrame) -> DataFrame:
    """Per user, one version per subscription in (start_time, id) order, valid until the next start.

    A per-user window would put every subscription of a very active account
    into one task. Instead every row gets its global position in (user_id,
    start_time, id) order from the range-partitioned dense numbering, which
    splits a hot user across partitions; the version is the position minus
    the user's first position (a combining aggregation) plus one, and the next
    version's start comes from an equi-join on position + 1, which is
    hash-distributed by position rather than by user.
    """
    rows = subs.select("user_id", "start_time", "id", "plan_id", "end_time", "active_status")
    pos = dense_key(rows, ["user_id", "start_time", "id"], "position")
    first = pos.groupBy(F.col("user_id").alias("_fu")).agg(F.min("position").alias("_first"))
    nxt = pos.select((F.col("position") - 1).alias("_prev_pos"), F.col("user_id").alias("_nu"),
                     F.col("start_time").alias("valid_to"))
    return (pos.join(first, pos["user_id"].eqNullSafe(first["_fu"]))
               .join(nxt, (F.col("position") == F.col("_prev_pos")) & F.col("user_id").eqNullSafe(F.col("_nu")), "left")
               .select("user_id", (F.col("position") - F.col("_first") + 1).cast("int").alias("version"),
                       F.col("id").alias("subscription_id"), "plan_id", F.col("start_time").alias("valid_from"),
                       "valid_to", "end_time", "active_status"))
