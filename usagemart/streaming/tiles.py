"""Dashboard tiles: counts over a trailing look-back from ``as_of``.

A tile has an inclusive lower bound and no upper bound, so future-dated rows
count; no consistency rule applies. The look-back filter is a plain
predicate on the event time, which reaches the scan of a landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import plus_seconds

DEFAULT_AS_OF = "2026-01-01 00:00:00"
PAID_PLANS = ["plan_basic", "plan_ultra"]  # plan ids the VIP tile counts


def since(ts: str, as_of: str, seconds: int):
    return F.col(ts) >= plus_seconds(F.lit(as_of).cast("timestamp_ntz"), -seconds)


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """One row holding the row count (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def messages_last_5m(messages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return count_rows(messages.filter(since("created_at", as_of, 300)), "total_messages")


def errors_last_5m(messages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = messages.filter(F.col("is_error") & since("created_at", as_of, 300))
    return count_rows(rows, "total_error_messages")


def new_users_last_1h(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return count_rows(users.filter(since("created_at", as_of, 3600)), "total_users")


def vip_subscriptions_last_1h(subs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paid subscription rows started in the last hour (rows, not distinct users)."""
    rows = subs.filter(F.col("plan_id").isin(PAID_PLANS) & since("start_time", as_of, 3600))
    return count_rows(rows, "total_vip_users")


def user_trend_24h(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sign-ups of the last day counted per exact creation timestamp."""
    rows = users.filter(since("created_at", as_of, 86400))
    return rows.groupBy("created_at").agg(F.count(F.lit(1)).alias("total_users")) \
               .select("total_users", "created_at")
