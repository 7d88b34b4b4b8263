"""Change-feed events: de-duplication, payload parsing and the lateness rule.

These functions are plain DataFrame transformations, so the same code runs
on the stored ``cdc_log`` table (batch) and on ``readStream`` micro-batches.

* A change delivered twice shares its ``lsn``; it counts once.
* Payloads are flat JSON objects parsed with a declared schema: a field the
  payload lacks (``latency_ms`` before schema version 2) or a JSON null is
  null, and fields added later never fail the parse. ``added_fields`` finds them,
  and the event functions return them as text when asked to.
* Live metrics count an event only if it was committed at most six hours
  after the time it reports (``counting``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import plus_seconds
from usagemart.schemas import MESSAGE_PAYLOAD, SUBSCRIPTION_PAYLOAD, USER_PAYLOAD, S, struct

MAX_LAG_SECONDS = 6 * 3600


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Changes with redeliveries removed (a repeated lsn counts once)."""
    return changes.dropDuplicates(["lsn"])


def _ts(c: Column) -> Column:
    return c.cast("timestamp_ntz")


PAYLOADS = {"messages": MESSAGE_PAYLOAD, "users": USER_PAYLOAD, "user_subscriptions": SUBSCRIPTION_PAYLOAD}
_OWN_COLUMNS = {"lsn", "commit_ts", "op", "row_id", "batch_id", "created_date"}


def added_fields(changes: DataFrame) -> dict[str, list[str]]:
    """Per source table, the payload fields that its declared schema lacks; few, whatever the number of changes."""
    found = changes.select("source_table", F.explode(F.json_object_keys("payload")).alias("field")).distinct().collect()
    out: dict[str, list[str]] = {}
    for table, field in sorted(map(tuple, found)):
        taken = {*_OWN_COLUMNS, *(n.lower() for n in PAYLOADS[table].fieldNames()), *(n.lower() for n in out.get(table, []))} \
            if table in PAYLOADS else {field.lower()}
        if field.lower() not in taken:
            out.setdefault(table, []).append(field)
    return out


def _parsed(changes: DataFrame, table: str, creates_only: bool, added: Sequence[str]) -> DataFrame:
    """Changes of one table with their payload ``p``, and the ``added`` fields as text in ``more``."""
    rows = changes.filter(F.col("source_table") == table)
    if creates_only:
        rows = rows.filter(F.col("op") == "c")
    rows = rows.withColumn("p", F.from_json("payload", PAYLOADS[table]))
    return rows.withColumn("more", F.from_json("payload", struct(*[(name, S) for name in added]))) if added else rows


def _more(added: Sequence[str]) -> list[Column]:
    return [F.col("more").getField(name).alias(name) for name in added]


def message_events(changes: DataFrame, creates_only: bool = True, added: Sequence[str] = ()) -> DataFrame:
    """Message creations with typed payload fields; or all message changes, with their op (deletes have only an id)."""
    p = _parsed(changes, "messages", creates_only, added)
    return p.select(
        "lsn", "commit_ts", *([] if creates_only else ["op"]), F.when(F.col("op") == "d", F.col("row_id")).otherwise(F.col("p.id")).alias("id"), F.col("p.conversation_id").alias("conversation_id"),
        F.col("p.model_id").alias("model_id"), F.col("p.prompt_tokens").alias("prompt_tokens"),
        F.col("p.completion_tokens").alias("completion_tokens"), F.col("p.is_error").alias("is_error"),
        F.col("p.is_attached_file").alias("is_attached_file"),
        F.col("p.is_ai_generated_file").alias("is_ai_generated_file"),
        _ts(F.col("p.created_at")).alias("created_at"), F.col("p.latency_ms").alias("latency_ms"), *_more(added))


def user_events(changes: DataFrame, creates_only: bool = True, added: Sequence[str] = ()) -> DataFrame:
    """User sign-ups with typed payload fields (a deleted user has only its id)."""
    p = _parsed(changes, "users", creates_only, added)
    return p.select("lsn", "commit_ts", "op", F.when(F.col("op") == "d", F.col("row_id")).otherwise(F.col("p.id")).alias("id"), F.col("p.handle").alias("handle"),
                    F.col("p.grade").alias("grade"), F.col("p.signup_source").alias("signup_source"),
                    _ts(F.col("p.created_at")).alias("created_at"), _ts(F.col("p.updated_at")).alias("updated_at"), *_more(added))


def subscription_events(changes: DataFrame, creates_only: bool = True, added: Sequence[str] = ()) -> DataFrame:
    """Subscription changes with typed payload fields (op kept; deletes have no payload)."""
    p = _parsed(changes, "user_subscriptions", creates_only, added)
    return p.select("lsn", "commit_ts", "op", "row_id", F.col("p.id").alias("id"),
                    F.col("p.user_id").alias("user_id"), F.col("p.plan_id").alias("plan_id"),
                    _ts(F.col("p.start_time")).alias("start_time"), _ts(F.col("p.end_time")).alias("end_time"),
                    F.col("p.active_status").alias("active_status"),
                    _ts(F.col("p.created_at")).alias("created_at"), *_more(added))


def counting(events: DataFrame, ts: str = "created_at") -> DataFrame:
    """Events committed no more than six hours after their own time (earlier is fine)."""
    return events.filter(F.col("commit_ts") <= plus_seconds(F.col(ts), MAX_LAG_SECONDS))


def current_subscriptions(subscription_changes: DataFrame) -> DataFrame:
    """Current state per subscription row: the greatest-lsn event decides; a delete removes the row."""
    from usagemart.operators.keys import latest_per_key
    last = latest_per_key(
        subscription_changes.select("row_id", "lsn", "op", "id", "user_id", "plan_id", "start_time",
                                    "end_time", "active_status"),
        ["row_id"], ["lsn"])
    return (last.filter(F.col("op") != "d")
                .select(F.coalesce("id", "row_id").alias("id"), "user_id", "plan_id", "start_time", "end_time",
                        "active_status", F.col("lsn").alias("last_lsn")))
