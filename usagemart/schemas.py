"""Declared schemas of the source, staging, mart and audit tables.

Every table the library reads or writes has its schema written down here, so
a source column that changes type fails the load instead of being cast, and
every writer emits its columns by name in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
PRICE = T.DecimalType(18, 6)
COST = T.DecimalType(34, 11)
TOTAL = T.DecimalType(38, 11)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- sources
SOURCE = {
    "users": struct(
        ("id", S), ("handle", S), ("grade", I), ("signup_source", S),
        ("created_at", TS), ("updated_at", TS), ("bio", S),
    ),
    "plans": struct(
        ("id", S), ("plan_type", S), ("monthly_token_limit", I),
        ("price_usd_month", T.DecimalType(10, 2)), ("description", S),
    ),
    "user_subscriptions": struct(
        ("id", S), ("user_id", S), ("plan_id", S), ("start_time", TS),
        ("end_time", TS), ("active_status", S), ("created_at", TS),
    ),
    "convos": struct(("id", S), ("user_id", S), ("title", S), ("created_at", TS)),
    "messages": struct(
        ("id", S), ("conversation_id", S), ("model_id", S), ("prompt_tokens", I),
        ("completion_tokens", I), ("error_text", S), ("attached_file", S),
        ("generated_file", S), ("content", S), ("created_at", TS),
    ),
    "message_reviews": struct(
        ("id", S), ("message_id", S), ("rating", S), ("category", S),
        ("comment", S), ("created_at", TS),
    ),
    "app_reviews": struct(
        ("id", S), ("user_id", S), ("rating", S), ("comment", S),
        ("app_version", S), ("created_at", TS),
    ),
    "model_snapshots": struct(
        ("snapshot_date", D), ("copied_at", TS), ("id", S), ("provider", S),
        ("prompt_price_per_1k", PRICE), ("completion_price_per_1k", PRICE),
        ("max_context_window", I), ("updated_at", TS),
    ),
    "load_logs": struct(
        ("proc_name", S), ("status", S), ("start_time", TS), ("end_time", TS),
        ("rows_affected", I), ("error_message", S),
    ),
    "cdc_log": struct(
        ("lsn", L), ("commit_ts", TS), ("source_table", S), ("op", S),
        ("row_id", S), ("payload", S), ("schema_version", I),
    ),
    "landed_messages": struct(
        ("lsn", L), ("commit_ts", TS), ("op", S), ("id", S), ("conversation_id", S), ("model_id", S),
        ("prompt_tokens", I), ("completion_tokens", I), ("is_error", B), ("is_attached_file", B),
        ("is_ai_generated_file", B), ("created_at", TS),
    ),
}

# The eight operational tables copied nightly into the raw layer.
RAW_TABLES = (
    "users", "plans", "user_subscriptions", "convos", "messages",
    "message_reviews", "app_reviews", "model_snapshots",
)

# ---------------------------------------------------------------- staging
STAGED = {
    "users": struct(
        ("id", S), ("grade", I), ("signup_source", S), ("created_at", TS), ("updated_at", TS),
    ),
    "user_subscriptions": struct(
        ("id", S), ("user_id", S), ("plan_id", S), ("start_time", TS),
        ("end_time", TS), ("active_status", S),
    ),
    "convos": struct(("id", S), ("user_id", S), ("created_at", TS)),
    "messages": struct(
        ("id", S), ("conversation_id", S), ("model_id", S), ("prompt_tokens", I),
        ("completion_tokens", I), ("is_error", B), ("is_attached_file", B),
        ("is_ai_generated_file", B), ("created_at", TS),
    ),
    "message_reviews": struct(
        ("id", S), ("message_id", S), ("rating", S), ("category", S), ("created_at", TS),
    ),
    "app_reviews": struct(("id", S), ("user_id", S), ("rating", S), ("created_at", TS)),
    "models": struct(
        ("id", S), ("provider", S), ("prompt_price_per_1k", PRICE),
        ("completion_price_per_1k", PRICE), ("max_context_window", I), ("updated_at", TS),
    ),
}

# ---------------------------------------------------------------- mart
DIM_MODELS = T.StructType([
    T.StructField("model_sk", L, True),
    T.StructField("model_id", S, False),
    T.StructField("provider", S, True),
    T.StructField("prompt_price_per_1k", PRICE, True),
    T.StructField("completion_price_per_1k", PRICE, True),
    T.StructField("max_context_window", I, True),
    T.StructField("effective_start_date", D, False),
    T.StructField("effective_end_date", D, False),
    T.StructField("is_current", I, False),
])

DIM_USERS = struct(
    ("user_sk", L), ("user_id", S), ("plan_id", S), ("user_last_rating", S),
    ("plan_type", S), ("monthly_token_limit", I), ("start_time", TS),
    ("end_time", TS), ("active_status", S),
)

DIM_DATE = struct(
    ("date_key", S), ("full_date", D), ("year", I), ("quarter", I), ("quarter_name", S),
    ("month", I), ("month_name", S), ("day_of_month", I), ("day_of_week", I),
    ("day_name", S), ("is_weekend", B),
)

FACT_MESSAGES = struct(
    ("user_sk", L), ("date_key", S), ("model_sk", L), ("id", S), ("conversation_id", S),
    ("model_id", S), ("prompt_tokens", I), ("completion_tokens", I), ("is_error", B),
    ("is_attached_file", B), ("is_ai_generated_file", B),
    ("prompt_token_prices", COST), ("completion_token_prices", COST),
    ("last_rating", S), ("last_category", S), ("message_created_at", TS),
)

PIPELINE_LOGS = struct(
    ("proc_name", S), ("status", S), ("start_time", TS), ("end_time", TS),
    ("rows_affected", I), ("error_message", S),
)

# The audit log as the nightly load keeps it: each row also names the night it belongs to.
AUDIT_LOG = T.StructType([*PIPELINE_LOGS.fields, T.StructField("load_date", D, True)])

# Declared lengths of the varchar columns that carry one.
MAX_LENGTHS = {
    "dim_models": {"model_id": 50, "provider": 100},
}

# ---------------------------------------------------------------- change feed payloads
MESSAGE_PAYLOAD = struct(
    ("id", S), ("conversation_id", S), ("model_id", S), ("prompt_tokens", I),
    ("completion_tokens", I), ("is_error", B), ("is_attached_file", B),
    ("is_ai_generated_file", B), ("created_at", S), ("latency_ms", I),
)
USER_PAYLOAD = struct(
    ("id", S), ("handle", S), ("grade", I), ("signup_source", S),
    ("created_at", S), ("updated_at", S),
)
SUBSCRIPTION_PAYLOAD = struct(
    ("id", S), ("user_id", S), ("plan_id", S), ("start_time", S),
    ("end_time", S), ("active_status", S), ("created_at", S),
)
