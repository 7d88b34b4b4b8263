"""Structured Streaming jobs over the change feed.

Source: Parquet files of change events in one folder, read with the declared
``cdc_log`` schema (new files are picked up as they land). Redelivered
changes share their ``lsn`` and commit time: each batch drops those that an
earlier batch brought, looking only at the times of commit it holds. Nothing is
dropped for being late.

Sinks are written with ``foreachBatch`` into one folder per batch id,
overwritten on replay: after a restart from the checkpoint, a batch that was
re-run replaces its own output instead of appending it twice, so every sink
is exactly-once and the final tables do not depend on how the input was
split into batches.

* ``land_changes`` - typed append tables per source table;
* ``merge_subscriptions`` - the current state of subscriptions, merged per batch;
* ``count_minutes`` - per-minute message and error partials (plus distinct
  conversations per 5-minute bucket, exact and as HLL sketches) from which
  every live metric is derived;
* ``failure_alert_stream`` - load failure notices from the audit log, sent once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagemart.functions.columns import floor_time, plus_seconds
from usagemart.operators.keys import latest_per_key
from usagemart.schemas import SOURCE
from usagemart.streaming import events as ev


def change_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events as a stream, declared schema, one file or more per micro-batch; ``folder`` may be one file."""
    from usagemart.operators.publish import _fs
    fs, path = _fs(spark, folder)
    if fs.exists(path) and fs.getFileStatus(path).isFile():  # a streaming source needs the folder
        folder, glob = path.getParent().toString(), path.getName()
    r = spark.readStream.schema(SOURCE["cdc_log"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def first_deliveries(batch: DataFrame, dest: str, batch_id: int) -> DataFrame:
    """The changes of a batch that no earlier batch has brought, each lsn once, however late or out of order.

    Copies of a change share its commit time, so the lsns seen are kept by quarter
    of the day of commit under ``dest/seen``, and a batch is compared only with those
    of its own quarters, whose folders alone it reads. A batch that is run again
    ignores and replaces what it wrote before.
    """
    from usagemart.operators.publish import _fs
    spark, seen = batch.sparkSession, f"{dest.rstrip('/')}/seen"
    changes = batch.dropDuplicates(["lsn"]).withColumn("quarter", F.concat(
        F.date_format("commit_ts", "yyyyMMdd'q'"), F.floor(F.hour("commit_ts") / 6)))
    quarters = [r[0] for r in changes.select("quarter").distinct().collect()]
    fs, p = _fs(spark, seen)
    known = {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()
    paths = [f"{seen}/quarter={h}" for h in quarters if f"quarter={h}" in known]
    if paths:
        before = (spark.read.option("basePath", seen).schema("lsn bigint, quarter string, batch_id long").parquet(*paths)
                       .filter(F.col("batch_id") < batch_id).select("quarter", "lsn"))
        changes = changes.join(before, ["quarter", "lsn"], "left_anti")
    (changes.select("lsn", "quarter", F.lit(batch_id).alias("batch_id")).repartition("quarter")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("quarter", "batch_id").parquet(seen))
    return changes.select(*batch.columns)


def _run(df: DataFrame, fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _batch_path(dest: str, table: str, batch_id: int) -> str:
    return f"{dest.rstrip('/')}/{table}/batch_id={batch_id}"


def _numbered(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Complete folders ``<prefix>=<n>`` under one folder, by number."""
    from usagemart.operators.publish import _fs
    fs, p = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    found = {int(n.removeprefix(f"{prefix}=")): f"{folder}/{n}" for n in names if n.startswith(f"{prefix}=")}
    return {n: path for n, path in found.items() if fs.exists(_fs(spark, f"{path}/_SUCCESS")[1])}


def _batch_folders(spark: SparkSession, dest: str, table: str) -> tuple[list[str], int, int]:
    """The folders to read for ``table`` (the last merged one and the batches after it), the batch it reaches, and the last."""
    root = dest.rstrip("/")
    merged, batches = _numbered(spark, f"{root}/{table}_merged", "upto"), _numbered(spark, f"{root}/{table}", "batch_id")
    upto = max(merged, default=-1)
    return ([path for i, path in merged.items() if i == upto] + [path for i, path in sorted(batches.items()) if i > upto],
            upto, max([upto, *batches]))


def read_batches(spark: SparkSession, dest: str, table: str, schema: str | None = None) -> DataFrame:
    """Union of every batch written for ``table``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(*_batch_folders(spark, dest, table)[0])


def compact_batches(spark: SparkSession, dest: str, sums: dict[str, list[str]] | None = None) -> None:
    """Merge the batches of each live metric so far into one folder, from time to time; streams and readers may go on.

    ``sums`` names, per table, the columns that are added up; equal rows of the
    others become one. A merge that stops has no ``_SUCCESS`` and is not read, and
    readers skip the batches that a complete one holds, so totals never change.
    """
    for table, added in (sums or LIVE_SUMS).items():
        folders, upto, last = _batch_folders(spark, dest, table)
        if last > upto:
            rows = spark.read.parquet(*folders)
            merged = rows.groupBy(*[c for c in rows.columns if c not in added]).agg(*[
                F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in added]) if added else rows.distinct()
            merged.select(*rows.columns).write.mode("overwrite").parquet(f"{dest.rstrip('/')}/{table}_merged/upto={last}")


# ------------------------------------------------------------------ landing
LANDED_MESSAGES = ("lsn bigint, commit_ts timestamp_ntz, id string, conversation_id string, model_id string, "
                   "prompt_tokens int, completion_tokens int, is_error boolean, is_attached_file boolean, "
                   "is_ai_generated_file boolean, created_at timestamp_ntz, latency_ms int")


def land_batch(batch: DataFrame, dest: str, batch_id: int) -> None:
    """Write one batch of changes; message and user rows are partitioned by the date of created_at.

    Payload fields that the declared schema lacks land as text columns of their own.
    """
    batch = first_deliveries(batch, dest, batch_id).persist()
    added = ev.added_fields(batch)
    try:
        for table, events in (("messages", ev.message_events), ("users", ev.user_events)):
            events(batch, creates_only=False, added=added.get(table, ())).withColumn("created_date", F.to_date("created_at")) \
                .write.mode("overwrite").partitionBy("created_date").parquet(_batch_path(dest, table, batch_id))
        ev.subscription_events(batch, creates_only=False, added=added.get("user_subscriptions", ())).write.mode("overwrite") \
          .parquet(_batch_path(dest, "user_subscriptions", batch_id))
    finally:
        batch.unpersist()


def landed_changes(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """All landed changes of a source table, with every payload field that any batch brought."""
    return spark.read.option("mergeSchema", "true").parquet(f"{dest.rstrip('/')}/{table}").drop("batch_id", "created_date")


def land_changes(stream: DataFrame, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land creations, updates and deletes, each once, as typed tables ``dest/{messages,users,user_subscriptions}``."""
    return _run(stream, lambda b, i: land_batch(b, dest, i), checkpoint, available_now)


def landed_messages(spark: SparkSession, dest: str) -> DataFrame:
    """The message creations that landed (every batch), in their declared column order."""
    rows = spark.read.schema(LANDED_MESSAGES + ", op string, created_date date, batch_id long").parquet(f"{dest.rstrip('/')}/messages")
    return rows.filter("op = 'c'") \
        .select(*[c.strip().split(" ")[0] for c in LANDED_MESSAGES.split(",")])


def landed_since(spark: SparkSession, dest: str, table: str, as_of: str, seconds: int) -> DataFrame:
    """Landed creations dated at or after ``as_of`` minus ``seconds`` (no upper bound).

    The bound is applied to the created_date partition column as well, so only
    the partitions of the look-back days (and any later ones) are read.
    """
    start = plus_seconds(F.lit(as_of).cast("timestamp_ntz"), -seconds)
    rows = spark.read.parquet(f"{dest.rstrip('/')}/{table}")
    return rows.filter((F.col("created_date") >= F.to_date(start)) & (F.col("created_at") >= start)
                       & (F.col("op") == "c")).drop("batch_id", "created_date", "op")


# ------------------------------------------------------------------ current state
_STATE = ("row_id string, lsn bigint, op string, id string, user_id string, plan_id string, start_time timestamp_ntz, "
          "end_time timestamp_ntz, active_status string")


def _last_changes(changes: DataFrame) -> DataFrame:
    """Per subscription row, its change with the greatest lsn; deletes stay, so that an older change can't revive a row."""
    columns = [c.split()[0] for c in _STATE.split(", ")]
    return latest_per_key(changes.select(*columns), ["row_id"], ["lsn"]).select(*columns)


def merge_subscriptions(stream: DataFrame, state_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a current-state subscriptions table: greatest lsn per row wins, deletes remove the row.

    Each batch appends its own last changes and reads nothing else. Readers merge
    them with the last whole state, which ``compact_subscriptions`` renews.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        _last_changes(ev.subscription_events(batch, creates_only=False)).write.mode("overwrite") \
            .parquet(_batch_path(state_root, "changes", batch_id))

    return _run(stream, append, checkpoint, available_now)


def compact_subscriptions(spark: SparkSession, state_root: str) -> int:
    """Merge all batches so far into a new whole state, from time to time; the stream may run on. Returns the last batch merged.

    A compaction that stops leaves the state before it in force.
    """
    folders, upto, last = _batch_folders(spark, state_root, "changes")
    if last > upto:
        _last_changes(spark.read.schema(_STATE).parquet(*folders)).write.mode("overwrite") \
            .parquet(f"{state_root.rstrip('/')}/changes_merged/upto={last}")
    return last


def current_subscriptions_table(spark: SparkSession, state_root: str) -> DataFrame:
    return (_last_changes(read_batches(spark, state_root, "changes", _STATE)).filter(F.col("op") != "d")
                 .select(F.coalesce("id", "row_id").alias("id"), "user_id", "plan_id", "start_time", "end_time",
                         "active_status", F.col("lsn").alias("last_lsn")))


# ------------------------------------------------------------------ live metric partials
MINUTES = "b timestamp_ntz, messages bigint, errors bigint, max_commit timestamp_ntz"
SESSIONS = "bucket_start timestamp_ntz, conversation_id string"
#: The tables of ``count_minutes`` and what is added up in each when batches are merged.
LIVE_SUMS = {"minutes": ["messages", "errors"], "sessions": [], "model_hours": ["messages", "errors"], "signups": ["signups", "paid_starts"],
             "lag": ["events"]}


def minute_partials(batch: DataFrame) -> DataFrame:
    """Per-minute counts of counting message events in one batch, with the batch's latest commit."""
    msgs = ev.counting(ev.message_events(batch))
    return (msgs.groupBy(floor_time("created_at", 60).alias("b"))
                .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_error")).alias("errors"),
                     F.max("commit_ts").alias("max_commit")))


def count_minutes(stream: DataFrame, dest: str, checkpoint: str, available_now: bool = True,
                  prices: DataFrame | None = None) -> StreamingQuery:
    """Store per-batch partials from which every live metric is read back.

    Per batch: minute counts; distinct (5-minute bucket, conversation) pairs and
    HLL sketches per bucket; hourly counts per model; hourly sign-ups and paid
    starts; message events per (day, lag band); and, when ``prices`` (one
    current price row per model) is given, hourly token sums and cost. Each
    partial is additive across batches (or, for distinct pairs, a union), so
    the totals do not depend on how events were split into batches.
    """
    from usagemart.streaming import live

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = first_deliveries(batch, dest, batch_id).persist()
        try:
            def out(df: DataFrame, table: str) -> None:
                df.write.mode("overwrite").parquet(_batch_path(dest, table, batch_id))

            out(minute_partials(batch), "minutes")
            msgs = ev.counting(ev.message_events(batch))
            b5 = floor_time("created_at", 300).alias("bucket_start")
            out(msgs.select(b5, "conversation_id").distinct(), "sessions")
            out(msgs.groupBy(b5).agg(F.hll_sketch_agg("conversation_id", 14).alias("sketch")), "session_sketches")
            out(live.live_model_mix(msgs), "model_hours")
            users = ev.counting(ev.user_events(batch), "created_at")
            subs = ev.counting(ev.subscription_events(batch), "start_time")
            out(live.signups_per_hour(users, subs), "signups")
            lag = live.arrival_lag(ev.message_events(batch))
            out(lag, "lag")
            if prices is not None:
                out(live.live_token_spend(msgs, prices), "spend")
        finally:
            batch.unpersist()

    return _run(stream, write, checkpoint, available_now)


def model_hour_totals(spark: SparkSession, dest: str) -> DataFrame:
    p = read_batches(spark, dest, "model_hours")
    return (p.groupBy("hour_start", "model_id")
             .agg(F.sum("messages").cast("bigint").alias("messages"), F.sum("errors").cast("bigint").alias("errors")))


def signup_totals(spark: SparkSession, dest: str) -> DataFrame:
    p = read_batches(spark, dest, "signups")
    return (p.groupBy("hour_start")
             .agg(F.sum("signups").cast("bigint").alias("signups"),
                  F.sum("paid_starts").cast("bigint").alias("paid_starts")))


def lag_totals(spark: SparkSession, dest: str) -> DataFrame:
    p = read_batches(spark, dest, "lag")
    return (p.groupBy("day", "band")
             .agg(F.sum("events").cast("bigint").alias("events"), F.max("max_lag_seconds").alias("max_lag_seconds")))


def spend_totals(spark: SparkSession, dest: str) -> DataFrame:
    from usagemart.schemas import TOTAL
    p = read_batches(spark, dest, "spend")
    return (p.groupBy("hour_start")
             .agg(F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
                  F.sum("completion_tokens").cast("bigint").alias("completion_tokens"),
                  F.sum("cost").cast(TOTAL).alias("cost")))


def minute_totals(spark: SparkSession, dest: str) -> DataFrame:
    """Per-minute totals over every stored batch: (b, messages, errors)."""
    p = read_batches(spark, dest, "minutes", MINUTES)
    return p.groupBy("b").agg(F.sum("messages").alias("messages"), F.sum("errors").alias("errors"))


def session_totals(spark: SparkSession, dest: str) -> DataFrame:
    pairs = read_batches(spark, dest, "sessions", SESSIONS).distinct()
    return pairs.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("sessions"))


def approx_session_totals(spark: SparkSession, dest: str) -> DataFrame:
    s = read_batches(spark, dest, "session_sketches")
    return (s.groupBy("bucket_start")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_sessions")))


# ------------------------------------------------------------------ load failure notices
def failure_alert_stream(spark: SparkSession, log_folder: str, dest: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Send one notice per failed or unfinished load step as audit rows arrive.

    A run (rows sharing proc_name and start_time) is reported ``failed`` when
    its FAILED row arrives, and ``unfinished`` once a later run of the same
    step has started while it still has only its RUNNING row. Each batch
    re-derives the notices from every audit row seen so far (the log is
    small: a few rows per step and night) and writes only those not sent by
    earlier batches, into its own batch folder, so a replayed batch cannot
    send a notice twice.
    """
    from usagemart.plans.audit import run_status
    from usagemart.schemas import PIPELINE_LOGS

    stream = spark.readStream.schema(PIPELINE_LOGS).parquet(log_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen_path = f"{dest.rstrip('/')}/seen/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(seen_path)
        seen = spark.read.parquet(f"{dest.rstrip('/')}/seen").filter(F.col("batch_id") <= batch_id)
        status = run_status(seen.select(*PIPELINE_LOGS.fieldNames()))
        later = status.select(F.col("proc_name").alias("_p"), F.col("start_time").alias("_later"))
        superseded = (status.filter(F.col("status") == "RUNNING")
                            .join(later, (F.col("proc_name") == F.col("_p")) & (F.col("_later") > F.col("start_time")),
                                  "left_semi"))
        due = (status.filter(F.col("status") == "FAILED").withColumn("kind", F.lit("failed"))
                     .unionByName(superseded.withColumn("kind", F.lit("unfinished")))
                     .select("proc_name", "start_time", "kind", "end_time", "error_message"))
        base = f"{dest.rstrip('/')}/alerts"
        from usagemart.operators.publish import _fs
        fs, p = _fs(spark, base)
        if fs.exists(p):
            sent = spark.read.parquet(base).filter(F.col("batch_id") < batch_id).select("proc_name", "start_time")
            due = due.join(sent, ["proc_name", "start_time"], "left_anti")
        due.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return _run(stream, write, checkpoint, available_now)


def sent_notices(spark: SparkSession, dest: str) -> DataFrame:
    """The notices of ``failure_alert_stream`` so far."""
    return spark.read.parquet(f"{dest.rstrip('/')}/alerts").drop("batch_id")
