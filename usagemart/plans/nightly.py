"""The nightly load: raw copy, staging, dimensions, fact, integrity report and report tables.

Each of the seven activities runs inside the audit log (RUNNING, then SUCCESS
with its row count or FAILED with the error, re-raised), and publishes complete
new versions of its tables; a failure stops the night, leaving the tables of
earlier activities new and those of later ones as they were. Started again for the
same date, the night goes on at the activity that the log shows as not completed.
A night that was complete runs anew and yields the same tables: every step
rebuilds from the staged sources, and the model step applies the latest copy
idempotently.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.operators.publish import TableSetStore, TableStore, _fs, enforce_schema, written_rows
from usagemart.plans import calendar, fact, models_dim, reports, staging, users_dim
from usagemart.plans.audit import AuditLog, now
from usagemart.schemas import DIM_DATE, DIM_MODELS, DIM_USERS, FACT_MESSAGES, MAX_LENGTHS, RAW_TABLES, SOURCE
from usagemart.sources.tables import check_schema

STAGERS = {
    "users": staging.stage_users,
    "user_subscriptions": staging.stage_subscriptions,
    "convos": staging.stage_conversations,
    "messages": staging.stage_messages,
    "message_reviews": staging.stage_message_reviews,
    "app_reviews": staging.stage_app_reviews,
}

#: The activities of a night, in order.
ACTIVITIES = ("ingest_raw", "staging", "sp_load_dim_models", "sp_load_dim_users", "sp_load_dim_date", "sp_load_fact_messages",
              "refresh_reports")


def ingest_raw(spark: SparkSession, source_root: str, raw_root: str, load_date: str,
               tables=RAW_TABLES) -> DataFrame:
    """Copy the source tables unchanged under ``<raw_root>/load_date=<d>/<table>``.

    Every table's schema is checked first, so a changed column type fails the
    whole load before anything is written. The copies then run as concurrent
    Spark jobs (small tables alone would leave most of the cluster idle). The
    run writes its own id to a ``_RUNNING`` marker first and to ``_SUCCESS`` only
    when all tables are copied (``_FAILED`` otherwise, and the error is re-raised);
    a load date is complete when both markers name the same run. A rerun for
    the same load date replaces that date's folders. Returns (table_name, row_count).
    """
    frames = {}
    for name in tables:
        df = spark.read.parquet(f"{source_root.rstrip('/')}/{name}.parquet")
        check_schema(df.schema, SOURCE[name], name)
        frames[name] = df.select(*SOURCE[name].fieldNames())
    base, run_id = f"{raw_root.rstrip('/')}/load_date={load_date}", uuid.uuid4().hex
    _mark(spark, f"{base}/_RUNNING", run_id)

    def copy(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        return name, written_rows(spark, f"{base}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            counts = list(pool.map(copy, frames.items()))
    except Exception:
        _mark(spark, f"{base}/_FAILED", run_id)
        raise
    _mark(spark, f"{base}/_SUCCESS", run_id)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _mark(spark: SparkSession, path: str, run_id: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.writeUTF(run_id)
    out.close()


def raw_copy_complete(spark: SparkSession, raw_root: str, load_date: str) -> bool:
    """Whether the latest raw copy of a load date finished (its _SUCCESS names the run that its _RUNNING names)."""
    runs = []
    for name in ("_RUNNING", "_SUCCESS"):
        fs, p = _fs(spark, f"{raw_root.rstrip('/')}/load_date={load_date}/{name}")
        if not fs.exists(p):
            return False
        marker = fs.open(p)
        runs.append(marker.readUTF())
        marker.close()
    return runs[0] == runs[1]


def raw_sources(spark: SparkSession, raw_root: str, load_date: str) -> dict[str, DataFrame]:
    """The raw tables of one load date; only a date whose copy completed can be read."""
    base = f"{raw_root.rstrip('/')}/load_date={load_date}"
    if not raw_copy_complete(spark, raw_root, load_date):
        raise FileNotFoundError(f"raw copy for {load_date} is not complete")
    return {n: spark.read.schema(SOURCE[n]).parquet(f"{base}/{n}") for n in RAW_TABLES}


class NightlyLoad:
    """One nightly run against a mart folder (``<mart_root>/{raw,staging,mart,reports,pipeline_logs}``).

    ``null_safe`` makes a price moving to or from null open a model version.
    ``before_step`` is called with each activity's name when it starts, inside
    the audit: what it raises fails the activity before it publishes anything.
    """

    def __init__(self, spark: SparkSession, mart_root: str, clock: Callable[[], dt.datetime] = now,
                 boundary: str = "midnight", null_safe: bool = False, before_step: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = mart_root.rstrip("/")
        self.staging = TableStore(spark, f"{self.root}/staging")
        self.mart = TableStore(spark, f"{self.root}/mart")
        self.reports = TableSetStore(spark, f"{self.root}/reports")
        self.audit = AuditLog(spark, f"{self.root}/pipeline_logs", clock)
        self.boundary = boundary
        self.null_safe = null_safe
        self.before_step = before_step or (lambda name: None)
        self.mart_steps = {"sp_load_dim_models": self.load_dim_models, "sp_load_dim_users": self.load_dim_users,
                           "sp_load_dim_date": self.load_dim_date, "sp_load_fact_messages": self.load_fact}

    # ---------------------------------------------------------------- steps
    def stage(self, raw: dict[str, DataFrame]) -> int:
        """Publish the staged tables side by side; returns the rows of the seven staged sources."""
        feedback = staging.typed_feedback(raw["message_reviews"], raw["app_reviews"])
        beside = {"feedback": feedback.where("not rejected").drop("rejected"),
                  "feedback_rejects": feedback.where("rejected").drop("rejected", "rating"), "plans": raw["plans"]}
        staged = {name: fn(raw[name]) for name, fn in STAGERS.items()}
        with ThreadPoolExecutor(max_workers=4) as pool:
            counts = dict(zip([*staged, *beside], pool.map(lambda item: self.staging.publish(item[1], item[0]),
                                                           [*staged.items(), *beside.items()])))
        return sum(counts[name] for name in staged) + self.stage_models(raw["model_snapshots"])

    def stage_models(self, snapshots: DataFrame, copied_at: str | None = None) -> int:
        """Publish one staged copy of the models table (default: the latest), every copy staged, and the ids a copy lists twice.

        All copies together are bounded by models and days.
        """
        self.staging.publish(models_dim.stage_all_copies(snapshots), "model_copies")
        self.staging.publish(models_dim.duplicate_ids(snapshots), "duplicate_models")
        return self.staging.publish(models_dim.stage_copy(snapshots, copied_at), "models")

    def publish_models(self, dim: DataFrame) -> int:
        """Publish a whole model dimension; a null in a column that must have a value stops the write."""
        return self.mart.publish(enforce_schema(dim, DIM_MODELS, MAX_LENGTHS["dim_models"]), "dim_models")

    def load_dim_models(self) -> int:
        """Apply the staged copy to the dimension, or every copy where there is none yet; returns the versions opened."""
        if not self.mart.exists("dim_models"):
            return self.publish_models(models_dim.replay_history(self.staging.read("model_copies"), self.null_safe))
        dim, inserted = models_dim.apply_copy(self.mart.read("dim_models"), self.staging.read("models"), self.null_safe)
        opened = inserted.count()
        self.publish_models(dim)
        return opened

    def load_dim_users(self) -> int:
        dim = users_dim.build_dim_users(self.staging.read("user_subscriptions"),
                                        self.staging.read("app_reviews"), self.staging.read("plans"))
        return self.mart.publish(enforce_schema(dim, DIM_USERS), "dim_users")

    def load_dim_date(self) -> int:
        return self.mart.publish(enforce_schema(calendar.build_dim_date(self.staging.read("messages")), DIM_DATE),
                                 "dim_date")

    def load_fact(self) -> int:
        """Publish the fact, and beside it the staged messages it drops, with the reason."""
        messages = self.staging.read("messages")
        f = fact.build_fact(messages, self.staging.read("convos"),
                            self.staging.read("message_reviews"), self.mart.read("dim_users"),
                            self.mart.read("dim_models"), self.boundary)
        rows = self.mart.publish(enforce_schema(f, FACT_MESSAGES), "fact_messages")
        self.mart.publish(staging.quarantine_inconsistent(messages), "fact_messages_rejects")
        return rows

    def check_integrity(self) -> DataFrame:
        """Publish the star-integrity report of the freshly loaded mart and return it."""
        from usagemart.plans.checks import star_integrity
        report = star_integrity(self.mart.read("fact_messages"), self.mart.read("dim_users"),
                                self.mart.read("dim_models"), self.mart.read("dim_date"))
        self.mart.publish(report, "star_integrity")
        return self.mart.read("star_integrity")

    def refresh_reports(self) -> DataFrame:
        """Write the eleven report tables from the published mart, as one set; returns (report, row_count)."""
        f = self.mart.read("fact_messages")
        du = self.mart.read("dim_users")
        dd = self.mart.read("dim_date")
        built = {
            "total_token_cost": reports.total_token_cost(f),
            "cumulative_token_cost": reports.cumulative_token_cost(f),
            "error_rate": reports.error_rate(f),
            "error_distribution": reports.error_distribution(f),
            "daily_active_users": reports.daily_active_users(f),
            "subscription_churn": reports.subscription_churn(du),
            "user_retention": reports.user_retention(f),
            "platform_adoption": reports.platform_adoption(f),
            "api_usage": reports.api_usage(f),
            "subscription_mix": reports.subscription_mix(du),
            "calendar_drilldown": reports.calendar_drilldown(f, dd),
        }
        counts = self.reports.publish_set("dashboard", built)
        return self.spark.createDataFrame(list(counts.items()), "report string, row_count bigint")

    # ---------------------------------------------------------------- the run
    def run_step(self, name: str, step: Callable[[], int], load_date: str | None = None) -> None:
        def started() -> int:
            self.before_step(name)
            return step()

        self.audit.run(name, started, load_date)

    def run_mart_steps(self, load_date: str | None = None) -> None:
        for name, step in self.mart_steps.items():
            self.run_step(name, step, load_date)

    def run(self, source_root: str, load_date: str) -> DataFrame:
        """Run the night of ``load_date``, or what is left of it after a failure; stops at the first failure.

        Returns the rows of each mart table.
        """
        raw_root = f"{self.root}/raw"

        def copy() -> int:
            return ingest_raw(self.spark, source_root, raw_root, load_date).agg(F.sum("row_count")).first()[0]

        def report() -> int:
            self.check_integrity()
            return self.refresh_reports().agg(F.sum("row_count")).first()[0]

        steps = {"ingest_raw": copy, "staging": lambda: self.stage(raw_sources(self.spark, raw_root, load_date)),
                 **self.mart_steps, "refresh_reports": report}
        for name in ACTIVITIES[len(self.audit.finished(load_date, ACTIVITIES)):]:
            self.run_step(name, steps[name], load_date)
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        counts = [(n, self.mart.read(n).count()) for n in ("dim_models", "dim_users", "dim_date", "fact_messages")]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")
