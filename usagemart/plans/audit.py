"""The load audit log: writing it around each load step, and reading it back.

Each step appends a RUNNING row when it starts, then SUCCESS with the number
of rows it wrote or FAILED with the error text; rows are never updated. A
step's rows share (proc_name, start_time). Each row names the night it belongs
to, so the log also tells at which step a night that stopped has to go on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.functions.columns import seconds_between
from usagemart.schemas import AUDIT_LOG, PIPELINE_LOGS


def now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


class AuditLog:
    """An append-only Parquet audit table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, clock: Callable[[], dt.datetime] = now):
        self.spark = spark
        self.path = path
        self.clock = clock

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name; columns that they lack are null."""
        empty = self.spark.createDataFrame([], AUDIT_LOG)
        aligned = empty.unionByName(rows, allowMissingColumns=True).select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_LOG.fields])
        aligned.coalesce(1).write.mode("append").parquet(self.path)

    def read(self, load_date: str | None = None) -> DataFrame:
        """The whole log, or one night's rows."""
        from usagemart.operators.publish import _fs
        fs, path = _fs(self.spark, self.path)
        if not fs.exists(path):
            return self.spark.createDataFrame([], PIPELINE_LOGS)
        rows = self.spark.read.schema(AUDIT_LOG).parquet(self.path)
        if load_date:
            rows = rows.where(F.col("load_date") == F.lit(load_date).cast("date"))
        return rows.drop("load_date")

    def run(self, proc_name: str, step: Callable[[], int], load_date: str | None = None) -> int:
        """Run one load step between its RUNNING and outcome rows; re-raise failures.

        ``step`` performs the load and returns the number of rows it wrote.
        """
        start = self.clock()
        night = dt.date.fromisoformat(load_date) if load_date else None

        def log(status: str, end: dt.datetime | None = None, rows: int | None = None, error: str | None = None) -> None:
            self.append(self.spark.createDataFrame([(proc_name, status, start, end, rows, error, night)], AUDIT_LOG))

        log("RUNNING")
        try:
            rows = int(step())
        except Exception as exc:
            log("FAILED", self.clock(), error=str(exc))
            raise
        log("SUCCESS", self.clock(), rows)
        return rows

    def finished(self, load_date: str, activities: Sequence[str]) -> list[str]:
        """The first of a night's activities that its last, unfinished run completed; none after a complete run."""
        done = self.read(load_date).where("status = 'SUCCESS'").groupBy("proc_name").agg(F.max("start_time").alias("at"))
        last = {r.proc_name: r.at for r in done.collect()}  # a row for each activity
        complete = last.get(activities[-1], dt.datetime.min)
        return list(takewhile(lambda name: last.get(name, dt.datetime.min) > complete, activities))


def _rank():
    return F.when(F.col("status") == "FAILED", 3).when(F.col("status") == "SUCCESS", 2).otherwise(1)


def run_status(logs: DataFrame) -> DataFrame:
    """One row per (proc_name, start_time): FAILED over SUCCESS over RUNNING, with that row's outcome."""
    outcome = F.max_by(F.struct("status", "end_time", "rows_affected", "error_message"),
                       F.struct(_rank(), F.col("end_time"), F.col("rows_affected"), F.col("error_message")))
    g = logs.groupBy("proc_name", "start_time").agg(outcome.alias("o"))
    return g.select("proc_name", "start_time", F.col("o.status").alias("status"),
                    F.when(F.col("o.status") != "RUNNING", F.col("o.end_time")).alias("end_time"),
                    F.when(F.col("o.status") != "RUNNING", seconds_between("o.end_time", "start_time"))
                     .alias("duration_seconds"),
                    F.when(F.col("o.status") != "RUNNING", F.col("o.rows_affected")).alias("rows_affected"),
                    F.when(F.col("o.status") != "RUNNING", F.col("o.error_message")).alias("error_message"))


def failure_alerts(logs: DataFrame) -> DataFrame:
    """One alert per run that failed, or that never got past RUNNING."""
    s = run_status(logs).filter(F.col("status").isin("FAILED", "RUNNING"))
    return s.select("proc_name", "start_time",
                    F.when(F.col("status") == "FAILED", "failed").otherwise("unfinished").alias("kind"),
                    "end_time", "error_message")
