"""The model dimension as every daily copy of the models table left it, in one table.

A version changes twice at most: a copy opens it and a later one closes it. So
the versions with the times of these two copies hold the dimension after each
copy, and one write publishes all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagemart.functions.columns import open_end
from usagemart.plans import models_dim
from usagemart.plans.nightly import NightlyLoad


def dimension_after(history: DataFrame, copied_at: str | dt.datetime) -> DataFrame:
    """The dimension after the copy taken at ``copied_at``, or after the last one before that time."""
    at = F.lit(copied_at).cast("timestamp_ntz")
    still_open = F.col("closed_by").isNull() | (F.col("closed_by") > at)
    return history.where(F.col("opened_by") <= at).select(*[
        {"effective_end_date": F.when(still_open, open_end()).otherwise(F.col("effective_end_date")),
         "is_current": still_open.cast("int")}.get(c, F.col(c)).alias(c) for c in models_dim.DIM_COLUMNS])


def copy_log(snapshots: DataFrame, history: DataFrame, start: dt.datetime, end: dt.datetime,
             proc_name: str = "sp_load_dim_models") -> DataFrame:
    """A RUNNING and a SUCCESS row for each copy, with the versions it opened.

    The pairs begin a microsecond apart, in order of the copies, so that each is a run of its own.
    """
    opened = history.groupBy(F.col("opened_by").alias("copied_at")).agg(F.count(F.lit(1)).alias("opened"))
    copies = models_dim.copy_times(snapshots).join(F.broadcast(opened), "copied_at", "left")
    place = F.row_number().over(Window.orderBy("copied_at"))  # one row per daily copy
    began = F.timestamp_add("MICROSECOND", place, F.lit(start).cast("timestamp_ntz"))
    pair = F.inline(F.array(
        F.struct(F.lit("RUNNING").alias("status"), F.lit(None).cast("timestamp_ntz").alias("end_time"), F.lit(None).cast("int").alias("rows_affected")),
        F.struct(F.lit("SUCCESS").alias("status"), F.greatest(F.lit(end).cast("timestamp_ntz"), "start_time").alias("end_time"),
                 F.coalesce("opened", F.lit(0)).cast("int").alias("rows_affected"))))
    return (copies.select("copied_at", "opened", began.alias("start_time"))
                  .select(F.lit(proc_name).alias("proc_name"), "start_time", F.to_date("copied_at").alias("load_date"), pair))


def replay(load: NightlyLoad, snapshots: DataFrame) -> DataFrame:
    """Apply every copy in order: publishes the dimension after each (``dim_models_history``) and the last
    (``dim_models``), and logs one audit pair per copy. Returns the history."""
    start = load.audit.clock()
    load.mart.publish(models_dim.replay_with_copy_times(snapshots), "dim_models_history")
    history = load.mart.read("dim_models_history")
    load.publish_models(history.select(*models_dim.DIM_COLUMNS))
    load.audit.append(copy_log(snapshots, history, start, load.audit.clock()))
    return history
