"""Rehearsing failures: a night in which every activity of the nightly load fails once.

It shows that each failure is recorded and announced, and that starting the
night again and again completes it, as operators would after an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.plans.nightly import ACTIVITIES, NightlyLoad


class RehearsedFailure(Exception):
    """The failure that a drill raises in an activity."""


def fail_once(error_text: str) -> Callable[[str], None]:
    """A step hook that fails each activity the first time it starts."""
    left = set(ACTIVITIES)

    def before_step(name: str) -> None:
        if name in left:
            left.remove(name)
            raise RehearsedFailure(error_text)

    return before_step


def rehearse(load: NightlyLoad, source_root: str, load_date: str, announce: Callable[[], None]) -> int:
    """Start the night until it completes; ``announce`` sends the notices due after each failure. Returns the failures."""
    failures = 0
    while True:
        try:
            load.run(source_root, load_date)
            return failures
        except RehearsedFailure:
            failures += 1
            announce()


def drill_report(spark: SparkSession, log: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per activity: its notices, the text of its failure and the rows that its first success wrote."""
    order = spark.createDataFrame(list(enumerate(ACTIVITIES, 1)), "position int, activity string")
    outcomes = log.groupBy(F.col("proc_name").alias("activity")).agg(
        F.min_by("error_message", F.when(F.col("status") == "FAILED", F.col("start_time"))).alias("error_message"),
        F.min_by("rows_affected", F.when(F.col("status") == "SUCCESS", F.col("start_time"))).cast("bigint").alias("rows_affected"))
    sent = notices.groupBy(F.col("proc_name").alias("activity")).agg(F.count(F.lit(1)).alias("notices"))
    return (order.join(outcomes, "activity", "left").join(sent, "activity", "left")
                 .select("position", "activity", F.coalesce("notices", F.lit(0)).alias("notices"), "error_message", "rows_affected"))
