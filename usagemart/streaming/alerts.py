"""Live alerts, each sent once, from running totals that a batch reads and writes by day.

Totals per minute or hour are kept by day. A batch reads the last totals of the
days that its changes fall on, adds its own and writes them anew, so the hundredth
batch reads no more than the tenth. Changes that come late, even by weeks, find the
totals of their day and count like any other.

An alert is sent when its window can no longer change: a change counts for up to
six hours after its own time, so a window is final once the feed has reached
its end plus six hours. A batch looks at the windows that became final with it,
and at final ones that late changes touched. Every folder is named by its batch,
and a batch that is run again after a stop reads only what earlier ones wrote and
replaces its own, so no alert is sent twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagemart.functions.columns import plus_seconds
from usagemart.operators.publish import _fs
from usagemart.streaming import events as ev
from usagemart.streaming import live
from usagemart.streaming.events import MAX_LAG_SECONDS
from usagemart.streaming.runner import _run, first_deliveries, minute_partials

_DAY = dt.timedelta(days=1)
PROGRESS = "high timestamp_ntz, first timestamp_ntz"


def _batches_of(spark: SparkSession, folder: str, before: int) -> dict[int, str]:
    """The folders of the batches before ``before`` under a day's folder, by batch."""
    fs, p = _fs(spark, folder)
    found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
    ids = {int(f.getName().removeprefix("batch_id=")): f.toString() for f in found if f.getName().startswith("batch_id=")}
    return {i: path for i, path in ids.items() if i < before}


def _write_by_day(rows: DataFrame, bucket: str, batch_id: int, path: str) -> None:
    (rows.withColumn("day", F.to_date(bucket)).withColumn("batch_id", F.lit(batch_id)).coalesce(1)  # a few days' buckets
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path))


class DayTotals:
    """Sums per time bucket, kept by day; ``sums`` names the summed columns with their types."""

    def __init__(self, spark: SparkSession, path: str, bucket: str, sums: dict[str, str]):
        self.spark, self.path, self.bucket, self.sums = spark, path.rstrip("/"), bucket, sums
        self.schema = ", ".join([f"{bucket} timestamp_ntz", *(f"{c} {t}" for c, t in sums.items())])

    def read(self, days: Iterable[dt.date], before: int) -> DataFrame:
        """The totals of some days as they were before a batch: one folder for each day."""
        versions = [_batches_of(self.spark, f"{self.path}/day={day}", before) for day in sorted(days)]
        paths = [v[max(v)] for v in versions if v]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, partials: DataFrame, batch_id: int) -> tuple[set[dt.date], dt.datetime | None]:
        """Add a batch's sums; returns the days it touched and its earliest bucket."""
        partials = partials.select(self.bucket, *self.sums).persist()
        found = partials.agg(F.collect_set(F.to_date(self.bucket)).alias("days"), F.min(self.bucket).alias("first")).first()
        if found.days:
            both = self.read(found.days, batch_id).unionByName(partials)
            _write_by_day(both.groupBy(self.bucket).agg(*[F.sum(c).cast(t).alias(c) for c, t in self.sums.items()]),
                          self.bucket, batch_id, self.path)
        partials.unpersist()
        return set(found.days), found.first


@dataclass(frozen=True)
class AlertRule:
    """What to alert on. ``over`` finds the alerts in totals, given the feed's first bucket; a window that starts on
    one day needs the totals of the days ``needs`` away from it."""
    bucket: str
    sums: dict[str, str]
    partials: Callable[[DataFrame], DataFrame]
    over: Callable[[DataFrame, dt.datetime], DataFrame]
    columns: str
    span_seconds: int
    needs: tuple[int, ...]

    @property
    def start(self) -> str:
        return self.columns.split()[0]


ERROR_ALERTS = "window_start timestamp_ntz, window_end timestamp_ntz, errors bigint"
COST_ALERTS = "hour_start timestamp_ntz, cost decimal(38,11), previous_cost decimal(38,11)"


def error_rule(threshold: int = 100, span_seconds: int = 600, slide_seconds: int | None = None) -> AlertRule:
    """Windows with more than ``threshold`` errors, next to each other or every ``slide_seconds``."""
    def over(minutes: DataFrame, first: dt.datetime) -> DataFrame:
        found = (live.sliding_alerts_from_minutes(minutes, threshold, span_seconds, slide_seconds) if slide_seconds
                 else live.alerts_from_minutes(minutes, threshold, span_seconds))
        return found.select("window_start", plus_seconds("window_start", span_seconds).alias("window_end"), "errors")

    return AlertRule("b", {"messages": "bigint", "errors": "bigint"}, minute_partials, over, ERROR_ALERTS, span_seconds, (0, 1))


def cost_rule(prices: DataFrame, factor: int = 3) -> AlertRule:
    """Hours that cost more than ``factor`` times the same hour a week before; ``prices`` has one current price per model."""
    def partials(changes: DataFrame) -> DataFrame:
        return live.live_token_spend(ev.counting(ev.message_events(changes)), prices)

    return AlertRule("hour_start", {"cost": "decimal(38,11)"}, partials, lambda hours, first: live.cost_alerts(hours, factor, first),
                     COST_ALERTS, 3600, (-7, 0))


def _days(first: dt.datetime, last: dt.datetime) -> set[dt.date]:
    return {first.date() + i * _DAY for i in range((last.date() - first.date()).days + 1)}


def send_alerts(stream: DataFrame, rule: AlertRule, dest: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the change feed and append each alert of a rule once to ``dest/alerts``."""
    dest, lag = dest.rstrip("/"), dt.timedelta(seconds=MAX_LAG_SECONDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = DayTotals(spark, f"{dest}/totals", rule.bucket, rule.sums)
        changes = first_deliveries(batch, dest, batch_id).persist()
        touched, first = totals.add(rule.partials(changes), batch_id)
        high = changes.agg(F.max("commit_ts")).first()[0]
        changes.unpersist()
        before = spark.read.schema(PROGRESS).parquet(f"{dest}/progress/batch_id={batch_id - 1}").first() if batch_id else None
        old_high, old_first = before or (None, None)
        high, first = max(filter(None, (high, old_high)), default=None), min(filter(None, (first, old_first)), default=None)
        spark.createDataFrame([(high, first)], PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{dest}/progress/batch_id={batch_id}")
        if first is None:
            return

        days = {day - n * _DAY for day in touched for n in rule.needs}
        if old_high and high > old_high:  # windows that are final from now on
            days |= _days(old_high - lag - dt.timedelta(seconds=rule.span_seconds), high - lag)
        if old_first and first < old_first:  # an earlier start of the feed gives more windows a past to compare with
            days |= {day - n * _DAY for day in _days(first, old_first) for n in rule.needs}
        found = rule.over(totals.read({day + n * _DAY for day in days for n in rule.needs}, batch_id + 1), first)
        final = plus_seconds(rule.start, rule.span_seconds + MAX_LAG_SECONDS) <= F.lit(high).cast("timestamp_ntz")
        due = found.where(F.to_date(rule.start).isin(sorted(days)) & final)
        sent = [path for day in sorted(days) for path in _batches_of(spark, f"{dest}/alerts/day={day}", batch_id).values()]
        if sent:
            due = due.join(spark.read.schema(rule.columns).parquet(*sent).select(rule.start), rule.start, "left_anti")
        _write_by_day(due, rule.start, batch_id, f"{dest}/alerts")

    return _run(stream, write, checkpoint, available_now)


def sent_alerts(spark: SparkSession, dest: str, columns: str = ERROR_ALERTS) -> DataFrame:
    """The alerts sent so far; ``columns`` is ERROR_ALERTS or COST_ALERTS."""
    return spark.read.schema(columns).parquet(f"{dest.rstrip('/')}/alerts").select(*[c.split()[0] for c in columns.split(", ")])
