"""The calendar dimension: one row per day with its calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import date_key
from usagemart.schemas import DIM_DATE


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Expand a one-row frame of (start_date, end_date) into one row per day, inclusive.

    The span is calendar time (hundreds of rows), generated lazily without
    a round trip through the driver.
    """
    return bounds.select(F.explode(F.sequence("start_date", "end_date")).alias("full_date"))


def calendar(days: DataFrame) -> DataFrame:
    """Calendar attributes of each day; Sunday is day 1 and the weekend is Saturday and Sunday."""
    d = F.col("full_date")
    dow = F.dayofweek(d)
    out = days.select(
        date_key(d).alias("date_key"), d.alias("full_date"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"), dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), dow.isin(1, 7).alias("is_weekend"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def build_dim_date(messages: DataFrame, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Days from start_date to end_date; defaults are the least and greatest message dates."""
    bounds = messages.agg(F.to_date(F.min("created_at")).alias("start_date"),
                          F.to_date(F.max("created_at")).alias("end_date"))
    if start_date is not None:
        bounds = bounds.withColumn("start_date", F.lit(start_date).cast("date"))
    if end_date is not None:
        bounds = bounds.withColumn("end_date", F.lit(end_date).cast("date"))
    return calendar(calendar_days(bounds))
