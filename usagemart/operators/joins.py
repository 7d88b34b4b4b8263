"""The point-in-time (interval) join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def version_match(ts: Column, start: Column, end: Column, boundary: str = "midnight") -> Column:
    """Whether a timestamp falls in a version's inclusive [start, end] date range.

    ``midnight`` compares the timestamp with the bound dates at 00:00, so the
    end day's later hours match nothing; ``day`` compares the timestamp's date,
    so a version covers its whole last day.
    """
    if boundary == "midnight":
        return (start.cast("timestamp_ntz") <= ts) & (ts <= end.cast("timestamp_ntz"))
    if boundary == "day":
        d = F.to_date(ts)
        return (start <= d) & (d <= end)
    raise ValueError(f"unknown boundary {boundary!r}")


def join_point_in_time(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
                       ts: str, start: str, end: str, boundary: str = "midnight") -> DataFrame:
    """Left join each fact to every version of its key whose date range holds ``ts``.

    Versions grow with the number of members and days, not with the facts, so
    they are broadcast: the join is a hash lookup with a residual range test and
    the facts, most of them on a few keys, are never shuffled.
    """
    cond = (F.col(fact_key) == F.col(version_key)) & version_match(
        F.col(ts), F.col(start), F.col(end), boundary)
    return facts.join(F.broadcast(versions), cond, "left")
