"""Column expressions shared by the staging, mart and report code.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagemart.schemas import COST, TOTAL

# Open end of a price version: the version has not been superseded.
OPEN_END = "9999-12-31"

# The ratings a review may carry once trimmed; anything else is not a rating.
VALID_RATINGS = ["1", "2", "3", "4", "5"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters that count as white space: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def rtrim_id(c: str | Column) -> Column:
    """Identifier with trailing white space removed; case and leading spaces kept.

    A character-set trim, not a regular expression: it runs in generated code
    without backtracking.
    """
    return F.rtrim(col(c), F.lit(WHITE_SPACE))


def has_text(c: str | Column) -> Column:
    """True when a text log is non-null and holds a non-white-space character."""
    return F.coalesce(F.regexp_like(col(c), F.lit(r"\S")), F.lit(False))


def date_key(ts: str | Column) -> Column:
    """A timestamp's calendar day as a yyyyMMdd string."""
    return F.date_format(col(ts), "yyyyMMdd")


def month_key(ts: str | Column) -> Column:
    """A timestamp's month as a yyyy-MM string."""
    return F.date_format(col(ts), "yyyy-MM")


def validity_start(ts: str | Column) -> Column:
    """First day of a price version: the date of the change."""
    return F.to_date(col(ts))


def validity_end(ts: str | Column) -> Column:
    """Last day of a superseded version: the day before the next change."""
    return F.date_sub(F.to_date(col(ts)), 1)


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def token_cost(tokens: str | Column, price_per_1k: str | Column) -> Column:
    """tokens x price per 1,000 tokens / 1,000, exact in decimals; null price gives null.

    Multiplying by the decimal 0.001 keeps the result exact (dividing by an
    integer would widen the scale past 38 digits and round).
    """
    t = col(tokens).cast("decimal(10,0)")
    return (t * col(price_per_1k) * F.lit(Decimal("0.001"))).cast(COST)


def money_sum(c: str | Column) -> Column:
    """Sum of a cost column, nulls ignored, 0 when all are null."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(TOTAL)


def row_cost(prompt: str | Column = "prompt_token_prices",
             completion: str | Column = "completion_token_prices") -> Column:
    """Prompt plus completion cost of one row, nulls as 0."""
    return (F.coalesce(col(prompt), F.lit(0)) + F.coalesce(col(completion), F.lit(0))).cast(TOTAL)


def rating_value(c: str | Column) -> Column:
    """A rating text as an integer 1..5 when, trimmed, it is exactly one of them; else null."""
    t = F.trim(col(c))
    return F.when(t.isin(VALID_RATINGS), t.cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Seconds from earlier to later, with fractions, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(1_000_000.0)


def floor_time(ts: str | Column, unit_seconds: int) -> Column:
    """Start of the bucket of unit_seconds, aligned to the epoch (so to the hour), that holds ts."""
    micros = epoch_micros(ts)
    step = unit_seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(step))
    return F.timestamp_add("MICROSECOND", start, F.lit(EPOCH).cast("timestamp_ntz"))


def plus_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """ts shifted by a number of seconds (negative to go back)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", s, col(ts))
