"""Column expressions on whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The white-space characters that part words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under one folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def text_of(name: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array if it has none."""
    return F.filter(F.split(F.btrim(text, F.lit(BLANKS)), BLANK_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text, as long; 0 for null."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(bare, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(bare, BLANK_RUN))).cast("long")


def hashed_sample(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Of each group the ``size`` documents whose ``doc_id`` has the smallest hash, with their place in that order.

    ``rows`` has doc_id and ``group``, of which there are few values. A threshold on the hash, from the number of rows
    of a group, leaves little more than ``size`` of them to be ranked, so no task sorts a large group.
    """
    counts = rows.groupBy(F.col(group).alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    # Six standard deviations more than asked for.
    share = (size + 6 * size ** 0.5 + 40) / F.col("_n")
    near = (rows.join(F.broadcast(counts), F.col(group) == F.col("_of"))
                .where(F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5 <= share).select("doc_id", group).distinct())
    order = Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
