"""Exact de-duplication by merging runs of text digests in rounds.

Texts are equal when they match after all ASCII white space is deleted; their
SHA-256 digest stands for them. Each input partition is a run of digests with
the best row of each. In a round, every ``fan_in`` neighbouring runs are
merged by digest and the better row of each pair stays, until one run is left,
dealt over all tasks by digest. A digest that a large share of all rows carry
thus shrinks to one row per run before any round brings its rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.llm.text import BLANK_RUN, text_of
from usagemart.session import shared_dir


def merge_runs(digests: DataFrame, runs: int, fan_in: int = 8) -> DataFrame:
    """digest, best, group_size over all runs; ``digests`` has digest, rank (the smallest is best) and run."""
    merged = digests.select("digest", F.col("rank").alias("best"), F.lit(1).cast("long").alias("group_size"), "run")
    while True:
        runs = -(-runs // fan_in)
        merged = (merged.groupBy("digest", F.floor(F.col("run") / fan_in).alias("run"))
                        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
        if runs <= 1:
            return merged.drop("run")


def find_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the row with the most characters in the original text
    stays, then the one with the smallest ``doc_id``; of rows that repeat a
    ``doc_id`` too, one stays. A null text is an empty one, equal to texts of
    white space alone. No documents give no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bare = F.regexp_replace(text_of(), BLANK_RUN, "")
    digests = (docs.select("doc_id", F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(text_of()).alias("n"),
                           F.monotonically_increasing_id().alias("row"))
                   .select("doc_id", "digest", F.struct((-F.col("n")).alias("n"), "doc_id", "row").alias("rank"),
                           (F.spark_partition_id() % runs).alias("run"))
                   .checkpoint())  # fixes the row numbers, and reads the texts once
    best = merge_runs(digests, runs, fan_in)
    return (digests.join(best, "digest")
                   .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                           (F.col("rank") == F.col("best")).alias("kept"),
                           F.lower(F.hex("digest")).alias("text_sha256")))
