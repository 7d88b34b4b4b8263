"""Mixing sources to target weights by thresholds on a hash of each document.

Every source gets a target number of words. Whole multiples of a source repeat
all its documents; the rest of its target is a budget that some of its
documents fill: those whose hash lies below the source's threshold. Thresholds
are found from histograms: words are summed by source and leading hash bits,
the bucket in which the budget runs out is found, and only its documents are
summed again by the next bits. So nothing is sorted, a larger budget takes the
same documents and more, and every run takes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagemart.llm.text import word_count
from usagemart.operators.keys import dense_key
from usagemart.session import shared_dir

_HASH_BITS = 60
_BUCKET_BITS = 10


def _position(doc_id: Column) -> Column:
    """A document's fixed place in [0, 2^60), independent of other uses of its hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), doc_id), 64 - _HASH_BITS)


def source_targets(sizes: DataFrame, most_repeats: int = 3, weight_cycle: int = 3) -> DataFrame:
    """source, source_size, target: the words of all sources shared by weight, at most ``most_repeats`` times a source.

    Sources weigh 1, 2, ... ``weight_cycle`` in turn, by code point, null last.
    What a source cannot take is shared among the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = dense_key(by_source.withColumn("is_null", F.col("source").isNull()), ["is_null", "source"], "place")
    sources = numbered.select("source", "source_size",
                              ((F.col("place") - 1) % weight_cycle + 1).alias("weight")).checkpoint()
    cap = F.col("source_size") * most_repeats
    level, capped_before = 0.0, -1
    while True:
        over = F.lit(capped_before >= 0) & (F.col("weight") * level > cap)
        sums = sources.agg(F.count_if(over).alias("capped"), F.sum("source_size").alias("all"),
                           F.sum(F.when(over, cap)).alias("given"),
                           F.sum(F.when(~over, F.col("weight"))).alias("weights")).first()
        if not sums.weights or sums.capped == capped_before:
            break
        level, capped_before = ((sums["all"] or 0) - (sums.given or 0)) / sums.weights, sums.capped
    return sources.select("source", "source_size", F.least(F.col("weight") * level, cap.cast("double")).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """targets with copies and below: each document is taken ``copies`` times, and once more if position < below."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("copies", times.cast("int"))
                   .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
                   .withColumn("below", F.lit(0).cast("long")).checkpoint())
    inside = sizes
    for taken_bits in range(0, _HASH_BITS, _BUCKET_BITS):
        width = 1 << (_HASH_BITS - taken_bits - _BUCKET_BITS)
        bucket = F.floor(F.col("position") / width)
        sums = (inside.groupBy("source", bucket.alias("bucket"))
                      .agg(F.sum("size").alias("size"), (F.min("position") == F.max("position")).alias("single")))
        # At most 1,024 buckets a source.
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (sums.withColumn("upto", upto).withColumnRenamed("source", "of")
                    .join(plan.select("source", "budget"), F.col("of").eqNullSafe(F.col("source")))
                    .where(F.col("upto") - F.col("size") <= F.col("budget"))
                    .groupBy("source").agg(F.max_by(F.struct("bucket", "size", "upto", "single"), "bucket").alias("e")))
        edge = edge.select(F.col("source").alias("of"), "e.*")
        before = F.col("upto") - F.col("size")
        # A bucket that is one position goes in or stays out as a whole, whichever is nearer.
        takes = F.col("single") & (F.col("budget") - before > F.col("size") / 2)
        plan = (plan.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
                    .select("source", "source_size", "target", "copies",
                            F.when(F.col("single"), 0.0).otherwise(F.coalesce(F.col("budget") - before, "budget"))
                            .alias("budget"),
                            F.coalesce((F.col("bucket") + F.when(takes, 1).otherwise(0)) * width, "below").alias("below"),
                            F.when(~F.col("single"), F.col("bucket")).alias("open")).checkpoint())
        still = plan.where(F.col("open").isNotNull()).select(F.col("source").alias("of"), "open")
        if still.isEmpty():
            break
        inside = (inside.join(still, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("open")))
                        .select("source", "size", "position"))
    return plan.select("source", "source_size", "target", "copies", "below")


def mix(docs: DataFrame, most_repeats: int = 3, weight_cycle: int = 3) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with size, source_size, target and copies (how often the mix takes it).

    A document's size is its number of words; a null text has none. A null
    source is a source like any other. Rows that repeat a ``doc_id`` are taken
    or left together. Documents without words are taken or left by hash too.
    """
    shared_dir(docs.sparkSession)
    sizes = (docs.select("source", word_count(F.col("text")).alias("size"), _position(F.col("doc_id")).alias("position"))
                 .checkpoint())
    plan = thresholds(sizes, source_targets(sizes, most_repeats, weight_cycle)).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"),
                       _position(F.col("doc_id")).alias("position"))
    extra = F.when(F.col("position") < F.col("below"), 1).otherwise(0)
    return (rows.join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
                .select("doc", "size", "source_size", "target", (F.col("copies") + extra).alias("copies")))


def mixed_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    return (mix(docs, **options).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))
