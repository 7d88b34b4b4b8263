"""Top-1 per key and dense surrogate keys, both without a single-partition step.

``latest_per_key`` is an aggregation of ``max(struct(order..., payload...))``:
it combines map-side before the shuffle, so a key that holds a third of all
rows costs one partial row per input partition instead of one giant sorted
window partition.

``dense_key`` numbers rows 1..N in a global order. A plain ``row_number()``
over an unpartitioned window pulls every row into one task; instead the rows
are range-partitioned and sorted, checkpointed (so the partition boundaries
are fixed and survive executor loss), counted per partition, and each row gets
its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagemart.session import shared_dir

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (columns compared left to right, nulls lowest).

    The result has ``keys``, then ``order``, then ``payload`` (default: all other
    columns). Ties on every order column go to the greatest payload, so the
    choice is deterministic.
    """
    order_names = list(order)
    rest = [c for c in (payload if payload is not None else df.columns)
            if c not in keys and c not in order_names]
    packed = F.struct(*[F.col(c) for c in order_names + rest])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_top"))
              .select(*keys, *[F.col(f"_top.{c}").alias(c) for c in order_names + rest]))


def small_dense_key(df: DataFrame, order: Sequence[str], name: str, offset: int = 0) -> DataFrame:
    """dense_key for tables whose size has a fixed bound (e.g. price versions of a few models).

    A global window runs in one task, which is only acceptable because the
    input cannot grow with the data volume.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(name, (F.lit(int(offset)) + F.row_number().over(w)).cast("bigint"))


def dense_key(df: DataFrame, order: Sequence[str], name: str, offset: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = offset + 1..N following ``order`` ascending (binary string order).

    ``order`` must identify rows uniquely for the numbering to be repeatable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(max(1, n), *[F.col(c).asc_nulls_first() for c in order])
                .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
                .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a global window and a broadcast are safe.
    starts = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    base = F.lit(int(offset))
    return (ranged.join(F.broadcast(starts), "_pid")
                  .withColumn(name, (base + F.col("_start") + F.col("_pos") + 1).cast("bigint"))
                  .drop("_pid", "_pos", "_start"))
