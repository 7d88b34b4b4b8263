"""Token ids of whole documents in Parquet files that can be read in part.

``write_token_files`` range-partitions documents by ``doc_id``, encodes each
partition and writes one row per document, in ascending ``doc_id`` order over
all files. Ids are a list column with dictionary encoding (16 bits an id for a
50,000-word vocabulary); the number columns beside it are delta-encoded. Row
groups and pages are kept small and carry page indexes, so a reader that asks
for some documents, or for the counts alone, skips the rest of the ids.

A document's ``start`` (ids of all documents before it) is its place within
its file plus the totals of the files before, which come from the counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.llm.encode import encoder, tokenizer_spec

FILE_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"
#: Texts encoded at a time.
_TEXTS = 256


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      row_group_bytes: int = 16 << 20, rows_per_page: int = 200) -> None:
    """Encode every document, append ``end_id`` to it, and write the files under ``path``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. A null text
    is an empty one and yields ``end_id`` alone; rows that repeat a ``doc_id``
    are all written, next to each other. No documents give files without rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                ids = [x + end for x in encoder(spec.value).encode(some.column("text").to_pylist())]
                counts = np.array([len(x) // 4 for x in ids], dtype="int64")
                ends = np.cumsum(counts)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                offsets = pa.array(np.concatenate([[0], ends]).astype("int32"))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").cast(pa.int64()), pa.array(np.full(len(ids), part, dtype="int32")),
                     pa.array(start + ends - counts), pa.array(counts), pa.ListArray.from_arrays(offsets, values)],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "token_ids"])
                start += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(encode, FILE_SCHEMA)
         .write.option("parquet.writer.version", "PARQUET_2_0")
         .option("parquet.enable.dictionary", "false")
         .option("parquet.enable.dictionary#token_ids.list.element", "true")
         .option("parquet.block.size", row_group_bytes)
         .option("parquet.page.row.count.limit", rows_per_page)
         .option("compression", "zstd")
         .parquet(path))


def _with_start(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    files = spark.read.parquet(path)
    # One row per written partition, so one window and a broadcast are small however large the corpus is.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
                  .select("part", F.coalesce(before, F.lit(0)).alias("before")))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return files.join(F.broadcast(parts), "part").select("doc_id", start, "n_tokens", *columns)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and n_tokens of every document; reads no token ids."""
    return _with_start(spark, path, [])


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """doc_id, start, n_tokens and token_ids, of the documents from ``first`` to ``last`` where given."""
    rows = _with_start(spark, path, ["token_ids"])
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.where(F.col("doc_id") <= last)
    return rows


def with_checksum(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            values, offsets = memoryview(ids.values.to_numpy().astype("<u4", copy=False)), ids.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(sums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
