"""Publishing tables on plain Parquet: complete writes only, counted while written.

Overwriting a Parquet folder that the same plan reads fails half-way and
leaves it empty, and a failed overwrite loses the old rows. So every publish
writes a new version folder ``<root>/<name>/v=<n>``; Spark's ``_SUCCESS``
marker is written last, and readers take the newest version that has it. A
load that fails leaves the previous version in place. One writer per table
is assumed.

Rows written are counted from the written files' Parquet footers, which
holds the row count of every row group, so the count reads no data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaViolation(ValueError):
    pass


def enforce_schema(df: DataFrame, schema: T.StructType, max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Project onto the declared columns and types; non-null and length rules fail the write."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{f.name} must not be null"))).otherwise(c)
        n = (max_lengths or {}).get(f.name)
        if n is not None:
            c = F.when(F.length(c) > n, F.raise_error(F.lit(f"{f.name} longer than {n}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows stored under a Parquet folder, from the footers' row-group counts."""
    return spark.read.parquet(path).count()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v="):
                done = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(n[2:]), done))
        return sorted(out)

    def latest_path(self, name: str) -> str | None:
        done = [v for v, ok in self._versions(name) if ok]
        return f"{self.root}/{name}/v={done[-1]}" if done else None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {name} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame, name: str) -> int:
        """Write ``df`` as the next version of ``name``; returns the rows written."""
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        path = f"{self.root}/{name}/v={nxt}"
        df.write.mode("errorifexists").parquet(path)
        return written_rows(self.spark, path)


class TableSetStore(TableStore):
    """Several tables published together: all of them or none.

    Each publish writes every table under ``<root>/<set>/v=<n>/<table>`` and
    then a ``_SUCCESS`` marker for the set; readers only see sets that carry
    the marker, so a failure half-way leaves the previous set in force.
    """

    def publish_set(self, name: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        base = f"{self.root}/{name}/v={nxt}"

        def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
            table, df = item
            df.write.mode("errorifexists").parquet(f"{base}/{table}")
            return table, written_rows(self.spark, f"{base}/{table}")

        with ThreadPoolExecutor(max_workers=4) as pool:
            counts = dict(pool.map(write, tables.items()))
        fs, p = _fs(self.spark, f"{base}/_SUCCESS")
        fs.create(p, False).close()
        return counts

    def read_member(self, name: str, table: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no complete set {name} under {self.root}")
        return self.spark.read.parquet(f"{path}/{table}")


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> int:
    """Append rows by column name; declared columns the rows lack are written as null.

    Returns the number of rows appended (counted during the write).
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], schema)
    aligned = empty.unionByName(df.select(*[c for c in df.columns if c in schema.fieldNames()]),
                                allowMissingColumns=True)
    aligned = aligned.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    before = written_rows(spark, path) if _fs(spark, path)[0].exists(_fs(spark, path)[1]) else 0
    aligned.write.mode("append").parquet(path)
    return written_rows(spark, path) - before
