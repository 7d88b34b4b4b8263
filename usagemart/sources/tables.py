"""Reading the operational tables with their declared schemas.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of parts). The
declared schema is checked against the stored one before the scan, so a
column whose type changed fails the load instead of being silently cast, and
the scan itself only carries the columns a job selects (Parquet column pruning
and filter pushdown apply as usual).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagemart.schemas import SOURCE


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table and project it onto its declared schema."""
    declared = schema if schema is not None else SOURCE[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


class Sources:
    """The source tables under one folder; each is read lazily, once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
