"""The star schema built from one folder of source tables.

``Mart`` wires the staging, dimension and fact builders together and builds
each piece lazily, at most once per object, so a report asks for ``mart.fact``
and gets exactly the plan it needs and nothing more. The price versions are
checkpointed, and staged messages and the fact are written as Parquet when first built, like the
mart tables a nightly load publishes: every report then reads the columns it
needs instead of recomputing the joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from usagemart.plans import calendar, fact, models_dim, staging, users_dim
from usagemart.schemas import FACT_MESSAGES, STAGED
from usagemart.session import scratch_path
from usagemart.sources.tables import Sources


class Mart:
    def __init__(self, spark: SparkSession, root: str, boundary: str = "midnight"):
        self.spark = spark
        self.src = Sources(spark, root)
        self.boundary = boundary

    def _written(self, rows: DataFrame, label: str, schema: StructType) -> DataFrame:
        path = scratch_path(self.spark, label)
        rows.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    # ---------------------------------------------------------- staging
    @cached_property
    def messages(self) -> DataFrame:
        """Staged messages, each once, written to the shared folder for the reports on messages."""
        return self._written(self.staged_messages, "staged-messages", STAGED["messages"])

    @property
    def staged_messages(self) -> DataFrame:
        """Staged messages as a plan, for jobs that go through them once, joined by id: stored rows would be shuffled by id again."""
        return staging.stage_messages(self.src.messages)

    @cached_property
    def conversations(self) -> DataFrame:
        return staging.stage_conversations(self.src.convos)

    @cached_property
    def message_reviews(self) -> DataFrame:
        return staging.stage_message_reviews(self.src.message_reviews)

    @cached_property
    def app_reviews(self) -> DataFrame:
        return staging.stage_app_reviews(self.src.app_reviews)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.src.user_subscriptions)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(self.src.users)

    @property
    def plans(self) -> DataFrame:
        return self.src.plans

    # ---------------------------------------------------------- dimensions
    @cached_property
    def dim_models(self) -> DataFrame:
        """Every price version after all daily copies, checkpointed (it is joined and counted)."""
        return models_dim.replay_history(self.src.model_snapshots).checkpoint(eager=True)

    @cached_property
    def dim_users(self) -> DataFrame:
        return users_dim.build_dim_users(self.subscriptions, self.app_reviews, self.plans)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar.build_dim_date(self.src.messages)

    # ---------------------------------------------------------- fact
    @cached_property
    def _fact_by_month(self) -> DataFrame:
        """The message fact with its month (yyyyMM), written once to the shared folder with one folder per month."""
        built = fact.build_fact(self.staged_messages, self.conversations, self.message_reviews,
                                self.dim_users, self.dim_models, self.boundary)
        path = scratch_path(self.spark, "fact")
        # Rebalancing gathers each month in few files, and splits a month that is too large for one task.
        (built.withColumn("month", F.substring("date_key", 1, 6)).hint("rebalance", "month")
              .write.partitionBy("month").parquet(path))
        return self.spark.read.schema(StructType([*FACT_MESSAGES.fields, StructField("month", StringType())])).parquet(path)

    @cached_property
    def fact(self) -> DataFrame:
        """The message fact, one row per consistent message and matching price version."""
        return self._fact_by_month.drop("month")

    def fact_of_months(self, first: str, last: str) -> DataFrame:
        """The fact of the months from ``first`` to ``last`` (yyyyMM, both included); no other month is read."""
        return self._fact_by_month.where(F.col("month").between(first, last)).drop("month")
