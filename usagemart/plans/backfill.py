"""The marts of every past night, as each night would have built them, stored as changes.

Night d sees rows created before its cut (d at ``cut_hour``:00) and the model
dimension after every copy taken before the cut. Most rows of a night's mart are
those of the night before, so each row is worked out once, with the nights on
which it begins and ends:

* a price version changes when the copy that closes it arrives;
* a user changes when a later subscription or a newer app review arrives;
* a message's fact row changes when a price version opens or closes for it, or a
  newer review arrives. It names the user, not the user's key, which is
  numbered anew every night.

A night's folder holds the rows that begin with it and those that end. ``NightMarts`` puts any night together again. Nights are written in
runs; the figures of a night are written last and mark it as complete, so a run
that stopped is taken up at the first night without figures.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.functions.columns import open_end, plus_seconds, row_cost, rtrim_id
from usagemart.operators.joins import version_match
from usagemart.operators.keys import dense_key
from usagemart.plans import staging
from usagemart.plans.fact import fact_columns
from usagemart.plans.models_dim import DIM_COLUMNS
from usagemart.plans.users_dim import plan_lookup
from usagemart.schemas import DIM_USERS, FACT_MESSAGES, TOTAL

#: What tells the rows of each table apart that begin on one night.
KEYS = {"dim_models": ["model_sk"], "dim_users": ["user_id"], "fact_messages": ["id", "model_sk"]}


def _date(day: str) -> Column:
    return F.lit(day).cast("date")


@dataclass(frozen=True)
class Nights:
    """The nights to rebuild; what happened before the first one counts as its own."""
    first: str = "2025-07-01"
    last: str = "2025-12-31"
    cut_hour: int = 22

    def seeing(self, ts: str | Column) -> Column:
        """The first of the nights whose cut is later than ``ts``; null for null."""
        night = F.to_date(plus_seconds(ts, (24 - self.cut_hour) * 3600))
        return F.when(night.isNotNull(), F.greatest(night, _date(self.first)))


# ------------------------------------------------------------------ rows with the nights they begin and end
def model_rows(versions: DataFrame, nights: Nights) -> DataFrame:
    """Price versions, current until the night that sees them closed; ``versions`` has the copy times of both."""
    opened, closed = nights.seeing("opened_by"), nights.seeing("closed_by")
    current = versions.withColumn("effective_end_date", open_end()).withColumn("is_current", F.lit(1))
    rows = (current.select(*DIM_COLUMNS, opened.alias("began"), closed.alias("ended"))
                   .union(versions.where("closed_by is not null").select(*DIM_COLUMNS, closed, F.lit(None).cast("date"))))
    return rows.where("ended is null or began < ended")


def user_rows(subscriptions: DataFrame, app_reviews: DataFrame, plans: DataFrame, nights: Nights) -> DataFrame:
    """Subscribed users with their latest subscription and app rating, from the source tables."""
    term = F.struct("start_time", rtrim_id("id").alias("id"), rtrim_id("plan_id").alias("plan_id"), "end_time", "active_status")
    seen = subscriptions.select(rtrim_id("user_id").alias("user_id"), nights.seeing("created_at").alias("began"), term.alias("term"))
    reviews = app_reviews.select(rtrim_id("user_id").alias("user_id"), nights.seeing("created_at").alias("began"),
                                 F.struct("created_at", rtrim_id("id").alias("id"), "rating").alias("review")).where("user_id is not null")
    daily = (seen.unionByName(reviews, allowMissingColumns=True).groupBy("user_id", "began")
                 .agg(F.max("term").alias("term"), F.max("review").alias("review")))
    by_night = Window.partitionBy("user_id").orderBy("began")  # a row for each night on which something arrived
    so_far = by_night.rowsBetween(Window.unboundedPreceding, 0)
    state = daily.select("user_id", "began", F.max("term").over(so_far).alias("term"), F.max("review").over(so_far).alias("review"))
    changed = state.withColumn("same", F.lag("term").over(by_night).eqNullSafe(F.col("term"))
                               & F.lag("review").over(by_night).eqNullSafe(F.col("review"))).where("term is not null and not same")
    rows = changed.select("user_id", "term.plan_id", F.col("review.rating").alias("user_last_rating"), "term.start_time", "term.end_time",
                          "term.active_status", "began", F.lead("began").over(by_night).alias("ended"))
    return rows.join(plan_lookup(plans), "plan_id", "left")


_PRICES = {"model_sk": "bigint", "_v_model_id": "string", "_v_pp": "decimal(18,6)", "_v_cp": "decimal(18,6)"}


def _matching_prices(nights: Nights, boundary: str) -> Column:
    """The price versions in ``versions`` that match a message, with the nights on which they do, in order."""
    created, far, begins = F.col("created_at"), open_end(), nights.seeing("created_at")

    def state(v: Column) -> Column:
        lasts = v["closed_by"].isNull() | version_match(created, v["effective_start_date"], v["effective_end_date"], boundary)
        return F.struct(F.greatest(begins, nights.seeing(v["opened_by"])).alias("began"),
                        F.when(lasts, far).otherwise(nights.seeing(v["closed_by"])).alias("ended"), *[v[c].alias(c) for c in _PRICES])

    started = F.filter("versions", lambda v: version_match(created, v["effective_start_date"], far, boundary))
    priced = F.array_sort(F.filter(F.transform(started, state), lambda x: x["began"] < x["ended"]))
    fields = ", ".join(f"{c}: {t}" for c, t in _PRICES.items())
    return F.coalesce(priced, F.array().cast(f"array<struct<began: date, ended: date, {fields}>>"))


def _with_gaps(begins: Column) -> Column:
    """The prices in ``priced``, and no price on the nights that none of them reaches."""
    far, nothing = open_end(), [F.lit(None).cast(t).alias(c) for c, t in _PRICES.items()]

    def reach(prices: Column) -> Column:
        return F.greatest(begins, F.array_max(F.transform(prices, lambda x: x["ended"])))

    before = F.transform("priced", lambda x, i: F.struct(reach(F.slice("priced", 1, i)).alias("began"), x["began"].alias("ended"), *nothing))
    after = F.array(F.struct(reach(F.col("priced")).alias("began"), far.alias("ended"), *nothing))
    return F.filter(F.concat("priced", before, after), lambda x: x["began"] < x["ended"])


def fact_rows(messages: DataFrame, convos: DataFrame, message_reviews: DataFrame, versions: DataFrame, nights: Nights,
              boundary: str = "midnight") -> DataFrame:
    """Fact rows with ``user_id`` for the user key; ``messages`` and ``convos`` are staged, reviews as in the source.

    Versions are gathered by model, whose number of versions is bounded by the
    days, and looked up by each message; a message is shuffled twice, to its
    reviews and to its conversation, before it gets its prices.
    """
    prices = versions.select("model_sk", F.col("model_id").alias("_v_model_id"), F.col("prompt_price_per_1k").alias("_v_pp"),
                             F.col("completion_price_per_1k").alias("_v_cp"), "effective_start_date", "effective_end_date", "opened_by", "closed_by")
    by_model = prices.groupBy(F.col("_v_model_id").alias("model_id")).agg(F.collect_list(F.struct("*")).alias("versions"))

    review = F.struct("created_at", rtrim_id("id").alias("id"), "rating", "category")
    daily = (message_reviews.groupBy(rtrim_id("message_id").alias("_message_id"), nights.seeing("created_at").alias("_from"))
                            .agg(F.max(review).alias("_review")))
    by_night = Window.partitionBy("_message_id").orderBy("_from")  # a row for each night with a review
    latest = daily.select("*", F.lead("_from").over(by_night).alias("_to"), F.lag("_review.created_at").over(by_night).alias("_before"))
    reviewed = staging.consistent_messages(messages).join(latest, (F.col("id") == F.col("_message_id")) & (F.col("_review.created_at") >= F.col("created_at")), "left")
    begins, far, no_text = nights.seeing("created_at"), open_end(), F.lit(None).cast("string")
    unreviewed_until = (F.when(F.col("_from").isNull(), far)
                         .when(F.col("_before").isNull() | (F.col("_before") < F.col("created_at")), F.col("_from")))
    states = F.array(
        F.struct(F.greatest("_from", begins).alias("from"), F.coalesce("_to", far).alias("to"), F.col("_review.rating").alias("last_rating"),
                 F.col("_review.category").alias("last_category")),
        F.struct(begins.alias("from"), unreviewed_until.alias("to"), no_text.alias("last_rating"), no_text.alias("last_category")))
    states = F.filter(states, lambda x: F.coalesce(x["from"] < x["to"], F.lit(False)) & x["from"].isNotNull())
    # The first state exists only with a review; without one its end alone would be open.
    states = F.when(F.col("_from").isNull(), F.slice(states, -1, 1)).otherwise(states)

    talks = convos.select(F.col("id").alias("_c_id"), F.col("user_id"), F.col("created_at").alias("_c_at"))
    known = reviewed.join(talks, (F.col("conversation_id") == F.col("_c_id")) & (F.col("_c_at") <= F.col("created_at")), "left")
    priced = (known.join(F.broadcast(by_model), "model_id", "left")
                   .withColumn("priced", _matching_prices(nights, boundary)).withColumn("prices", _with_gaps(begins))
                   .drop("versions", "model_id", "priced"))
    rows = priced.select("*", F.explode(states).alias("_state")).select("*", F.explode("prices").alias("_price"))
    return (rows.withColumn("began", F.greatest("_price.began", "_state.from")).withColumn("ended", F.least("_price.ended", "_state.to"))
                .where("began < ended").select("*", "_price.model_sk", "_price._v_model_id", "_price._v_pp", "_price._v_cp",
                                               "_state.last_rating", "_state.last_category")
                .select("user_id", *fact_columns(), "began", F.when(F.col("ended") < far, F.col("ended")).alias("ended")))


# ------------------------------------------------------------------ storing and reading nights
class NightMarts:
    """The marts of past nights under one folder: ``<table>/run_date=<d>`` and ``figures/run_date=<d>``.

    A row that ends on a night is stored again with it; only there ``run_date`` differs from ``began``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def complete_nights(self) -> list[str]:
        """The nights that can be read, in order."""
        from usagemart.operators.publish import _fs
        fs, p = _fs(self.spark, f"{self.path}/figures")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(n.removeprefix("run_date=") for n in names if n.startswith("run_date="))

    def write(self, tables: dict[str, DataFrame], nights: Nights, most: int | None = None) -> list[str]:
        """Write the nights that are missing, at most ``most`` of them; returns those written.

        ``tables`` has the rows of each table with the nights they begin and end
        (``model_rows``, ``user_rows``, ``fact_rows``).
        """
        day, last = dt.date.fromisoformat(nights.first), dt.date.fromisoformat(nights.last)
        complete = set(self.complete_nights())
        while day <= last and day.isoformat() in complete:
            day += dt.timedelta(days=1)
        if most:
            last = min(last, day + dt.timedelta(days=most - 1))
        if day > last:
            return []
        here = F.col("run_date").between(_date(day.isoformat()), _date(last.isoformat()))
        for name, rows in tables.items():
            cost = row_cost().alias("cost") if name == "fact_messages" else F.lit(0).cast(TOTAL).alias("cost")
            self._put(rows.select("*", F.explode(F.array("began", "ended")).alias("run_date"), cost).where(here).drop("ended"), name)
        self._put(self._figures(day, last), "figures")
        return [(day + dt.timedelta(days=i)).isoformat() for i in range((last - day).days + 1)]

    def _put(self, rows: DataFrame, name: str) -> None:
        """Write rows by night; nights that a stopped run left behind are replaced."""
        (rows.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_date").parquet(f"{self.path}/{name}"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _figures(self, first: dt.date, last: dt.date) -> DataFrame:
        """Rows of each table and total cost by night: those of the night before, plus what began, less what ended."""
        here, changes = F.col("run_date").between(F.lit(first), F.lit(last)), None
        begins = F.col("run_date") == F.col("began")
        for name in KEYS:
            one = self._table(name).where(here).groupBy("run_date").agg(F.sum(F.when(begins, 1).otherwise(-1)).alias(name),
                                                                             F.sum(F.when(begins, F.col("cost")).otherwise(-F.col("cost"))).alias("cost"))
            changes = one if changes is None else changes.unionByName(one, allowMissingColumns=True)
        names = [*KEYS, "cost"]
        if self.complete_nights():
            before = self._table("figures").where(F.col("run_date") == F.date_sub(F.lit(first), 1))
            changes = changes.unionByName(before.select(F.lit(first).alias("run_date"), *names))
        nights = self.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
        daily = nights.join(changes.groupBy("run_date").agg(*[F.sum(c).alias(c) for c in names]), "run_date", "left")
        so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per night
        return daily.select("run_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint" if c != "cost" else TOTAL).alias(c) for c in names])

    def figures(self) -> DataFrame:
        """One row per night: model_versions, dim_users, fact_rows and total_cost."""
        return self._table("figures").select("run_date", F.col("dim_models").alias("model_versions"), "dim_users",
                                             F.col("fact_messages").alias("fact_rows"), F.col("cost").alias("total_cost"))

    def _as_of(self, name: str, night: str) -> DataFrame:
        if night not in self.complete_nights():
            raise FileNotFoundError(f"no complete night {night} under {self.path}")
        seen = self._table(name).where(F.col("run_date") <= _date(night))
        rows, ended = seen.where("run_date = began"), seen.where("run_date > began").select(*KEYS[name], "began")
        same = [rows[c].eqNullSafe(ended[c]) for c in (*KEYS[name], "began")]
        return rows.join(ended, same, "left_anti")

    def dim_models(self, night: str) -> DataFrame:
        return self._as_of("dim_models", night).select(*DIM_COLUMNS)

    def dim_users(self, night: str) -> DataFrame:
        return dense_key(self._as_of("dim_users", night), ["user_id"], "user_sk").select(*DIM_USERS.fieldNames())

    def fact_messages(self, night: str) -> DataFrame:
        rows = self._as_of("fact_messages", night)
        return rows.join(self.dim_users(night).select("user_id", "user_sk"), "user_id", "left").select(*FACT_MESSAGES.fieldNames())
