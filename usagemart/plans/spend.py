"""What usage would have cost elsewhere, and when it went past a plan's allowance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagemart.functions.columns import money_sum, month_key, row_cost
from usagemart.plans.models_dim import stage_all_copies
from usagemart.schemas import TOTAL


def _tokens() -> Column:
    return F.coalesce("prompt_tokens", F.lit(0)).cast("bigint") + F.coalesce("completion_tokens", F.lit(0))


def _offers(snapshots: DataFrame) -> DataFrame:
    """Fully priced models of every daily copy, with prices per token and ``limits``, the copy's context windows."""
    def per_token(price: str) -> Column:
        return (F.col(price) * F.lit(Decimal("0.001"))).cast("decimal(18,9)")

    offers = (stage_all_copies(snapshots).where("prompt_price_per_1k is not null and completion_price_per_1k is not null")
              .select("copied_at", "id", "max_context_window", per_token("prompt_price_per_1k").alias("prompt_price"),
                      per_token("completion_price_per_1k").alias("completion_price")))
    limits = offers.groupBy("copied_at").agg(F.array_sort(F.collect_set("max_context_window")).alias("limits"))
    return offers.join(limits, "copied_at")


def _days_in_force(snapshots: DataFrame) -> DataFrame:
    """Each copy on every day on which it is the newest at some time: day, copied_at, next_at.

    The newest copy stands under its own day only; later days look it up there.
    """
    # One row per daily copy, so one window over all of them is small.
    following = F.lead("copied_at").over(Window.orderBy("copied_at"))
    copies = snapshots.select("copied_at").distinct().withColumn("next_at", following)
    days = F.sequence(F.to_date("copied_at"), F.to_date(F.coalesce("next_at", "copied_at")))
    return copies.select(F.explode(days).alias("day"), "copied_at", "next_at")


def model_switch_costs(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per month, model and alternative: cost of the messages on both, and how many the alternative could not hold.

    A message is compared at the prices of the newest copy of the model list
    when it was sent. Messages are summed once per month, copy, model and
    number of context windows they exceed; only these sums meet the
    alternatives, so no message is repeated for each of them.
    """
    offers = _offers(snapshots)
    last_day = snapshots.agg(F.to_date(F.max("copied_at"))).first()[0]
    own = offers.join(_days_in_force(snapshots), "copied_at").select(
        "day", "copied_at", "next_at", "limits", F.col("id").alias("own_id"),
        F.col("prompt_price").alias("own_prompt"), F.col("completion_price").alias("own_completion"))
    sent = messages.select("model_id", "created_at", "prompt_tokens", "completion_tokens", _tokens().alias("tokens"),
                           F.least(F.to_date("created_at"), F.lit(last_day).cast("date")).alias("on"))
    # Offers grow with models and days, not with messages.
    matched = sent.join(F.broadcast(own), (F.col("on") == F.col("day")) & (F.col("model_id") == F.col("own_id"))
                        & (F.col("created_at") >= F.col("copied_at"))
                        & (F.col("next_at").isNull() | (F.col("created_at") < F.col("next_at"))))
    exceeded = F.size(F.filter("limits", lambda limit: limit < F.col("tokens")))
    sums = (matched.groupBy(month_key("created_at").alias("month"), "copied_at", "model_id", "own_prompt", "own_completion",
                            exceeded.alias("exceeded"))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("decimal(18,0)").alias("prompt"),
                        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("decimal(18,0)").alias("completion")))
    other = offers.select("copied_at", F.col("id").alias("alternative_id"), "prompt_price", "completion_price",
                          F.array_position("limits", F.col("max_context_window")).alias("rank"))
    pairs = sums.join(F.broadcast(other), "copied_at").where("alternative_id != model_id")
    fits = F.col("rank").isNull() | (F.col("rank") > F.col("exceeded"))

    def total(prompt_price: str, completion_price: str) -> Column:
        cost = (F.col("prompt") * F.col(prompt_price)).cast(TOTAL) + (F.col("completion") * F.col(completion_price)).cast(TOTAL)
        return F.coalesce(F.sum(F.when(fits, cost)), F.lit(0)).cast(TOTAL)

    return (pairs.groupBy("month", "model_id", "alternative_id")
                 .agg(F.coalesce(F.sum(F.when(fits, F.col("n"))), F.lit(0)).alias("messages"),
                      F.coalesce(F.sum(F.when(~fits, F.col("n"))), F.lit(0)).alias("too_long"),
                      total("own_prompt", "own_completion").alias("cost"),
                      total("prompt_price", "completion_price").alias("alternative_cost"))
                 .withColumn("saving", (F.col("cost") - F.col("alternative_cost")).cast(TOTAL)))


def quota_breaches(messages: DataFrame, conversations: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """The first message of each user and month that went past the plan's monthly tokens, and the tokens served after it.

    A message is held against the plan of the user's newest subscription that
    had started by then. Tokens are summed by day first; only the messages of
    one user and day are read in order, on top of the total of the days before.
    """
    conv = conversations.where("user_id is not null").select(F.col("id").alias("_cid"), "user_id", F.col("created_at").alias("_cat"))
    owned = (messages.join(conv, (F.col("conversation_id") == F.col("_cid")) & (F.col("_cat") <= F.col("created_at")))
                     .select("user_id", "id", "created_at", _tokens().alias("tokens")))
    owned = owned.withColumn("day", F.to_date("created_at"))
    limits = plans.select(F.col("id").alias("plan_id"), "monthly_token_limit")
    until = F.lead("start_time").over(Window.partitionBy("user_id").orderBy("start_time", "id"))
    terms = (subscriptions.withColumn("until", until).join(F.broadcast(limits), "plan_id", "left")
                          .select(F.col("user_id").alias("_su"), F.struct("start_time", "until", "monthly_token_limit").alias("term")))
    earlier = Window.partitionBy("user_id", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (owned.groupBy("user_id", "day").agg(F.sum("tokens").alias("of_day")).withColumn("month", month_key("day"))
                 .withColumn("before", F.coalesce(F.sum("of_day").over(earlier), F.lit(0))))
    in_force = (F.to_date("term.start_time") <= F.col("day")) & (F.col("term.until").isNull() | (F.to_date("term.until") >= F.col("day")))
    # Terms meet days, not messages, so no task gets all messages of a user.
    days = (days.join(terms, (F.col("user_id") == F.col("_su")) & in_force, "left")
                .groupBy("user_id", "day", "month", "before").agg(F.collect_list("term").alias("terms")))
    in_order = Window.partitionBy("user_id", "day").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    term = F.get(F.filter("terms", lambda t: (t["start_time"] <= F.col("created_at"))
                          & (t["until"].isNull() | (F.col("created_at") < t["until"]))), F.lit(0))
    summed = (owned.join(days, ["user_id", "day"]).withColumn("monthly_token_limit", term["monthly_token_limit"])
                   .withColumn("used", F.col("before") + F.sum("tokens").over(in_order)))
    breach = F.when(F.col("used") > F.col("monthly_token_limit"), F.struct("created_at", "id", "monthly_token_limit", "used"))
    return (summed.groupBy("user_id", "month").agg(F.min(breach).alias("first"), F.sum("tokens").alias("all"))
                  .where("first is not null")
                  .select("user_id", "month", F.col("first.id").alias("message_id"), F.col("first.created_at").alias("breached_at"),
                          "first.monthly_token_limit", F.col("first.used").alias("tokens_used"),
                          (F.col("all") - F.col("first.used")).alias("tokens_after")))


def closed_month_changes(fact_rows: DataFrame, user_rows: DataFrame, first_night: str, last_night: str) -> DataFrame:
    """Messages and cost of each month and plan, as its closing night had them and as the last night has them.

    A month closes with the first night of the next one; months count whose
    closing night is one of the nights. The rows come with the nights they begin
    and end (see ``backfill``), so both nights are read in one pass.
    """
    closing = F.to_date(F.add_months(F.trunc("message_created_at", "month"), 1))
    states = F.explode(F.array(F.struct(closing.alias("night"), F.lit(True).alias("closed")),
                               F.struct(F.lit(last_night).cast("date").alias("night"), F.lit(False).alias("closed"))))
    rows = (fact_rows.where(closing.between(F.lit(first_night).cast("date"), F.lit(last_night).cast("date")))
                     .select(month_key("message_created_at").alias("month"), "user_id", row_cost().alias("cost"), "began", "ended",
                             states.alias("state"))
                     .where("began <= state.night and coalesce(ended > state.night, true)").select("month", "user_id", "cost", "state.*"))
    plans = user_rows.select(F.col("user_id").alias("_user_id"), "plan_type", "began", "ended")
    here = (F.col("user_id") == F.col("_user_id")) & (F.col("began") <= F.col("night")) & F.coalesce(F.col("ended") > F.col("night"), F.lit(True))
    sums = [f(c).alias(f"{when}_{name}") for when, is_closed in (("closed", F.col("closed")), ("latest", ~F.col("closed")))
            for name, f, c in (("messages", F.count, F.when(is_closed, 1)), ("cost", money_sum, F.when(is_closed, F.col("cost"))))]
    found = rows.join(plans, here, "left").groupBy("month", "plan_type").agg(*sums)
    return found.select("month", "plan_type", "closed_messages", "latest_messages", "closed_cost", "latest_cost",
                        (F.col("latest_cost") - F.col("closed_cost")).cast(TOTAL).alias("change"))
