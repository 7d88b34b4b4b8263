"""Report measures over the star schema.

Every report is a grouped aggregation over the fact (or a dimension), so each
costs one shuffle of partially aggregated rows. Running totals and shares
are computed on the aggregated result, which is small (one row per day,
month or group), never on fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagemart.functions.columns import (
    money_sum, month_key, rating_value, row_cost, safe_ratio,
)
from usagemart.schemas import TOTAL


STAR_ATTRIBUTES = ("user_id", "plan_type", "active_status", "monthly_token_limit", "provider", "max_context_window",
                   "full_date", "year", "quarter", "month", "day_of_week", "is_weekend")


def star_join(fact: DataFrame, dim_users: DataFrame, dim_models: DataFrame, dim_date: DataFrame,
              attributes: Sequence[str] = STAR_ATTRIBUTES) -> DataFrame:
    """The fact, or sums of it by its keys, with attributes of its three dimensions, so any of them can slice a measure.

    Left joins keep facts with null keys in every total. The price versions and
    the calendar grow with models and days only and are broadcast; the user
    dimension grows with the data and joins by shuffle.
    """
    dims = {"model_sk": dim_models, "date_key": dim_date, "user_sk": dim_users}
    if unknown := set(attributes) - {c for dim in dims.values() for c in dim.columns}:
        raise ValueError(f"no dimension has {sorted(unknown)}")
    for key, dim in dims.items():
        wanted = dim.select(key, *[c for c in attributes if c in dim.columns and c != key])
        fact = fact.join(wanted if key == "user_sk" else F.broadcast(wanted), key, "left")
    return fact


def slice_measures(fact: DataFrame, dim_users: DataFrame, dim_models: DataFrame, dim_date: DataFrame,
                   by: Sequence[str]) -> DataFrame:
    """Messages, errors, active users and cost for every subset of the attributes ``by`` of the three dimensions.

    ``sliced_by`` names the subset; the other attributes are null there. The
    fact is summed by its keys before users are joined, so a user with many
    messages brings few rows to the join and to the subsets.
    """
    sums = (fact.groupBy("user_sk", "model_sk", "date_key")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_error").alias("_errors"), F.sum(row_cost()).alias("_cost"))
                .withColumn("_user", F.col("user_sk")))
    sliced = star_join(sums, dim_users, dim_models, dim_date, by)
    name = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    out = (sliced.cube(*by) if by else sliced.groupBy()).agg(
        name.alias("sliced_by"), F.sum("_n").alias("messages"), F.sum("_errors").alias("errors"),
        F.count_distinct("_user").alias("active_users"), F.sum("_cost").cast(TOTAL).alias("total_cost"))
    rate = 100.0 * safe_ratio(F.col("errors"), F.col("messages"))
    return out.select("sliced_by", *by, "messages", "errors", rate.alias("error_rate_pct"), "active_users", "total_cost")


def _running(order: str):
    # Over aggregated rows only (one per day or month): bounded by calendar time.
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def total_token_cost(fact: DataFrame) -> DataFrame:
    """Prompt, completion and total cost per model_id, plus the unpriced row count."""
    return (fact.groupBy("model_id")
                .agg(money_sum("prompt_token_prices").alias("prompt_cost"),
                     money_sum("completion_token_prices").alias("completion_cost"),
                     F.count(F.lit(1)).alias("messages"),
                     F.count_if(F.col("model_sk").isNull()).alias("unpriced"))
                .select("model_id", "prompt_cost", "completion_cost",
                        (F.col("prompt_cost") + F.col("completion_cost")).cast(TOTAL).alias("total_cost"),
                        "messages", "unpriced"))


def daily_cost(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_key").agg(F.sum(row_cost()).cast(TOTAL).alias("daily_cost"))


def cumulative_token_cost(fact: DataFrame) -> DataFrame:
    """Daily cost and its running total in date_key order."""
    d = daily_cost(fact)
    return d.select("date_key", "daily_cost",
                    F.sum("daily_cost").over(_running("date_key")).cast(TOTAL).alias("cumulative_cost"))


def error_rate(fact: DataFrame) -> DataFrame:
    """Messages, errors and 100 x errors / messages per day."""
    return (fact.groupBy("date_key")
                .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors"))
                .withColumn("error_rate_pct", 100.0 * safe_ratio(F.col("errors"), F.col("messages"))))


def error_distribution(fact: DataFrame) -> DataFrame:
    """Error rows per (model_id, last_category) and their share of all error rows."""
    g = (fact.filter(F.col("is_error"))
             .groupBy("model_id", "last_category").agg(F.count(F.lit(1)).alias("errors")))
    # The share needs the grand total: a window over the grouped rows (few), not the fact.
    return g.withColumn("share", safe_ratio(F.col("errors"), F.sum("errors").over(Window.partitionBy())))


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct non-null user_sk per day."""
    return fact.groupBy("date_key").agg(F.count_distinct("user_sk").alias("active_users"))


def subscription_churn(dim_users: DataFrame) -> DataFrame:
    """Per plan_type, users and those whose latest subscription is expired (trimmed, case-folded)."""
    expired = F.lower(F.trim(F.col("active_status"))) == "expired"
    return (dim_users.groupBy("plan_type")
                     .agg(F.count(F.lit(1)).alias("users"), F.count_if(expired).alias("expired"))
                     .withColumn("churn_rate", safe_ratio(F.col("expired"), F.col("users"))))


def user_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts: of users first active in a month, how many are active n months later."""
    active = (fact.filter(F.col("user_sk").isNotNull())
                  .select("user_sk", F.date_trunc("month", "message_created_at").alias("m"))
                  .distinct())
    first = active.groupBy("user_sk").agg(F.min("m").alias("c"))
    j = active.join(first, "user_sk")
    per = (j.withColumn("months_after", F.months_between("m", "c").cast("int"))
            .groupBy("c", "months_after").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per.join(sizes, "c")
               .select(F.date_format("c", "yyyy-MM").alias("cohort"), "months_after", "cohort_size",
                       "active_users", safe_ratio(F.col("active_users"), F.col("cohort_size")).alias("retention")))


def platform_adoption(fact: DataFrame) -> DataFrame:
    """Per day, users active for the first time and the running count of users seen so far."""
    users = fact.filter(F.col("user_sk").isNotNull())
    first = users.groupBy("user_sk").agg(F.min("date_key").alias("date_key"))
    days = users.select("date_key").distinct()
    new = first.groupBy("date_key").agg(F.count(F.lit(1)).alias("new_users"))
    j = days.join(new, "date_key", "left").fillna(0, ["new_users"])
    return j.select("date_key", F.col("new_users").cast("bigint"),
                    F.sum("new_users").over(_running("date_key")).cast("bigint").alias("cumulative_users"))


def api_usage(fact: DataFrame) -> DataFrame:
    """Per day: messages, distinct conversations, token sums and file counts."""
    return fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
        F.sum("completion_tokens").cast("bigint").alias("completion_tokens"),
        F.count_if("is_attached_file").alias("attached_files"),
        F.count_if("is_ai_generated_file").alias("generated_files"))


def subscription_mix(dim_users: DataFrame) -> DataFrame:
    """Users per (plan_type, active_status) and their share of all dimension rows."""
    g = dim_users.groupBy("plan_type", "active_status").agg(F.count(F.lit(1)).alias("users"))
    return g.withColumn("share", safe_ratio(F.col("users"), F.sum("users").over(Window.partitionBy())))


def calendar_drilldown(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Messages and cost rolled up by year, quarter, month and day, plus a grand total.

    The fact is first reduced to one row per day (map-side combined); the
    rollup then runs over days only. Distinct message ids per day are exact
    per level because a message id falls on one day only.
    """
    per_day = (fact.groupBy("date_key")
                   .agg(F.count_distinct("id").alias("messages"), F.sum(row_cost()).alias("cost")))
    days = per_day.join(F.broadcast(dim_date.select("date_key", "full_date", "year", "quarter", "month")),
                        "date_key")
    r = (days.rollup("year", "quarter", "month", "full_date")
             .agg(F.sum("messages").cast("bigint").alias("messages"),
                  F.sum("cost").cast(TOTAL).alias("total_cost"),
                  F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 15, "total").when(F.col("_g") == 7, "year")
              .when(F.col("_g") == 3, "quarter").when(F.col("_g") == 1, "month").otherwise("day"))
    return r.select(level.alias("level"), "year", "quarter", "month", "full_date", "messages", "total_cost")


def one_row_per_message(fact: DataFrame) -> DataFrame:
    """The fact with one row per message id (a message matched to several versions counts once)."""
    return fact.dropDuplicates(["id"])


def monthly_token_usage_vs_limit(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Tokens per subscribed user and month against the plan's monthly limit."""
    msgs = one_row_per_message(fact.filter(F.col("user_sk").isNotNull()))
    g = (msgs.groupBy("user_sk", month_key("message_created_at").alias("month"))
             .agg(F.sum(F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0)))
                  .cast("bigint").alias("tokens")))
    du = dim_users.select("user_sk", "user_id", "monthly_token_limit")
    return (g.join(du, "user_sk")
             .select("user_id", "month", "tokens", "monthly_token_limit",
                     (F.col("tokens") > F.col("monthly_token_limit")).alias("over_limit")))


def cost_by_plan_type(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Messages, distinct users and cost per (month, plan_type of the user).

    The fact is summed per month and user first, so users are joined to those sums only.
    """
    per_user = (fact.groupBy(month_key("message_created_at").alias("month"), "user_sk")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(row_cost()).alias("cost")))
    return (per_user.join(dim_users.select("user_sk", "plan_type"), "user_sk", "left").groupBy("month", "plan_type")
                    .agg(F.sum("n").alias("messages"), F.count("user_sk").alias("users"),
                         F.sum("cost").cast(TOTAL).alias("total_cost")))


def model_usage_mix(staged_messages: DataFrame) -> DataFrame:
    """Each model_id's messages, errors and share of all staged messages per month."""
    g = (staged_messages.groupBy(month_key("created_at").alias("month"), "model_id")
                        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors")))
    return g.withColumn("share", safe_ratio(F.col("messages"),
                                            F.sum("messages").over(Window.partitionBy("month"))))


def message_feedback_summary(fact: DataFrame) -> DataFrame:
    """Per model: fact rows, rows with a valid last rating, its mean, and the share rated 1 or 2."""
    r = rating_value("last_rating")
    return (fact.groupBy("model_id")
                .agg(F.count(F.lit(1)).alias("messages"), F.count(r).alias("rated"),
                     F.avg(r).alias("avg_rating"), F.count_if(r <= 2).alias("_low"))
                .select("model_id", "messages", "rated", "avg_rating",
                        safe_ratio(F.col("_low"), F.col("rated")).alias("low_share")))


def app_rating_trend(staged_app_reviews: DataFrame) -> DataFrame:
    """Monthly app reviews, valid ratings among them and their mean."""
    r = rating_value("rating")
    return (staged_app_reviews.groupBy(month_key("created_at").alias("month"))
                              .agg(F.count(F.lit(1)).alias("reviews"), F.count(r).alias("rated"),
                                   F.avg(r).alias("avg_rating")))


def conversation_stats(staged_messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation of the messages: length, errors, first and last time, tokens, user.

    Messages are aggregated first (the hot conversation collapses map-side),
    then the per-conversation rows join the conversations table.
    """
    g = staged_messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.sum(F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0)))
         .cast("bigint").alias("tokens"))
    c = conversations.select(F.col("id").alias("conversation_id"), "user_id")
    return (g.join(c, "conversation_id", "left")
             .select("conversation_id", "user_id", "messages", "errors", "first_at", "last_at", "tokens"))


def top_users_by_cost(fact: DataFrame, dim_users: DataFrame, n: int = 100) -> DataFrame:
    """The n subscribed users with the highest total cost (ties by user_id).

    Costs are summed per user first; the top-n is then a global limit over
    one row per user, which Spark plans as a per-partition top-n followed by
    a merge of n rows per partition.
    """
    per_user = (fact.filter(F.col("user_sk").isNotNull())
                    .groupBy("user_sk").agg(F.sum(row_cost()).cast(TOTAL).alias("total_cost")))
    j = per_user.join(dim_users.select("user_sk", "user_id"), "user_sk")
    top = j.orderBy(F.col("total_cost").desc(), F.col("user_id").asc()).limit(n)
    # n rows: numbering them in one partition is bounded by n.
    w = Window.orderBy(F.col("total_cost").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "total_cost")


def dau_mau_stickiness(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Per day, distinct users that day and over the trailing window, and their ratio.

    A user enters the trailing count on an active day and leaves it
    ``window_days`` after the last one, unless active again by then. Entries
    and exits are summed per day, and their running total is the count.
    """
    active = (fact.filter(F.col("user_sk").isNotNull())
                  .select("user_sk", F.to_date("message_created_at").alias("d")).distinct())
    of_user = Window.partitionBy("user_sk").orderBy("d")
    enters = F.coalesce(F.date_diff("d", F.lag("d").over(of_user)) >= window_days, F.lit(True))
    leaves = F.coalesce(F.date_diff(F.lead("d").over(of_user), "d") >= window_days, F.lit(True))
    moves = active.select("d", enters.alias("enters"), leaves.alias("leaves"))
    events = F.array(F.struct(F.col("d").alias("day"), F.lit(1).alias("dau"), F.col("enters").cast("int").alias("change")),
                     F.when(F.col("leaves"), F.struct(F.date_add("d", window_days).alias("day"), F.lit(0).alias("dau"),
                                                      F.lit(-1).alias("change"))))
    per_day = (moves.select(F.inline(F.array_compact(events))).groupBy("day")
                    .agg(F.sum("dau").alias("dau"), F.sum("change").alias("change")))
    # One row per day from here on.
    days = (per_day.where("dau > 0").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                   .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    out = (days.join(per_day, "day", "left").fillna(0, ["dau", "change"])
               .withColumn("mau", F.sum("change").over(_running("day"))))
    return out.select("day", "dau", "mau", safe_ratio(F.col("dau"), F.col("mau")).alias("stickiness"))


def hourly_load_profile(staged_messages: DataFrame) -> DataFrame:
    """Messages and errors by weekday (1 = Sunday) and hour of day."""
    return (staged_messages.groupBy(F.dayofweek("created_at").alias("day_of_week"),
                                    F.hour("created_at").alias("hour"))
                           .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors")))


def provider_spend_share(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Priced cost per (month, provider) and its share of the month's priced cost."""
    priced = fact.filter(F.col("model_sk").isNotNull())
    j = priced.join(F.broadcast(dim_models.select("model_sk", "provider")), "model_sk")
    g = (j.groupBy(month_key("message_created_at").alias("month"), "provider")
          .agg(F.sum(row_cost()).cast(TOTAL).alias("cost")))
    return g.withColumn("share", safe_ratio(F.col("cost"), F.sum("cost").over(Window.partitionBy("month"))))


def current_prices(dim_models: DataFrame) -> DataFrame:
    """One current version per model (the greatest key when several are current)."""
    cur = dim_models.filter(F.col("is_current") == 1)
    from usagemart.operators.keys import latest_per_key
    return latest_per_key(cur.select("model_id", "model_sk", "prompt_price_per_1k", "completion_price_per_1k"),
                          ["model_id"], ["model_sk"])


def repricing_impact(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Per (month, model): historical cost vs the same tokens at today's current prices."""
    from usagemart.functions.columns import token_cost
    cur = current_prices(dim_models).select(F.col("model_id").alias("_cm"),
                                            F.col("prompt_price_per_1k").alias("_pp"),
                                            F.col("completion_price_per_1k").alias("_cp"))
    rows = fact.filter(F.col("model_id").isNotNull())
    j = rows.join(F.broadcast(cur), rows["model_id"] == cur["_cm"], "left")
    now = (F.coalesce(token_cost("prompt_tokens", "_pp"), F.lit(0))
           + F.coalesce(token_cost("completion_tokens", "_cp"), F.lit(0)))
    g = (j.groupBy(month_key("message_created_at").alias("month"), "model_id")
          .agg(F.sum(row_cost()).cast(TOTAL).alias("historical_cost"),
               F.sum(now).cast(TOTAL).alias("current_cost")))
    return g.withColumn("difference", (F.col("current_cost") - F.col("historical_cost")).cast(TOTAL))


def conversation_abandonment(staged_messages: DataFrame) -> DataFrame:
    """Per (day, model) of each conversation's last message: conversations, and those that ended in an error.

    The last message (greatest created_at, ties to the greatest id) comes from a
    combining aggregation, so the conversation holding a tenth of all messages
    costs one partial row per input partition.
    """
    from usagemart.operators.keys import latest_per_key
    last = latest_per_key(staged_messages.select("conversation_id", "created_at", "id", "model_id", "is_error"),
                          ["conversation_id"], ["created_at", "id"])
    return (last.groupBy(F.to_date("created_at").alias("day"), "model_id")
                .agg(F.count(F.lit(1)).alias("conversations"), F.count_if("is_error").alias("ended_in_error"))
                .withColumn("abandonment_rate", safe_ratio(F.col("ended_in_error"), F.col("conversations"))))


def plan_upgrade_funnel(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Moves between plan types on consecutive subscription terms, by month of the later term's start.

    Consecutive terms come from the plan history (ordered by start time, then
    id); unknown plan ids have a null type. ``move`` is 'upgrade', 'downgrade'
    or 'same' by the order Free < Basic < Ultra, null when either type is unknown.
    """
    from usagemart.plans.users_dim import plan_history
    types = plans.select(F.col("id").alias("_pid"), "plan_type")
    h = plan_history(subscriptions).join(F.broadcast(types), F.col("plan_id") == F.col("_pid"), "left")
    prev = h.select(F.col("user_id").alias("_u"), (F.col("version") + 1).alias("_v"),
                    F.col("plan_type").alias("from_plan_type"))
    pairs = h.join(prev, (F.col("user_id") == F.col("_u")) & (F.col("version") == F.col("_v")))
    rank = {"Free": 1, "Basic": 2, "Ultra": 3}  # plan types from the smallest allowance to the largest

    def level(c):
        out = F.lit(None).cast("int")
        for name, n in rank.items():
            out = F.when(F.col(c) == name, n).otherwise(out)
        return out

    move = (F.when(level("from_plan_type").isNull() | level("plan_type").isNull(), F.lit(None))
             .when(level("plan_type") > level("from_plan_type"), "upgrade")
             .when(level("plan_type") < level("from_plan_type"), "downgrade").otherwise("same"))
    return (pairs.groupBy(month_key("valid_from").alias("month"), "from_plan_type",
                          F.col("plan_type").alias("to_plan_type"), move.alias("move"))
                 .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("moves")))
