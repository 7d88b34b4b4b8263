"""Forecasts and scores: daily cost forecast, error anomaly scores, churn risk.

All three are built from grouped aggregates; the churn model is a
distributed logistic regression (Spark ML) trained on past subscription terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import floor_time, rating_value, row_cost


# ------------------------------------------------------------------ cost forecast
def forecast_daily_cost(fact: DataFrame, snapshots: DataFrame, as_of: str = "2026-01-01", horizon_days: int = 30) -> DataFrame:
    """Per model: least-squares linear trend of daily priced cost times a weekday factor, horizon days ahead.

    History is the priced fact before ``as_of``, with every day from the
    model's first priced day filled (no cost = 0). The fit uses closed-form
    sums per model, so it is one aggregation regardless of history length.
    Models that the last copy of the price list (``snapshots``) before ``as_of``
    no longer offers get no forecast.
    """
    cut = F.lit(as_of).cast("date")
    listed = snapshots.filter(F.col("copied_at") < cut.cast("timestamp_ntz"))
    last = listed.agg(F.max("copied_at").alias("copied_at"))
    offered = listed.join(F.broadcast(last), "copied_at", "left_semi").select(F.rtrim("id").alias("model_id"))
    daily = (fact.filter(F.col("model_sk").isNotNull() & (F.to_date("message_created_at") < cut))
                 .join(F.broadcast(offered), "model_id", "left_semi")
                 .groupBy("model_id", F.to_date("message_created_at").alias("day"))
                 .agg(F.sum(row_cost()).cast("double").alias("cost")))
    span = daily.groupBy("model_id").agg(F.min("day").alias("first_day"))
    days = span.select("model_id", "first_day",
                       F.explode(F.sequence("first_day", F.date_sub(cut, 1))).alias("day"))
    filled = (days.join(daily, ["model_id", "day"], "left").fillna(0.0, ["cost"])
                  .withColumn("t", F.datediff("day", "first_day").cast("double"))
                  .withColumn("w", F.dayofweek("day")))
    fit = filled.groupBy("model_id", "first_day").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").alias("st"), F.sum("cost").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("cost")).alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    fit = fit.withColumn("slope", F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den)
                                   .otherwise(F.lit(0.0)))
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    mean_all = filled.groupBy("model_id").agg(F.avg("cost").alias("m"))
    weekday = (filled.groupBy("model_id", "w").agg(F.avg("cost").alias("mw"))
                     .join(mean_all, "model_id")
                     .withColumn("factor", F.when(F.col("m") > 0, F.col("mw") / F.col("m")).otherwise(F.lit(1.0)))
                     .select("model_id", "w", "factor"))
    ahead = fit.select("model_id", "first_day", "slope", "intercept",
                       F.explode(F.sequence(cut, F.date_add(cut, horizon_days - 1))).alias("forecast_date"))
    trend = F.col("intercept") + F.col("slope") * F.datediff("forecast_date", "first_day")
    return (ahead.withColumn("w", F.dayofweek("forecast_date"))
                 .join(weekday, ["model_id", "w"], "left")
                 .select("model_id", "forecast_date",
                         F.greatest(F.lit(0.0), trend * F.coalesce("factor", F.lit(1.0))).alias("forecast_cost"),
                         F.greatest(F.lit(0.0), trend).alias("trend_cost"),
                         F.coalesce("factor", F.lit(1.0)).alias("weekday_factor")))


# ------------------------------------------------------------------ error anomalies
def error_anomalies(events: DataFrame, least_probability: float = 1e-6) -> DataFrame:
    """Score every minute between the first and last event: errors vs the same weekday-and-hour slot.

    ``expected`` is the mean number of errors per minute in the slot, minutes
    without events included, and outages left out: minutes far above the plain
    mean do not count. ``tail_probability`` is the chance of at least so many
    errors at that level (Poisson); minutes below ``least_probability`` are
    anomalies. The minute range is calendar-sized; the slot table (168 rows)
    is broadcast.
    """
    per = (events.groupBy(floor_time("created_at", 60).alias("bucket_start"))
                 .agg(F.count_if(F.col("is_error")).alias("errors")))
    bounds = per.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    minutes = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("bucket_start"))
    slot = ["dow", "hour"]
    filled = (minutes.join(per, "bucket_start", "left").fillna(0, ["errors"])
                     .withColumn("dow", F.dayofweek("bucket_start")).withColumn("hour", F.hour("bucket_start")))
    plain = filled.groupBy(*slot).agg(F.avg("errors").alias("mean"))
    usual = F.col("errors") <= F.col("mean") + 5 * F.sqrt("mean") + 1
    level = filled.join(F.broadcast(plain), slot).groupBy(*slot).agg(F.avg(F.when(usual, F.col("errors"))).alias("expected"))
    # The sum of the probabilities of fewer errors; each term is the one before times expected / count.
    fewer = F.aggregate(
        F.when(F.col("errors") > 0, F.sequence(F.lit(1), F.col("errors"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.exp(-F.col("expected")).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, k: F.struct((s["term"] * F.col("expected") / k).alias("term"), (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"])
    return (filled.join(F.broadcast(level), slot)
                  .select("bucket_start", F.col("errors").cast("bigint").alias("errors"), "expected",
                          F.greatest(F.lit(0.0), 1 - fewer).alias("tail_probability"))
                  .withColumn("is_anomaly", F.col("tail_probability") < least_probability))


# ------------------------------------------------------------------ churn risk
def _term_features(terms: DataFrame, activity: DataFrame, ref: str) -> DataFrame:
    """Usage features of each term up to its reference time ``ref``.

    ``activity`` is per (user, day): messages, errors, rated reviews and their
    rating sum - already aggregated, so the range join to terms (a few per
    user) stays small per key.
    """
    a = activity.withColumnRenamed("user_id", "_au")
    j = terms.join(a, (F.col("user_id") == F.col("_au")) & (F.col("day") >= F.to_date("start_time"))
                   & (F.col("day") < F.to_date(ref)), "left")
    g = j.groupBy("term_id").agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("errors"),
        F.coalesce(F.sum("rated"), F.lit(0)).alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("day").alias("last_day"))
    out = terms.join(g, "term_id")
    days = F.greatest(F.lit(1), F.datediff(F.to_date(ref), F.to_date("start_time")))
    return out.select(
        "*",
        F.log1p(F.col("messages")).alias("f_volume"),
        (F.col("messages") / days).alias("f_daily"),
        F.when(F.col("messages") > 0, F.col("errors") / F.col("messages")).otherwise(0.0).alias("f_error_share"),
        F.coalesce(F.col("rating_sum") / F.col("rated"), F.lit(3.0)).alias("f_rating"),
        F.coalesce(F.datediff(F.to_date(ref), "last_day"), days, F.lit(0)).cast("double").alias("f_idle_days"),
        F.coalesce((F.col("plan_type") == "Free").cast("double"), F.lit(0.0)).alias("f_free"),
        F.coalesce((F.col("plan_type") == "Basic").cast("double"), F.lit(0.0)).alias("f_basic"))


FEATURES = ["f_volume", "f_daily", "f_error_share", "f_rating", "f_idle_days", "f_free", "f_basic"]


def churn_risk(subscriptions: DataFrame, plans: DataFrame, messages: DataFrame,
               conversations: DataFrame, reviews: DataFrame, as_of: str = "2026-01-01 00:00:00",
               renewal_days: int = 30) -> DataFrame:
    """Each subscribed user's risk that the latest term ends without renewal.

    Training rows are past terms that ended at least ``renewal_days`` before
    ``as_of``; the label is 1 when the user started no other term within
    ``renewal_days`` after the end. A logistic regression on usage up to the
    end of the term then scores every user's latest term, using usage up to
    min(end, as_of).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cut = F.lit(as_of).cast("timestamp_ntz")
    conv = conversations.select(F.col("id").alias("_cid"), F.col("user_id"))
    msg = (messages.join(conv, F.col("conversation_id") == F.col("_cid"))
                   .filter(F.col("user_id").isNotNull() & (F.col("created_at") < cut)))
    rv = (reviews.filter(F.col("created_at") < cut).select("message_id", rating_value("rating").alias("r"))
                 .groupBy("message_id").agg(F.count("r").alias("n_rated"), F.sum("r").alias("ratings")))
    msg = msg.join(rv, msg["id"] == rv["message_id"], "left")
    activity = (msg.groupBy("user_id", F.to_date("created_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors"),
                        F.sum("n_rated").alias("rated"), F.sum("ratings").alias("rating_sum"))
                   .checkpoint())  # read by every pass of the fit and by the scoring
    ptypes = plans.select(F.col("id").alias("plan_id"), "plan_type")
    terms = (subscriptions.filter(F.col("user_id").isNotNull())
                          .select(F.col("id").alias("term_id"), "user_id", "plan_id", "start_time", "end_time")
                          .join(ptypes, "plan_id", "left"))
    nxt = terms.select(F.col("user_id").alias("_nu"), F.col("start_time").alias("_ns"), F.col("term_id").alias("_nt"))
    renewal = (terms.join(nxt, (F.col("user_id") == F.col("_nu")) & (F.col("_nt") != F.col("term_id"))
                          & (F.col("_ns") > F.col("start_time"))
                          & (F.col("_ns") <= F.col("end_time") + F.make_dt_interval(F.lit(renewal_days))))
                    .select("term_id").distinct().withColumn("renewed", F.lit(1)))
    past = (terms.filter(F.col("end_time") + F.make_dt_interval(F.lit(renewal_days)) <= cut)
                 .join(renewal, "term_id", "left")
                 .withColumn("label", F.when(F.col("renewed").isNull(), 1.0).otherwise(0.0))
                 .withColumn("ref", F.col("end_time")))
    train = _term_features(past, activity, "ref")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    from usagemart.plans.users_dim import latest_subscription
    latest = (latest_subscription(subscriptions.filter(F.col("user_id").isNotNull()))
              .select(F.col("id").alias("term_id"), "user_id", "plan_id", "start_time", "end_time")
              .join(ptypes, "plan_id", "left")
              .withColumn("ref", F.least(F.coalesce("end_time", cut), cut)))
    scored = model.transform(_term_features(latest, activity, "ref"))
    from pyspark.ml.functions import vector_to_array
    return scored.select("user_id", "plan_type", "end_time",
                         vector_to_array("probability")[1].alias("churn_risk"),
                         "messages", F.col("f_idle_days").alias("idle_days"),
                         F.col("f_rating").alias("avg_rating"))
