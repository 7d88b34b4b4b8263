"""Runnable jobs: each takes (spark, root) and returns the job's result as a DataFrame.

``root`` is the folder holding the source tables as ``<name>.parquet``. Jobs
that write (the raw copy, the audited loads, the nightly refresh) write under
a fresh folder inside the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.plans import approx, checks, models_dim, reconcile, reports, spend, staging, users_dim
from usagemart.plans import audit as audit_plans
from usagemart.plans.mart import Mart
from usagemart.schemas import RAW_TABLES
from usagemart.session import configure
from usagemart.sources.tables import Sources
from usagemart.streaming import events as ev
from usagemart.streaming import live, tiles


_MARTS: dict[tuple, tuple[tuple, Mart]] = {}


def _mart(spark: SparkSession, root: str, boundary: str = "midnight") -> Mart:
    """The star schema of ``root`` for this session.

    Jobs in one session share it, as reports share the published mart of a
    nightly load: dimensions are built (and checkpointed) once per snapshot
    of the sources. A change in a source table's size, files or modification
    time builds a new one in its place.
    """
    configure(spark)
    key, state = (spark.sparkContext.applicationId, root.rstrip("/"), boundary), source_fingerprint(spark, root)
    if key not in _MARTS or _MARTS[key][0] != state:
        _MARTS[key] = (state, Mart(spark, root, boundary))
    return _MARTS[key][1]


def source_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Name, size, number of files and modification time of each source table of ``root``; two calls a table, whatever its files."""
    from usagemart.operators.publish import _fs
    from usagemart.schemas import SOURCE
    out = []
    for name in sorted(SOURCE):
        fs, p = _fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        if fs.exists(p):
            whole = fs.getContentSummary(p)
            out.append((name, whole.getLength(), whole.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return tuple(out)


def _src(spark: SparkSession, root: str) -> Sources:
    configure(spark)
    return Sources(spark, root)


# ------------------------------------------------------------------ staging
def stage_messages(spark, root):
    return _mart(spark, root).messages


def stage_conversations(spark, root):
    return _mart(spark, root).conversations


def stage_subscriptions(spark, root):
    return _mart(spark, root).subscriptions


def stage_message_reviews(spark, root):
    return _mart(spark, root).message_reviews


def stage_app_reviews(spark, root):
    return _mart(spark, root).app_reviews


def typed_feedback(spark, root):
    """All reviews with whole-number ratings; those whose rating is something else are marked."""
    src = _src(spark, root)
    return staging.typed_feedback(src.message_reviews, src.app_reviews)


def stage_users(spark, root):
    return _mart(spark, root).users


def stage_model_snapshot(spark, root, copied_at: str | None = None):
    """Publish one staged copy of the models table, and the ids that a copy lists twice; returns the staged copy."""
    load = _load(spark, "models")
    load.stage_models(_src(spark, root).model_snapshots, copied_at)
    return load.staging.read("models")


def quarantine_inconsistent_messages(spark, root):
    return staging.quarantine_inconsistent(_mart(spark, root).messages)


# ------------------------------------------------------------------ model dimension
def build_dim_models_initial(spark, root):
    """Publish the first model dimension, from the earliest daily copy."""
    snaps, load = _src(spark, root).model_snapshots, _load(spark, "models")
    first = snaps.agg(F.min("copied_at").alias("copied_at"))
    staged = models_dim.stage_all_copies(snaps.join(F.broadcast(first), "copied_at", "left_semi"))
    load.publish_models(models_dim.initial_dimension(staged))
    return load.mart.read("dim_models")


def replay_model_history(spark, root):
    """Publish the model dimension as every daily copy left it, log each copy, and return the last state."""
    from usagemart.plans.model_history import replay
    load = _load(spark, "models")
    replay(load, _src(spark, root).model_snapshots)
    return load.mart.read("dim_models")


def _load(spark, label: str, **options):
    """A nightly load on a new, empty mart folder."""
    from usagemart.plans.nightly import NightlyLoad
    from usagemart.session import scratch_path
    configure(spark)
    return NightlyLoad(spark, scratch_path(spark, label), **options)


def _before_last_copy(load, snapshots: DataFrame) -> None:
    """Publish the model dimension after all copies but the last."""
    load.publish_models(models_dim.replay_history(models_dim.split_last_copy(snapshots)[0]))


def _apply_last_copy(spark, root, null_safe: bool) -> DataFrame:
    """The audited nightly update of the model dimension by the last copy."""
    load, snaps = _load(spark, "models", null_safe=null_safe), _src(spark, root).model_snapshots
    _before_last_copy(load, snaps)
    load.stage_models(snaps)
    load.run_step("sp_load_dim_models", load.load_dim_models)
    return load.mart.read("dim_models")


def load_dim_models_scd2(spark, root):
    return _apply_last_copy(spark, root, null_safe=False)


def load_dim_models_null_safe(spark, root):
    return _apply_last_copy(spark, root, null_safe=True)


def model_price_changes(spark, root):
    return models_dim.price_change_log(_src(spark, root).model_snapshots)


# ------------------------------------------------------------------ other dimensions and the fact
def load_dim_users(spark, root):
    return _mart(spark, root).dim_users


def load_dim_date(spark, root):
    return _mart(spark, root).dim_date


def load_fact_messages(spark, root):
    return _mart(spark, root).fact


def load_fact_messages_day_boundary(spark, root):
    return _mart(spark, root, boundary="day").fact


def user_plan_history(spark, root):
    return users_dim.plan_history(_mart(spark, root).subscriptions)


# ------------------------------------------------------------------ reports
def total_token_cost(spark, root):
    return reports.total_token_cost(_mart(spark, root).fact)


def cumulative_token_cost(spark, root):
    return reports.cumulative_token_cost(_mart(spark, root).fact)


def error_rate(spark, root):
    return reports.error_rate(_mart(spark, root).fact)


def error_distribution(spark, root):
    return reports.error_distribution(_mart(spark, root).fact)


def daily_active_users(spark, root):
    return reports.daily_active_users(_mart(spark, root).fact)


def subscription_churn(spark, root):
    return reports.subscription_churn(_mart(spark, root).dim_users)


def user_retention(spark, root):
    return reports.user_retention(_mart(spark, root).fact)


def platform_adoption(spark, root):
    return reports.platform_adoption(_mart(spark, root).fact)


def api_usage(spark, root):
    return reports.api_usage(_mart(spark, root).fact)


def subscription_mix(spark, root):
    return reports.subscription_mix(_mart(spark, root).dim_users)


def calendar_drilldown(spark, root):
    m = _mart(spark, root)
    return reports.calendar_drilldown(m.fact, m.dim_date)


def monthly_token_usage_vs_limit(spark, root):
    m = _mart(spark, root)
    return reports.monthly_token_usage_vs_limit(m.fact, m.dim_users)


def cost_by_plan_type(spark, root):
    m = _mart(spark, root)
    return reports.cost_by_plan_type(m.fact, m.dim_users)


def model_usage_mix(spark, root):
    return reports.model_usage_mix(_mart(spark, root).messages)


def message_feedback_summary(spark, root):
    return reports.message_feedback_summary(_mart(spark, root).fact)


def app_rating_trend(spark, root):
    return reports.app_rating_trend(_mart(spark, root).app_reviews)


def conversation_stats(spark, root):
    m = _mart(spark, root)
    return reports.conversation_stats(m.messages, m.conversations)


def top_users_by_cost(spark, root):
    m = _mart(spark, root)
    return reports.top_users_by_cost(m.fact, m.dim_users)


def dau_mau_stickiness(spark, root):
    return reports.dau_mau_stickiness(_mart(spark, root).fact)


def hourly_load_profile(spark, root):
    return reports.hourly_load_profile(_mart(spark, root).messages)


def provider_spend_share(spark, root):
    m = _mart(spark, root)
    return reports.provider_spend_share(m.fact, m.dim_models)


def repricing_impact(spark, root):
    m = _mart(spark, root)
    return reports.repricing_impact(m.fact, m.dim_models)


def slice_star_measures(spark, root, by: tuple[str, ...] = ("active_status", "provider", "day_name"),
                        months: tuple[str, str] | None = None):
    """Messages, errors, users and cost by every combination of the given user, model and calendar attributes.

    ``months`` (first and last, as yyyyMM) limits the report to part of the fact, and reads no more of it.
    """
    m = _mart(spark, root)
    return reports.slice_measures(m.fact_of_months(*months) if months else m.fact, m.dim_users, m.dim_models, m.dim_date, by)


def model_switch_costs(spark, root):
    """What each month's messages would have cost on the other models on offer."""
    m = _mart(spark, root)
    return spend.model_switch_costs(staging.consistent_messages(m.messages), m.src.model_snapshots)


def quota_breaches(spark, root):
    """When users went past their plan's monthly tokens, and what they were served afterwards."""
    m = _mart(spark, root)
    return spend.quota_breaches(staging.consistent_messages(m.staged_messages), m.conversations, m.subscriptions, m.plans)


# ------------------------------------------------------------------ checks
def reconcile_live_with_mart(spark, root):
    """How far, and why, the live messages and the fact disagree on each day."""
    m = _mart(spark, root)
    return reconcile.reconcile(reconcile.live_messages(m.src.landed_messages, m.src.cdc_log), m.messages)


def check_star_integrity(spark, root):
    m = _mart(spark, root)
    return checks.star_integrity(m.fact, m.dim_users, m.dim_models, m.dim_date)


def check_subscription_terms(spark, root, as_of: str = "2026-01-01 00:00:00"):
    return checks.subscription_term_breaches(_mart(spark, root).dim_users, as_of)


def orphan_report(spark, root):
    m = _mart(spark, root)
    return checks.orphan_counts(m.staged_messages, m.conversations, m.users, m.subscriptions, m.plans,
                                m.message_reviews, m.app_reviews)


def users_without_subscription(spark, root):
    m = _mart(spark, root)
    return checks.users_without_subscription(m.users, m.subscriptions, m.conversations, m.messages)


def unpriced_messages(spark, root):
    m = _mart(spark, root)
    return checks.unpriced_reasons(m.fact, m.messages, m.dim_models)


# ------------------------------------------------------------------ audit log
def load_run_status(spark, root):
    return audit_plans.run_status(_src(spark, root).load_logs)


def load_failure_alerts(spark, root):
    return audit_plans.failure_alerts(_src(spark, root).load_logs)


# ------------------------------------------------------------------ approximate
def approx_daily_active_users(spark, root):
    return approx.approx_daily_active_users(_mart(spark, root).fact)


def approx_token_percentiles(spark, root):
    return approx.approx_token_percentiles(_mart(spark, root).fact)


def approx_heavy_users(spark, root):
    m = _mart(spark, root)
    return approx.approx_heavy_users(m.messages, m.conversations)


def sampled_cost_estimate(spark, root):
    return approx.sampled_cost_estimate(_mart(spark, root).fact)


# ------------------------------------------------------------------ change feed (batch form)
def _messages(spark, root, creates_only: bool = True) -> DataFrame:
    """Message events of the stored feed, each lsn once.

    The table and operation filters come before the de-duplication, so they
    reach the Parquet scan; rows sharing an lsn are copies, so the order does
    not change the result.
    """
    return ev.distinct_changes(ev.message_events(_src(spark, root).cdc_log, creates_only))


def _users(spark, root) -> DataFrame:
    return ev.distinct_changes(ev.user_events(_src(spark, root).cdc_log))


def _subscriptions(spark, root, creates_only: bool = True) -> DataFrame:
    return ev.distinct_changes(ev.subscription_events(_src(spark, root).cdc_log, creates_only))


def _counting_messages(spark, root) -> DataFrame:
    return ev.counting(_messages(spark, root))


def cdc_arrival_lag(spark, root):
    return live.arrival_lag(_messages(spark, root))


def cdc_upsert_subscriptions(spark, root):
    return ev.current_subscriptions(_subscriptions(spark, root, creates_only=False))


def messages_last_5m(spark, root, as_of: str = tiles.DEFAULT_AS_OF):
    return tiles.messages_last_5m(_messages(spark, root), as_of)


def errors_last_5m(spark, root, as_of: str = tiles.DEFAULT_AS_OF):
    return tiles.errors_last_5m(_messages(spark, root), as_of)


def new_users_last_1h(spark, root, as_of: str = tiles.DEFAULT_AS_OF):
    return tiles.new_users_last_1h(_users(spark, root), as_of)


def vip_subscriptions_last_1h(spark, root, as_of: str = tiles.DEFAULT_AS_OF):
    return tiles.vip_subscriptions_last_1h(_subscriptions(spark, root), as_of)


def user_trend_24h(spark, root, as_of: str = tiles.DEFAULT_AS_OF):
    return tiles.user_trend_24h(_users(spark, root), as_of)


def trailing_counts(spark, root):
    return live.trailing_counts(_counting_messages(spark, root))


def error_alerts(spark, root, threshold: int = 100):
    return live.error_alerts(_counting_messages(spark, root), threshold)


def error_alerts_sliding(spark, root, threshold: int = 100):
    return live.error_alerts_sliding(_counting_messages(spark, root), threshold)


def message_throughput(spark, root):
    return live.message_throughput(_counting_messages(spark, root))


def live_error_rate(spark, root):
    return live.live_error_rate(_counting_messages(spark, root))


def usage_spikes(spark, root):
    return live.usage_spikes(_counting_messages(spark, root))


def active_sessions(spark, root):
    return live.active_sessions(_counting_messages(spark, root))


def approx_active_sessions_stream(spark, root):
    return live.approx_active_sessions(_counting_messages(spark, root))


def live_model_mix(spark, root):
    return live.live_model_mix(_counting_messages(spark, root))


def live_token_spend(spark, root):
    m = _mart(spark, root)
    prices = reports.current_prices(m.dim_models)
    return live.live_token_spend(_counting_messages(spark, root), prices)


def live_cost_alerts(spark, root, factor: int = 3):
    """Hours whose token spend exceeds a multiple of the same hour a week before."""
    m = _mart(spark, root)
    landed = ev.distinct_changes(m.src.landed_messages.where("op = 'c'"))
    created = landed.unionByName(_messages(spark, root), allowMissingColumns=True)
    return live.cost_alerts(live.live_token_spend(ev.counting(created), reports.current_prices(m.dim_models)), factor)


def signups_per_hour(spark, root):
    users = ev.counting(_users(spark, root), "created_at")
    subs = ev.counting(_subscriptions(spark, root), "start_time")
    return live.signups_per_hour(users, subs)


# ------------------------------------------------------------------ writing jobs
def _load_date(load_date: str | None) -> str:
    import datetime as dt
    return load_date or dt.date.today().isoformat()


def ingest_raw_snapshot(spark, root, load_date: str | None = None):
    """Copy the eight source tables into a raw layer; returns rows written per table."""
    from usagemart.plans.nightly import ingest_raw
    from usagemart.session import scratch_path
    configure(spark)
    raw_root, d = scratch_path(spark, "raw"), _load_date(load_date)
    ingest_raw(spark, root, raw_root, d)
    counts = [(n, spark.read.parquet(f"{raw_root}/load_date={d}/{n}").count()) for n in RAW_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def nightly_mart_refresh(spark, root, load_date: str | None = None):
    """Run the nightly load end to end into a fresh mart folder; returns rows per mart table."""
    return _load(spark, "mart").run(root, _load_date(load_date))


def audited_mart_load(spark, root):
    """The audit rows of one nightly load on a model dimension that holds every earlier copy."""
    load, src = _load(spark, "audited"), _src(spark, root)
    _before_last_copy(load, src.model_snapshots)
    load.stage({name: src.table(name) for name in RAW_TABLES})
    load.run_mart_steps()
    return load.audit.read()


def nightly_failure_drill(spark, root, error_text: str = "drill", load_date: str | None = None):
    """Rehearse a night in which every activity fails once; returns what was logged and announced for each."""
    from usagemart.plans.drill import drill_report, fail_once, rehearse
    from usagemart.streaming import runner
    load = _load(spark, "drill", before_step=fail_once(error_text))
    _before_last_copy(load, _src(spark, root).model_snapshots)
    notices = f"{load.root}/notices"
    rehearse(load, root, _load_date(load_date),
             lambda: runner.failure_alert_stream(spark, load.audit.path, notices, f"{load.root}/notices-checkpoint"))
    return drill_report(spark, load.audit.read(), runner.sent_notices(spark, notices))


def refresh_reports(spark, root, load_date: str | None = None):
    """After a successful nightly load, the report tables written and their row counts."""
    load = _load(spark, "reports")
    load.run(root, _load_date(load_date))
    names = ["total_token_cost", "cumulative_token_cost", "error_rate", "error_distribution",
             "daily_active_users", "subscription_churn", "user_retention", "platform_adoption",
             "api_usage", "subscription_mix", "calendar_drilldown"]
    counts = [(n, load.reports.read_member("dashboard", n).count()) for n in names]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def cdc_land_changes(spark, root):
    """Land the change feed with a streaming query (exactly-once per batch); returns landed messages."""
    from usagemart.session import scratch_path
    from usagemart.streaming import runner
    configure(spark)
    dest, ckpt = scratch_path(spark, "landed"), scratch_path(spark, "landed-ckpt")
    feed = runner.change_stream(spark, f"{root.rstrip('/')}/cdc_log.parquet", max_files_per_trigger=200)
    runner.land_changes(feed, dest, ckpt)
    return runner.landed_messages(spark, dest)


def _night_tables(spark, root, nights) -> dict[str, DataFrame]:
    """The rows of the model and user dimensions and the fact, with the nights they begin and end."""
    from usagemart.plans import backfill
    m = _mart(spark, root)
    versions = models_dim.replay_with_copy_times(m.src.model_snapshots).checkpoint(eager=True)
    return {"dim_models": backfill.model_rows(versions, nights),
            "dim_users": backfill.user_rows(m.src.user_subscriptions, m.src.app_reviews, m.plans, nights),
            "fact_messages": backfill.fact_rows(m.staged_messages, m.conversations, m.src.message_reviews, versions, nights)}


def backfill_nightly_marts(spark, root, first_night: str = "2025-07-01", last_night: str = "2025-12-31"):
    """Write the marts of every past night, as each would have built them; returns the figures of each night."""
    from usagemart.plans.backfill import NightMarts, Nights
    from usagemart.session import scratch_path
    configure(spark)
    marts, nights = NightMarts(spark, scratch_path(spark, "nights")), Nights(first_night, last_night)
    marts.write(_night_tables(spark, root, nights), nights)
    return marts.figures()


def closed_month_changes(spark, root, first_night: str = "2025-07-01", last_night: str = "2025-12-31"):
    """How far each closed month's messages and cost per plan have moved since its closing night."""
    from usagemart.plans.backfill import Nights
    tables = _night_tables(spark, root, Nights(first_night, last_night))
    return spend.closed_month_changes(tables["fact_messages"], tables["dim_users"], first_night, last_night)


# ------------------------------------------------------------------ forecasts and scores
def forecast_daily_token_cost(spark, root, as_of: str = "2026-01-01", horizon_days: int = 30):
    """Daily priced cost per model for the next horizon_days, from trend and weekday pattern."""
    from usagemart.plans.scoring import forecast_daily_cost
    m = _mart(spark, root, "day")  # prices the last day of every version too
    return forecast_daily_cost(m.fact, m.src.model_snapshots, as_of, horizon_days)


def error_anomaly_scores(spark, root):
    """Every minute of the live stream scored against the normal errors of its weekday and hour."""
    from usagemart.plans.scoring import error_anomalies
    return error_anomalies(_counting_messages(spark, root))


def churn_risk_scores(spark, root, as_of: str = "2026-01-01 00:00:00"):
    """Each subscribed user's probability that the latest term ends without renewal."""
    from usagemart.plans.scoring import churn_risk
    m = _mart(spark, root)
    return churn_risk(m.subscriptions, m.plans, m.messages, m.conversations, m.message_reviews, as_of)


def model_latency_profile(spark, root):
    """Per model and day: response latency percentiles of message events that report a latency."""
    return live.model_latency_profile(_messages(spark, root))


def conversation_abandonment(spark, root):
    """Conversations per day and model of their last message, and the share that ended in an error."""
    return reports.conversation_abandonment(_mart(spark, root).messages)


def plan_upgrade_funnel(spark, root):
    """Users moving between plan types on consecutive subscription terms, per month."""
    m = _mart(spark, root)
    return reports.plan_upgrade_funnel(m.subscriptions, m.plans)
