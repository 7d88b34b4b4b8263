"""Forecast, anomaly and churn scores against brute-force computations on collected data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from usagemart import jobs
from usagemart.functions.columns import row_cost
from usagemart.plans.mart import Mart
from usagemart.plans import scoring


def test_forecast_trend_matches_numpy_least_squares(spark):
    root = data_dir("sf0.001")
    fact = Mart(spark, root, "day").fact
    daily = (fact.filter(F.col("model_sk").isNotNull() & (F.to_date("message_created_at") < F.lit("2026-01-01")))
                 .groupBy("model_id", F.to_date("message_created_at").alias("day"))
                 .agg(F.sum(row_cost()).cast("double").alias("cost")).toPandas())
    got = jobs.forecast_daily_token_cost(spark, root).toPandas()
    snapshots = pd.read_parquet(f"{root}/model_snapshots.parquet")
    offered = set(snapshots[snapshots.copied_at == snapshots.copied_at.max()].id.str.rstrip())
    assert set(got.model_id) == offered & set(daily.model_id)
    for model, g in daily[daily.model_id.isin(offered)].groupby("model_id"):
        days = pd.date_range(g["day"].min(), "2025-12-31", freq="D")
        y = g.set_index(pd.to_datetime(g["day"]))["cost"].reindex(days, fill_value=0.0).to_numpy()
        t = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(t, y, 1) if len(y) > 1 else (0.0, y[0])
        first = got[(got.model_id == model)].sort_values("forecast_date").iloc[0]
        assert abs(first.trend_cost - max(0.0, intercept + slope * len(y))) < 1e-6 * max(1.0, abs(intercept))
    assert got.groupby("model_id").size().eq(30).all()


def _events(spark, counts, start="2025-12-01"):
    """One event a minute at least; errors as given by (minute, errors)."""
    minutes = spark.range(14 * 1440).selectExpr(f"timestamp_ntz'{start}' + make_interval(0, 0, 0, 0, 0, id) AS created_at", "false AS is_error")
    errors = spark.createDataFrame(counts, "m int, n int").selectExpr(
        f"timestamp_ntz'{start}' + make_interval(0, 0, 0, 0, 0, m) AS created_at", "explode(sequence(1, n)) AS k")
    return minutes.union(errors.selectExpr("created_at", "true AS is_error"))


def test_an_outage_is_an_anomaly_and_a_lone_error_is_not(spark):
    rng = np.random.default_rng(0)
    lone = [(int(m), 1) for m in rng.choice(14 * 1440, 300, replace=False) if not 5000 <= m < 5010]
    got = scoring.error_anomalies(_events(spark, lone + [(m, 40) for m in range(5000, 5010)])).toPandas()
    found = got[got.is_anomaly]
    assert len(got) == 14 * 1440 and sorted(found.errors) == [40] * 10
    rows = got[got.errors == 1]
    assert np.allclose(rows.tail_probability, 1 - np.exp(-rows.expected))


def test_churn_counts_each_message_once(spark):
    root = data_dir("sf0.01")
    scores = jobs.churn_risk_scores(spark, root).toPandas()
    assert len(scores) == jobs.load_dim_users(spark, root).count() and scores.churn_risk.between(0, 1).all()
    read = lambda t: pd.read_parquet(f"{root}/{t}.parquet")
    terms = read("user_subscriptions").sort_values(["start_time", "id"]).groupby("user_id").tail(1)
    talk = (read("messages").drop_duplicates("id").merge(read("convos")[["id", "user_id"]], left_on="conversation_id", right_on="id")
            .merge(terms[["user_id", "start_time", "end_time"]], on="user_id"))
    cut = pd.Timestamp("2026-01-01")
    day, end = talk.created_at.dt.normalize(), talk.end_time.fillna(cut).clip(upper=cut).dt.normalize()
    counted = (talk.created_at < cut) & (day >= talk.start_time.dt.normalize()) & (day < end)
    assert scores.messages.sum() == counted.sum()
