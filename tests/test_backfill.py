"""The stored marts of past nights equal marts rebuilt from scratch for these nights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tests.conftest import data_dir
from usagemart import jobs
from usagemart.functions.columns import row_cost
from usagemart.plans import fact, models_dim, staging, users_dim
from usagemart.plans.backfill import NightMarts, Nights
from usagemart.sources.tables import Sources


def rebuild_night(spark, root, night: str):
    """Filter every source at the night's cut and build the marts from scratch."""
    cut = F.lit(f"{night} 22:00:00").cast("timestamp_ntz")
    s = Sources(spark, root)

    def before(df):
        return df.filter(F.col("created_at") < cut)

    snaps = s.model_snapshots.filter(F.col("copied_at") < cut)
    dm = models_dim.replay_history(snaps).checkpoint(eager=True)
    du = users_dim.build_dim_users(staging.stage_subscriptions(before(s.user_subscriptions)),
                                   staging.stage_app_reviews(before(s.app_reviews)), s.plans)
    f = fact.build_fact(staging.stage_messages(before(s.messages)), staging.stage_conversations(before(s.convos)),
                        staging.stage_message_reviews(before(s.message_reviews)), du, dm)
    return {"dim_models": dm, "dim_users": du, "fact_messages": f}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_night_equals_its_rebuild(spark, scale, tmp_path):
    root, nights, marts = data_dir(scale), Nights(), NightMarts(spark, str(tmp_path))
    assert len(marts.write(jobs._night_tables(spark, root, nights), nights)) == 184
    figures = {r.run_date.isoformat(): r for r in marts.figures().collect()}
    assert len(figures) == 184
    for night in ("2025-07-01", "2025-09-16", "2025-12-31"):
        want = rebuild_night(spark, root, night)
        for name, table in want.items():
            assert normalized(getattr(marts, name)(night).collect()) == normalized(table.collect()), (night, name)
        r = figures[night]
        assert (r.model_versions, r.dim_users, r.fact_rows) == tuple(t.count() for t in want.values())
        assert r.total_cost == (want["fact_messages"].agg(F.sum(row_cost())).first()[0] or 0)


def test_stopped_backfill_resumes(spark, tmp_path):
    nights = Nights("2025-12-01", "2025-12-20")
    tables = jobs._night_tables(spark, data_dir("sf0.001"), nights)
    whole, parts = NightMarts(spark, str(tmp_path / "whole")), NightMarts(spark, str(tmp_path / "parts"))
    whole.write(tables, nights)
    assert parts.write(tables, nights, most=8)[-1] == "2025-12-08"
    with pytest.raises(FileNotFoundError):
        parts.fact_messages("2025-12-09")
    # A run that stopped before its figures left rows of the next night behind.
    spark.read.parquet(f"{parts.path}/dim_users").where("run_date = '2025-12-01'").drop("run_date") \
        .write.parquet(f"{parts.path}/dim_users/run_date=2025-12-09")
    assert len(parts.write(tables, nights)) == 12 and parts.write(tables, nights) == []
    assert normalized(parts.figures().collect()) == normalized(whole.figures().collect())
    for name in ("dim_models", "dim_users", "fact_messages"):
        assert normalized(getattr(parts, name)("2025-12-20").collect()) == normalized(getattr(whole, name)("2025-12-20").collect())


def test_closed_months_compare_two_rebuilt_nights(spark):
    root, month = data_dir("sf0.001"), "2025-08"
    want = {}
    for when, night in (("closed", "2025-09-01"), ("latest", "2025-12-31")):
        tables = rebuild_night(spark, root, night)
        rows = tables["fact_messages"].where(F.date_format("message_created_at", "yyyy-MM") == month)
        plans = tables["dim_users"].select("user_sk", "plan_type")
        for r in rows.join(plans, "user_sk", "left").groupBy("plan_type").agg(F.count("*").alias("n"), F.sum(row_cost()).alias("cost")).collect():
            want.setdefault(r.plan_type, {"closed": (0, 0), "latest": (0, 0)})[when] = (r.n, r.cost)
    got = jobs.closed_month_changes(spark, root).collect()
    assert {r.month for r in got} == {f"2025-{m:02}" for m in range(7, 12)} | ({"2025-06"} & {r.month for r in got})
    assert {r.plan_type: {"closed": (r.closed_messages, r.closed_cost), "latest": (r.latest_messages, r.latest_cost)}
            for r in got if r.month == month} == want
    assert all(r.change == r.latest_cost - r.closed_cost for r in got) and any(r.change for r in got)
