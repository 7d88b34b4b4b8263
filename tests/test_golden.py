"""Hand-worked cases for the model versions, the user dimension and the fact.

All rows are invented for these tests; dates are in 2026.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from usagemart.plans import fact as fact_plans
from usagemart.plans import models_dim, users_dim
from usagemart.schemas import SOURCE, STAGED


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2026-" + s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat("2026-" + s)


OPEN = dt.date(9999, 12, 31)


def snapshot_rows():
    run1, run2 = ts("05-01 21:00:00"), ts("05-08 21:00:00")
    def p(x):
        return None if x is None else D(x)

    rows = [
        (run1, "mA", "0.001", "0.002", 8000, "05-01 09:00:00"),
        (run1, "mB", "0.003", "0.004", 16000, "05-03 09:00:00"),
        (run1, "mN", None, "0.001", 4000, "05-01 09:00:00"),
        (run2, "mA", "0.0015", "0.002", 8000, "05-08 15:00:00"),
        (run2, "mB", "0.003", "0.004", 32000, "05-08 15:00:00"),
        (run2, "mC", "0.01", "0.02", 64000, "05-08 15:00:00"),
        (run2, "mN", "0.0005", "0.001", 4000, "05-08 15:00:00"),
    ]
    return [(c.date(), c, i, "prov", p(pp), p(cp), ctx, ts(u)) for c, i, pp, cp, ctx, u in rows]


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(snapshot_rows(), SOURCE["model_snapshots"])


EXPECTED_DIM = {
    (1, "mA", D("0.001000"), D("0.002000"), 8000, day("05-01"), day("05-07"), 0),
    (2, "mB", D("0.003000"), D("0.004000"), 16000, day("05-03"), OPEN, 1),
    (3, "mN", None, D("0.001000"), 4000, day("05-01"), OPEN, 1),
    (4, "mA", D("0.001500"), D("0.002000"), 8000, day("05-08"), OPEN, 1),
    (5, "mC", D("0.010000"), D("0.020000"), 64000, day("05-08"), OPEN, 1),
}


def dim_set(df):
    return {(r.model_sk, r.model_id, r.prompt_price_per_1k, r.completion_price_per_1k, r.max_context_window,
             r.effective_start_date, r.effective_end_date, r.is_current) for r in df.collect()}


def test_replay_matches_hand_worked_dimension(snapshots):
    assert dim_set(models_dim.replay_history(snapshots)) == EXPECTED_DIM


def test_nightly_step_inserts_two_then_nothing(snapshots):
    first, second = models_dim.split_last_copy(snapshots)
    dim = models_dim.initial_dimension(models_dim.stage_all_copies(first).drop("copied_at"))
    staged = models_dim.stage_copy(snapshots)
    after, inserted = models_dim.apply_copy(dim, staged)
    assert inserted.count() == 2
    assert dim_set(after) == EXPECTED_DIM
    again, inserted_again = models_dim.apply_copy(after.checkpoint(eager=True), staged)
    assert inserted_again.count() == 0
    assert dim_set(again) == EXPECTED_DIM


def test_null_safe_step_reprices_a_null_price(snapshots):
    first, _ = models_dim.split_last_copy(snapshots)
    dim = models_dim.initial_dimension(models_dim.stage_all_copies(first).drop("copied_at"))
    after, inserted = models_dim.apply_copy(dim, models_dim.stage_copy(snapshots), null_safe=True)
    assert {r.model_id for r in inserted.collect()} == {"mA", "mC", "mN"}
    closed = {(r.model_id, r.effective_end_date) for r in after.collect() if r.is_current == 0}
    assert closed == {("mA", day("05-07")), ("mN", day("05-07"))}


def test_duplicate_listing_keeps_latest_update(spark):
    c = ts("06-01 21:00:00")
    rows = [(c.date(), c, "mX ", "p", D("0.1"), D("0.2"), 1, ts("05-30 00:00:00")),
            (c.date(), c, "mX", "p", D("0.3"), D("0.4"), 1, ts("05-31 00:00:00")),
            (c.date(), c, "mX", "p", None, D("0.5"), 1, ts("05-31 00:00:00"))]
    staged = models_dim.stage_copy(spark.createDataFrame(rows, SOURCE["model_snapshots"])).collect()
    assert len(staged) == 1 and staged[0].id == "mX" and staged[0].prompt_price_per_1k == D("0.3")


def user_inputs(spark):
    subs = spark.createDataFrame([
        ("s1", "u1", "plan_free", ts("01-01 00:00:00"), None, "Active"),
        ("s2", "u1", "plan_basic", ts("04-01 00:00:00"), None, "Active"),
        ("s3", "u2", "plan_free", ts("02-01 00:00:00"), None, "Active"),
        ("s4", "u2", "plan_ultra", ts("02-01 00:00:00"), None, "Active"),
        ("s5", "u4", "plan_legacy", ts("03-01 00:00:00"), None, "Active")], STAGED["user_subscriptions"])
    apps = spark.createDataFrame([
        ("a1", "u1", "3", ts("05-02 00:00:00")), ("a2", "u1", "5", ts("05-02 00:00:00")),
        ("a3", "u3", "1", ts("05-02 00:00:00"))], STAGED["app_reviews"])
    plans = spark.createDataFrame([
        ("plan_free", "Free", 100000, None, None), ("plan_basic", "Basic", 1000000, None, None),
        ("plan_ultra", "Ultra", None, None, None)], SOURCE["plans"])
    return subs, apps, plans


def test_user_dimension(spark):
    subs, apps, plans = user_inputs(spark)
    got = {(r.user_sk, r.user_id, r.plan_id, r.user_last_rating, r.plan_type)
           for r in users_dim.build_dim_users(subs, apps, plans).collect()}
    assert got == {(1, "u1", "plan_basic", "5", "Basic"), (2, "u2", "plan_ultra", None, "Ultra"),
                   (3, "u4", "plan_legacy", None, None)}


@pytest.mark.parametrize("boundary,total", [("midnight", D("0.0085")), ("day", D("0.0105"))])
def test_fact_costs_keys_and_feedback(spark, snapshots, boundary, total):
    subs, apps, plans = user_inputs(spark)
    du = users_dim.build_dim_users(subs, apps, plans)
    dm = models_dim.replay_history(snapshots)
    convs = spark.createDataFrame([("c1", "u1", ts("05-01 00:00:00")), ("c2", "u2", ts("05-09 12:00:00")),
                                   ("c3", "u3", ts("05-01 00:00:00"))], STAGED["convos"])
    reviews = spark.createDataFrame([
        ("r1", "m1", "1", "x", ts("05-02 09:00:00")), ("r2", "m1", "2", "x", ts("05-02 11:00:00")),
        ("r3", "m1", "4", "x", ts("05-02 11:00:00")), ("r4", "m2", "5", "x", ts("05-06 00:00:00")),
        ("r5", "m4", "1", "x", ts("05-08 08:00:00"))], STAGED["message_reviews"])
    msgs = spark.createDataFrame([
        ("m0", "c2", "mN", 1000, 1000, False, False, False, ts("05-09 12:00:00")),
        ("m1", "c1", "mA", 1000, 500, False, False, False, ts("05-02 10:00:00")),
        ("m2", "c1", "mA", 1000, 500, False, False, False, ts("05-07 00:00:00")),
        ("m3", "c1", "mA", 1000, 500, False, False, False, ts("05-07 12:00:00")),
        ("m4", "c1", "mA", 2000, 0, True, False, False, ts("05-08 08:00:00")),
        ("m5", "c2", "mB", 100, 50, False, False, False, ts("05-09 11:00:00")),
        ("m6", "c3", "mB", 100, 50, False, False, False, ts("05-02 10:00:00")),
        ("m7", "c1", "mA", 10, 5, True, False, False, ts("05-02 10:00:00")),
        ("m8", "c1", "mA", 10, 0, False, False, False, ts("05-02 10:00:00")),
        ("m9", "c1", "mA", 10, 5, None, False, False, ts("05-02 10:00:00"))], STAGED["messages"])
    rows = {r.id: r for r in fact_plans.build_fact(msgs, convs, reviews, du, dm, boundary).collect()}
    assert set(rows) == {"m0", "m1", "m2", "m3", "m4", "m5", "m6"}
    assert (rows["m0"].user_sk, rows["m0"].model_sk, rows["m0"].prompt_token_prices) == (2, 3, None)
    assert rows["m1"].last_rating == "4" and rows["m2"].last_rating is None and rows["m4"].last_rating == "1"
    assert rows["m4"].model_sk == 4 and rows["m4"].prompt_token_prices == D("0.003")
    assert rows["m5"].user_sk is None and rows["m5"].model_sk == 2
    assert rows["m6"].model_sk is None and rows["m6"].model_id is None
    assert rows["m3"].model_sk == (None if boundary == "midnight" else 1)
    cost = sum((r.prompt_token_prices or 0) + (r.completion_token_prices or 0) for r in rows.values())
    assert cost == total


def test_replay_equals_nightly_steps(spark):
    """Applying each daily copy in turn gives the one-pass replay (sample data, first copies)."""
    from tests.conftest import data_dir
    from usagemart.sources.tables import read_table
    from pyspark.sql import functions as F
    snaps = read_table(spark, data_dir("sf0.01"), "model_snapshots")
    copies = [r[0] for r in snaps.select("copied_at").distinct().orderBy("copied_at").collect()][:5]
    dim = models_dim.initial_dimension(models_dim.stage_copy(snaps, str(copies[0])))
    for c in copies[1:]:
        dim, _ = models_dim.apply_copy(dim, models_dim.stage_copy(snaps, str(c)))
        dim = dim.checkpoint(eager=True)
    replay = models_dim.replay_history(snaps.filter(F.col("copied_at") <= F.lit(copies[-1])))
    assert dim_set(dim) == dim_set(replay)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_step_on_last_copy_equals_full_replay(spark, scale):
    from tests.conftest import data_dir
    from usagemart import jobs
    stepped = dim_set(jobs.load_dim_models_scd2(spark, data_dir(scale)))
    replayed = dim_set(jobs.replay_model_history(spark, data_dir(scale)))
    assert stepped == replayed


def test_raw_copy_keeps_rows_and_rejects_type_changes(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tests.conftest import data_dir
    from usagemart.plans.nightly import ingest_raw
    from usagemart.sources.tables import SchemaMismatch
    src = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in ingest_raw(spark, src, str(tmp_path / "raw"), "2026-01-01").collect()}
    for name, n in counts.items():
        assert n == pq.read_metadata(f"{src}/{name}.parquet").num_rows, name
    # A copy of the sources where plans.monthly_token_limit became a string must fail before writing.
    bad = tmp_path / "bad"
    bad.mkdir()
    for name in counts:
        t = pq.read_table(f"{src}/{name}.parquet")
        if name == "plans":
            t = t.set_column(t.schema.get_field_index("monthly_token_limit"), "monthly_token_limit",
                             pa.array([str(v) for v in t.column("monthly_token_limit").to_pylist()]))
        pq.write_table(t, bad / f"{name}.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_raw(spark, str(bad), str(tmp_path / "raw2"), "2026-01-01")
    assert not (tmp_path / "raw2").exists()


def python_fold(copies, null_safe_last: bool):
    """Apply staged copies in order with plain Python; returns version tuples keyed 1..N by (copy, model)."""
    import datetime as dt
    versions, current = [], {}
    order = sorted({c for c, *_ in copies})
    by_copy = {c: sorted([r for r in copies if r[0] == c], key=lambda r: r[1]) for c in order}
    for i, c in enumerate(order):
        null_safe = null_safe_last and i == len(order) - 1
        opened = []
        for _, mid, prov, pp, cp, ctx, upd in by_copy[c]:
            cur = current.get(mid)
            if cur is not None:
                if null_safe:
                    differs = cur["pp"] != pp or cur["cp"] != cp
                else:
                    differs = ((cur["pp"] is not None and pp is not None and cur["pp"] != pp)
                               or (cur["cp"] is not None and cp is not None and cur["cp"] != cp))
                if differs:
                    cur["end"] = upd.date() - dt.timedelta(days=1)
                    cur["is_current"] = 0
                    current.pop(mid)
            if mid not in current:
                opened.append(dict(mid=mid, prov=prov, pp=pp, cp=cp, ctx=ctx, start=upd.date(),
                                   end=dt.date(9999, 12, 31), is_current=1))
        for v in sorted(opened, key=lambda v: v["mid"]):
            versions.append(v)
            current[v["mid"]] = v
    return {(k + 1, v["mid"], v["pp"], v["cp"], v["ctx"], v["start"], v["end"], v["is_current"])
            for k, v in enumerate(versions)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_nightly_model_load_matches_python_fold(spark, scale, null_safe):
    from tests.compare import duck_tables
    from tests.conftest import data_dir
    from usagemart import jobs
    from usagemart.plans.reference_sql import _compose
    con = duck_tables(data_dir(scale))
    copies = con.execute(_compose("SELECT copied_at, id, provider, pp, cp, ctx, updated_at FROM staged_copies")).fetchall()
    want = python_fold(copies, null_safe_last=null_safe)
    job = jobs.load_dim_models_null_safe if null_safe else jobs.load_dim_models_scd2
    got = {(r.model_sk, r.model_id, r.prompt_price_per_1k, r.completion_price_per_1k, r.max_context_window,
            r.effective_start_date, r.effective_end_date, r.is_current) for r in job(spark, data_dir(scale)).collect()}
    assert got == want
