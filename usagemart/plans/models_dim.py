"""The versioned (SCD type 2) model dimension.

Daily copies of the source ``models`` table arrive as ``model_snapshots``.
Each copy is staged to one row per model, then applied to the dimension:

1. every current version whose model has a staged row with a different price
   is closed the day before that row's ``updated_at`` (``is_current`` = 0);
2. every staged model left without a current version gets a new version valid
   from the date of ``updated_at`` to the open end 9999-12-31.

By default a price moving to or from null is not a change (three-valued
comparison); ``null_safe=True`` counts it. Provider and context edits alone
open nothing, and models missing from a copy stay current.

``apply_copy`` is the nightly step as DataFrame operations. ``replay_history``
computes the result of applying every copy in order in one pass: the copies
are grouped by model (a group holds one row per daily copy, so its size grows
with calendar time, not with data volume) and folded with the built-in
``aggregate`` higher-order function, because "compare with the last opened
version" is a sequential scan that no window function expresses. Tests check
that both give the same dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.functions.columns import open_end, rtrim_id, validity_end, validity_start
from usagemart.operators.keys import latest_per_key, small_dense_key
from usagemart.schemas import DIM_MODELS

MODEL_ATTRS = ["provider", "prompt_price_per_1k", "completion_price_per_1k", "max_context_window"]
DIM_COLUMNS = [f.name for f in DIM_MODELS.fields]


# ------------------------------------------------------------------ staging of copies
def stage_all_copies(snapshots: DataFrame) -> DataFrame:
    """Every copy staged: one row per (copied_at, id) with trailing space removed from id.

    When an id is listed more than once in a copy, the row with the greatest
    updated_at wins, then the greater prompt price (nulls lowest).
    """
    rows = snapshots.select("copied_at", rtrim_id("id").alias("id"), "updated_at",
                            "prompt_price_per_1k", "provider", "completion_price_per_1k",
                            "max_context_window")
    return latest_per_key(rows, ["copied_at", "id"], ["updated_at", "prompt_price_per_1k"])


def stage_copy(snapshots: DataFrame, copied_at: str | None = None) -> DataFrame:
    """One copy staged (default: the latest copy), in the staged models layout."""
    if copied_at is None:
        pick = snapshots.agg(F.max("copied_at").alias("copied_at"))
    else:
        pick = snapshots.sparkSession.range(1).select(F.lit(copied_at).cast("timestamp_ntz").alias("copied_at"))
    one = snapshots.join(F.broadcast(pick), "copied_at", "left_semi")
    return stage_all_copies(one).select("id", *MODEL_ATTRS, "updated_at")


def duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Ids listed more than once within one copy (after trimming), for the staging report."""
    return (snapshots.groupBy("copied_at", rtrim_id("id").alias("id"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .filter(F.col("rows") > 1))


def copy_times(snapshots: DataFrame) -> DataFrame:
    """The distinct copied_at values, one row per daily copy."""
    return snapshots.select("copied_at").distinct()


# ------------------------------------------------------------------ comparisons
def price_changed(cur_p: Column, cur_c: Column, new_p: Column, new_c: Column,
                  null_safe: bool = False) -> Column:
    """True when either price differs; by default a null on either side never differs."""
    if null_safe:
        return ~cur_p.eqNullSafe(new_p) | ~cur_c.eqNullSafe(new_c)
    return F.coalesce((cur_p != new_p) | (cur_c != new_c), F.lit(False))


def _as_dim(df: DataFrame, *more: str) -> DataFrame:
    return df.select(
        F.col("model_sk").cast("bigint"), F.col("model_id"), F.col("provider"),
        F.col("prompt_price_per_1k").cast("decimal(18,6)"),
        F.col("completion_price_per_1k").cast("decimal(18,6)"),
        F.col("max_context_window").cast("int"), F.col("effective_start_date").cast("date"),
        F.col("effective_end_date").cast("date"), F.col("is_current").cast("int"), *more)


def new_versions(staged: DataFrame) -> DataFrame:
    """Staged models as new current versions, without keys."""
    return staged.select(
        F.col("id").alias("model_id"), *MODEL_ATTRS,
        validity_start("updated_at").alias("effective_start_date"),
        open_end().alias("effective_end_date"), F.lit(1).alias("is_current"))


# Versions are bounded by (models x daily copies): numbering them needs no
# distributed scheme.

# ------------------------------------------------------------------ first deployment
def initial_dimension(staged: DataFrame) -> DataFrame:
    """First build: every staged model is a current version; keys 1..N by model_id."""
    return _as_dim(small_dense_key(new_versions(staged), ["model_id"], "model_sk"))


# ------------------------------------------------------------------ nightly step
def apply_copy(dim: DataFrame, staged: DataFrame, null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply one staged copy to the dimension; returns (new dimension, inserted versions).

    New keys continue from the greatest existing key, in model_id order.
    """
    cur = dim.filter(F.col("is_current") == 1).select(
        "model_sk", "model_id", F.col("prompt_price_per_1k").alias("_cp"),
        F.col("completion_price_per_1k").alias("_cc"))
    s = staged.select(F.col("id").alias("model_id"), F.col("prompt_price_per_1k").alias("_np"),
                      F.col("completion_price_per_1k").alias("_nc"), "updated_at")
    closing = (cur.join(s, "model_id")
                  .filter(price_changed(F.col("_cp"), F.col("_cc"), F.col("_np"), F.col("_nc"), null_safe))
                  .select("model_sk", validity_end("updated_at").alias("_close")))
    expired = (dim.join(closing, "model_sk", "left")
                  .withColumn("effective_end_date", F.coalesce("_close", "effective_end_date"))
                  .withColumn("is_current", F.when(F.col("_close").isNotNull(), F.lit(0))
                                             .otherwise(F.col("is_current")))
                  .drop("_close"))
    still_current = expired.filter(F.col("is_current") == 1).select("model_id")
    opening = staged.join(still_current, staged["id"] == still_current["model_id"], "left_anti")
    top = dim.agg(F.max("model_sk")).first()[0] or 0
    inserted = _as_dim(small_dense_key(new_versions(opening), ["model_id"], "model_sk", offset=top))
    return _as_dim(expired).unionByName(inserted), inserted


# ------------------------------------------------------------------ replay of all copies
_VERSION = ("struct<provider:string, prompt_price_per_1k:decimal(18,6), completion_price_per_1k:decimal(18,6), "
            "max_context_window:int, effective_start_date:date, effective_end_date:date, is_current:int, "
            "opened_by:timestamp_ntz, closed_by:timestamp_ntz>")
_STATE = (f"struct<has:boolean, vp:decimal(18,6), vc:decimal(18,6), versions:array<{_VERSION}>>")


def _fold_step(null_safe: bool):
    """One daily copy applied to a model's state: (open version prices, versions so far)."""
    def step(acc, x):
        if null_safe:
            differs = ~acc["vp"].eqNullSafe(x["p"]) | ~acc["vc"].eqNullSafe(x["c"])
        else:
            differs = F.coalesce((acc["vp"] != x["p"]) | (acc["vc"] != x["c"]), F.lit(False))
        changed = acc["has"] & differs
        opened = ~acc["has"] | changed
        versions = acc["versions"]
        n = F.size(versions)
        closed = (F.element_at(versions, -1)
                  .withField("effective_end_date", x["close_date"])
                  .withField("is_current", F.lit(0))
                  .withField("closed_by", x["copied_at"]))
        kept = F.when(changed, F.concat(F.slice(versions, 1, n - 1), F.array(closed))).otherwise(versions)
        fresh = F.struct(x["provider"].alias("provider"), x["p"].alias("prompt_price_per_1k"),
                         x["c"].alias("completion_price_per_1k"), x["ctx"].alias("max_context_window"),
                         x["start_date"].alias("effective_start_date"), open_end().alias("effective_end_date"),
                         F.lit(1).alias("is_current"), x["copied_at"].alias("opened_by"),
                         F.lit(None).cast("timestamp_ntz").alias("closed_by"))
        grown = F.when(opened, F.concat(kept, F.array(fresh.cast(_VERSION)))).otherwise(kept)
        return F.struct(F.lit(True).alias("has"), F.when(opened, x["p"]).otherwise(acc["vp"]).alias("vp"),
                        F.when(opened, x["c"]).otherwise(acc["vc"]).alias("vc"),
                        grown.alias("versions")).cast(_STATE)
    return step


def replay_versions(staged_copies: DataFrame, null_safe: bool = False) -> DataFrame:
    """Every version produced by applying the staged copies in copied_at order, unkeyed.

    Per model, the copies are collected into an array sorted by copied_at
    (one element per daily copy, so its length is set by calendar time, not by
    data volume) and folded with the built-in ``aggregate`` function; the
    whole replay stays in the JVM. ``opened_by`` and ``closed_by`` are the
    copied_at of the copies that opened and closed each version (closed_by
    null while current).
    """
    copies = staged_copies.select(
        "id", F.struct(F.col("copied_at"), F.col("prompt_price_per_1k").alias("p"),
                       F.col("completion_price_per_1k").alias("c"), F.col("provider"),
                       F.col("max_context_window").alias("ctx"),
                       validity_start("updated_at").alias("start_date"),
                       validity_end("updated_at").alias("close_date")).alias("x"))
    per_model = copies.groupBy("id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    zero = F.struct(F.lit(False).alias("has"), F.lit(None).alias("vp"), F.lit(None).alias("vc"),
                    F.array().alias("versions")).cast(_STATE)
    folded = per_model.select("id", F.aggregate("xs", zero, _fold_step(null_safe))["versions"].alias("v"))
    return folded.select(F.col("id").alias("model_id"), F.inline("v"))


def replay_history(snapshots: DataFrame, null_safe: bool = False) -> DataFrame:
    """The dimension after applying every copy in order; keys count up by (copy, model_id)."""
    versions = replay_versions(stage_all_copies(snapshots), null_safe)
    return _as_dim(small_dense_key(versions, ["opened_by", "model_id"], "model_sk"))


def replay_with_copy_times(snapshots: DataFrame) -> DataFrame:
    """replay_history plus ``opened_by`` and ``closed_by`` (copy times), for as-of views of the dimension."""
    versions = replay_versions(stage_all_copies(snapshots))
    return _as_dim(small_dense_key(versions, ["opened_by", "model_id"], "model_sk"), "opened_by", "closed_by")


def split_last_copy(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all copies but the last, the last copy) of model_snapshots."""
    last = snapshots.agg(F.max("copied_at").alias("copied_at"))
    earlier = snapshots.join(F.broadcast(last), "copied_at", "left_anti")
    latest = snapshots.join(F.broadcast(last), "copied_at", "left_semi")
    return earlier, latest


# ------------------------------------------------------------------ change log
def price_change_log(snapshots: DataFrame) -> DataFrame:
    """Per copy (except the first), models that are new, removed, repriced or edited vs the previous copy."""
    staged = stage_all_copies(snapshots)
    copies = copy_times(snapshots)
    # One row per daily copy: a small, time-bounded table, so a global ordering is cheap.
    from pyspark.sql import Window
    w = Window.orderBy("copied_at")
    chain = copies.select("copied_at", F.lag("copied_at").over(w).alias("prev_at"),
                          F.lead("copied_at").over(w).alias("next_at"))
    chain = F.broadcast(chain)
    cur = staged.join(chain, "copied_at").filter(F.col("prev_at").isNotNull())
    prev = staged.join(chain, "copied_at").filter(F.col("next_at").isNotNull())
    a = cur.select(F.col("copied_at").alias("at"), F.col("id").alias("model_id"),
                   *[F.col(c).alias("n_" + c) for c in MODEL_ATTRS], F.lit(True).alias("in_new"))
    b = prev.select(F.col("next_at").alias("at"), F.col("id").alias("model_id"),
                    *[F.col(c).alias("o_" + c) for c in MODEL_ATTRS], F.lit(True).alias("in_old"))
    j = a.join(b, ["at", "model_id"], "full")
    repriced = (~F.col("o_prompt_price_per_1k").eqNullSafe(F.col("n_prompt_price_per_1k"))
                | ~F.col("o_completion_price_per_1k").eqNullSafe(F.col("n_completion_price_per_1k")))
    edited = (~F.col("o_provider").eqNullSafe(F.col("n_provider"))
              | ~F.col("o_max_context_window").eqNullSafe(F.col("n_max_context_window")))
    change = (F.when(F.col("in_old").isNull(), "new")
               .when(F.col("in_new").isNull(), "removed")
               .when(repriced, "repriced")
               .when(edited, "edited"))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
             .select(F.col("at").alias("copied_at"), "model_id", "change",
                     F.col("o_prompt_price_per_1k").alias("old_prompt_price_per_1k"),
                     F.col("n_prompt_price_per_1k").alias("new_prompt_price_per_1k"),
                     F.col("o_completion_price_per_1k").alias("old_completion_price_per_1k"),
                     F.col("n_completion_price_per_1k").alias("new_completion_price_per_1k")))
