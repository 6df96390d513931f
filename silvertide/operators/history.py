"""Slowly changing history (type 2) with the timestamp strategy.

A history row is a payload version plus ``dbt_scd_id``, ``dbt_valid_from``,
``dbt_valid_to``, ``dbt_is_current`` and ``dbt_is_deleted``. Open versions end
at 9999-12-31 00:00:00 UTC.

Rules of one snapshot run at ``as_of`` over a source with one row per key:

* a new key opens a version at its ``updated_at``;
* a strictly newer ``updated_at`` closes the open version at that instant and
  opens another; equal or older changes nothing; payloads are not compared;
* hard deletes (a key missing from the source), by policy:
  ``new_record`` closes the open version at ``as_of`` and adds an open
  tombstone carrying the last payload; ``invalidate`` only closes it;
  ``ignore`` does nothing (streams, where absence is not a delete);
* a returning key closes its tombstone and opens a live version, at its
  ``updated_at`` when that is later than the delete, otherwise at ``as_of``.

Besides the single run (``snapshot``), two one-pass backfills compute the
history a schedule of runs would build, without running them one by one:
``backfill_history`` for cumulative landed rows and ``backfill_extract_history``
for a series of full extracts. Both shuffle once, on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silvertide.functions.literals import open_end, ts_lit
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.merge import split_by_keys

SCD_ID = "dbt_scd_id"
VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"
IS_CURRENT = "dbt_is_current"
IS_DELETED = "dbt_is_deleted"
HISTORY_COLUMNS = (SCD_ID, VALID_FROM, VALID_TO, IS_CURRENT, IS_DELETED)

NEW_RECORD = "new_record"
INVALIDATE = "invalidate"
IGNORE = "ignore"


def scd_id(keys: Sequence[Column], updated_at: Column, valid_from: Column, is_deleted: Column) -> Column:
    """Surrogate key of a version: a hash of the key, the version's
    ``updated_at``, its ``dbt_valid_from`` and the tombstone flag. Times enter
    as epoch microseconds, so the id does not depend on the session zone."""
    parts = [F.coalesce(k.cast("string"), F.lit("∅")) for k in keys]
    parts += [
        F.coalesce(F.unix_micros(updated_at).cast("string"), F.lit("∅")),
        F.unix_micros(valid_from).cast("string"),
        F.when(is_deleted, F.lit("D")).otherwise(F.lit("L")),
    ]
    return F.md5(F.concat_ws("|", *parts))


def _version(payload: Column, payload_cols: Sequence[str], keys: Sequence[str], updated_at: str,
             valid_from: Column, valid_to: Column, is_deleted: Column) -> Column:
    """History row struct built from a payload struct."""
    fields = [payload[c].alias(c) for c in payload_cols]
    return F.struct(
        *fields,
        scd_id([payload[k] for k in keys], payload[updated_at], valid_from, is_deleted).alias(SCD_ID),
        valid_from.alias(VALID_FROM),
        valid_to.alias(VALID_TO),
        (valid_to == open_end()).alias(IS_CURRENT),
        is_deleted.alias(IS_DELETED),
    )


def open_versions(source: DataFrame, keys: Sequence[str], updated_at: str) -> DataFrame:
    """History of a first run: one open version per source row."""
    u = F.col(updated_at)
    return source.select(
        *source.columns,
        scd_id([F.col(k) for k in keys], u, u, F.lit(False)).alias(SCD_ID),
        u.alias(VALID_FROM),
        open_end().alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
        F.lit(False).alias(IS_DELETED),
    )


def current(history: DataFrame) -> DataFrame:
    """Open versions (one per key)."""
    return history.filter(F.col(IS_CURRENT))


def snapshot(history: DataFrame | None, source: DataFrame, keys: Sequence[str], updated_at: str,
             as_of: datetime | None, hard_deletes: str = NEW_RECORD) -> DataFrame:
    """One snapshot run: the new full history."""
    if history is None:
        return open_versions(latest_per_key(source, keys, updated_at), keys, updated_at)
    opened = changed_versions(current(history), source, keys, updated_at, as_of, hard_deletes, unchanged=True)
    return history.filter(~F.col(IS_CURRENT)).unionByName(opened)


def replace_versions(history: DataFrame, changed: DataFrame) -> DataFrame:
    """``history`` with the versions in ``changed`` added, or replaced where it has them."""
    return history.join(changed.select(SCD_ID), SCD_ID, "left_anti").select(*history.columns).unionByName(changed)


def changed_versions(opened: DataFrame, source: DataFrame, keys: Sequence[str], updated_at: str,
                     as_of: datetime | None, hard_deletes: str = NEW_RECORD, unchanged: bool = False) -> DataFrame:
    """The versions that one snapshot run opens or closes, given those open before it;
    with ``unchanged``, also those that stay open.

    ``source`` may hold several rows per key; the latest by ``updated_at`` is used.
    Only open versions are joined (full outer, NULL-safe on the key) with the source.
    """
    keys = list(keys)
    src = latest_per_key(source, keys, updated_at)
    payload_cols = source.columns
    if hard_deletes not in (NEW_RECORD, INVALIDATE, IGNORE):
        raise ValueError(f"unknown hard-delete policy {hard_deletes!r}")
    if as_of is None and hard_deletes != IGNORE:
        raise ValueError("as_of is required unless hard deletes are ignored")
    hist_cols = opened.columns
    if hard_deletes == IGNORE and not unchanged:  # absence changes nothing
        opened, _ = split_by_keys(opened, src, keys)

    s = src.select(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)],
                   F.struct(*payload_cols).alias("_s"))
    o = opened.select(*[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
                      F.struct(*hist_cols).alias("_o"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_sk{i}").eqNullSafe(F.col(f"_ok{i}"))
        cond = c if cond is None else cond & c
    j = s.join(o, cond, "full_outer")

    sp = F.col("_s").isNotNull()
    op = F.col("_o").isNotNull()
    o_del = F.coalesce(F.col("_o")[IS_DELETED], F.lit(False))
    o_live = op & ~o_del
    o_tomb = op & o_del
    s_u = F.col("_s")[updated_at]
    o_u = F.col("_o")[updated_at]
    o_from = F.col("_o")[VALID_FROM]
    clock = ts_lit(as_of) if as_of is not None else s_u
    newer = s_u > o_u
    # Where a returning key opens: its own time if later than the delete, else the clock.
    new_from = F.when(o_tomb, F.when(s_u > o_from, s_u).otherwise(clock)).otherwise(s_u)
    delete_at = F.greatest(clock, o_from) if as_of is not None else o_from
    close_at = F.greatest(F.when(sp, new_from).otherwise(delete_at), o_from)

    o_struct = F.col("_o")
    payload_of_o = F.struct(*[o_struct[c].alias(c) for c in payload_cols])
    closed_o = o_struct.withField(VALID_TO, close_at).withField(IS_CURRENT, F.lit(False))
    new_v = _version(F.col("_s"), payload_cols, keys, updated_at, new_from, open_end(), F.lit(False))
    tomb_v = _version(payload_of_o, payload_cols, keys, updated_at, delete_at, open_end(), F.lit(True))

    gone = {NEW_RECORD: [closed_o, tomb_v], INVALIDATE: [closed_o], IGNORE: []}[hard_deletes]
    versions = (F.when(sp & ~op, F.array(new_v))
                .when(sp & ((o_live & newer) | o_tomb), F.array(closed_o, new_v)))
    if gone:
        versions = versions.when(~sp & o_live, F.array(*gone))
    if unchanged:
        versions = versions.otherwise(F.array(o_struct))
    return j.select(F.inline(versions)).select(*hist_cols)


def _first_after(u: Column, times: Sequence[datetime], strictly: bool) -> Column:
    """The first run time after ``u`` (NULL when none), from the run schedule."""
    arr = F.array(*[ts_lit(t) for t in sorted(times)])
    pick = F.filter(arr, (lambda t: t > u) if strictly else (lambda t: t >= u))
    return F.get(pick, 0)


def backfill_history(rows: DataFrame, keys: Sequence[str], updated_at: str,
                     run_times: Sequence[datetime], strictly_before: bool = True, runs: bool = False) -> DataFrame:
    """History built by snapshot runs at ``run_times`` over cumulative landed rows.

    The source of a run at t is, per key, the latest row with ``updated_at``
    before t (``strictly_before``) or at t. As landed rows are never removed,
    no key vanishes and no tombstone arises. A row becomes a version when it
    is the latest of its key among the rows a run sees first; it is closed by
    the next version's ``updated_at``. Rows after the last run are not seen.

    The latest row per (key, run) is taken first, with a top-1 that Spark
    limits before the shuffle, so the per-key window that links versions sees
    at most one row per run, however many rows a hot key has.

    With ``runs``, the columns ``opened_by`` and ``closed_by`` hold the times of the runs
    that open and close each version.
    """
    keys = list(keys)
    u = F.col(updated_at)
    tagged = rows.withColumn("_run", _first_after(u, run_times, strictly_before)).filter(F.col("_run").isNotNull())
    seen = latest_per_key(tagged, keys + ["_run"], updated_at)
    w = Window.partitionBy(*keys).orderBy(u.asc())
    nxt = F.lead(u).over(w)
    return seen.select(
        *rows.columns,
        scd_id([F.col(k) for k in keys], u, u, F.lit(False)).alias(SCD_ID),
        u.alias(VALID_FROM),
        F.coalesce(nxt, open_end()).alias(VALID_TO),
        nxt.isNull().alias(IS_CURRENT),
        F.lit(False).alias(IS_DELETED),
        *([F.col("_run").alias("opened_by"), F.lead("_run").over(w).alias("closed_by")] if runs else []),
    )


def backfill_extract_history(extracts: DataFrame, keys: Sequence[str], extracted_at: str,
                             hard_deletes: str = NEW_RECORD) -> DataFrame:
    """History built by one snapshot run per full extract, in extract order,
    with ``updated_at`` and ``as_of`` both the extract time x.

    Every present key gets a version [x, next extract) (or open at the last
    extract): at the next extract it is either replaced or closed as deleted.
    With ``new_record``, a key absent from the next extract gets a tombstone
    from that extract until the key's next presence (or open).
    """
    keys = list(keys)
    x = F.col(extracted_at)
    # The extract calendar has one row per extract (bounded by the number of
    # extracts, not by data volume), so an unpartitioned window is fine.
    calendar = extracts.select(x.alias("_x")).distinct()
    calendar = calendar.withColumn("_next_x", F.lead("_x").over(Window.orderBy("_x")))
    # One row per (key, extract) first: the per-key window then holds at
    # most one row per extract.
    present = latest_per_key(extracts, keys + [extracted_at], extracted_at)
    w2 = Window.partitionBy(*keys).orderBy(x.asc())
    present = present.withColumn("_next_seen", F.lead(x).over(w2))
    present = present.join(calendar, present[extracted_at] == calendar["_x"], "left").drop("_x")
    nx, seen = F.col("_next_x"), F.col("_next_seen")
    k = [F.col(c) for c in keys]
    live = present.select(
        *extracts.columns,
        scd_id(k, x, x, F.lit(False)).alias(SCD_ID),
        x.alias(VALID_FROM),
        F.coalesce(nx, open_end()).alias(VALID_TO),
        nx.isNull().alias(IS_CURRENT),
        F.lit(False).alias(IS_DELETED),
    )
    if hard_deletes != NEW_RECORD:
        return live
    gone = present.filter(nx.isNotNull() & (seen.isNull() | (seen != nx)))
    tombs = gone.select(
        *extracts.columns,
        scd_id(k, x, nx, F.lit(True)).alias(SCD_ID),
        nx.alias(VALID_FROM),
        F.coalesce(seen, open_end()).alias(VALID_TO),
        seen.isNull().alias(IS_CURRENT),
        F.lit(True).alias(IS_DELETED),
    )
    return live.unionByName(tombs)
