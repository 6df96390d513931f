"""Incremental Silver staging tables (slowly changing, type 1).

One generic job serves all staging models; a ``TableSpec`` says what differs.
Steps of a run, all declarative so Catalyst pushes the slice filter into the
Parquet scan and plans a partial top-1 per key before the shuffle:

    slice (first run: everything landed; later: after the high-water mark or
    within the lookback) -> development window outside prod -> drop deleted
    rows -> drop excluded statuses -> latest row per key -> typed dates ->
    audit columns -> keyed merge into the stored table -> new table version

In 'corrected' mode the latest row per key is taken first, and keys whose
latest row is deleted or excluded are removed from the table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silvertide.context import CORRECTED, DELETED, RunContext
from silvertide.functions.literals import ts_lit
from silvertide.functions.timestamps import normalize_timestamps
from silvertide.descriptions import described
from silvertide.operators.audit import AUDIT_COMMENTS, with_audit
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.filters import (EXCLUDED_ORDER_STATUSES, active, exclude_values, incremental_slice,
                                          landed_by, limit_dates)
from silvertide.operators.merge import upsert
from silvertide.plans.storage import Lake, Version, schema_name
from silvertide.specs import TableSpec

log = logging.getLogger(__name__)


def high_water_mark(target: DataFrame, column: str = "_bronze_sync_timestamp",
                    floor: datetime | None = None) -> DataFrame:
    """One-row frame: the greatest stored sync time, or ``floor`` when empty."""
    floor = floor or datetime(2000, 1, 1, tzinfo=timezone.utc)
    return target.agg(F.coalesce(F.max(column), ts_lit(floor)).alias("high_water_mark"))


def collect_mark(target: DataFrame, floor: datetime) -> datetime:
    """The high-water mark as a driver-side value (one scalar), so the slice
    filter is a literal that reaches the Parquet scan."""
    micros = high_water_mark(target, floor=floor).select(F.unix_micros("high_water_mark")).first()[0]
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def stored_mark(lake: Lake, version, floor: datetime) -> datetime:
    """High-water mark of a stored version: measured at write time when
    available, otherwise computed by scanning the table."""
    m = lake.metrics(version)
    if m is None:
        return collect_mark(lake.read_version(version), floor)
    micros = m.get("mark_micros")
    if micros is None:
        return floor
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def _excluded(spec: TableSpec) -> F.Column:
    flag = F.coalesce(F.col(DELETED), F.lit(False))
    if spec.status_col:
        s = F.col(spec.status_col)
        flag = flag | s.isNull() | s.isin(*EXCLUDED_ORDER_STATUSES)
    return flag


def stage_delta(bronze: DataFrame, spec: TableSpec, ctx: RunContext, mark: datetime | None,
                columns: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Rows this run upserts, and (corrected mode) keys it removes."""
    df = bronze if mark is None else incremental_slice(bronze, mark, ctx.as_of, ctx.lookback_days)
    if spec.dev_window_col:
        df = limit_dates(df, spec.dev_window_col, ctx.env, ctx.as_of, ctx.dev_window_days)
    deletes = None
    if ctx.mode == CORRECTED:
        df = latest_per_key(df, spec.keys, ties=spec.ties)
        deletes = df.filter(_excluded(spec)).select(*spec.keys)
        df = df.filter(~_excluded(spec))
    else:
        df = active(df)
        if spec.status_col:
            df = exclude_values(df, spec.status_col)
        df = latest_per_key(df, spec.keys, ties=spec.ties)
    df = normalize_timestamps(df, list(spec.casts))
    business = columns or spec.business_columns
    return with_audit(df, ctx, business), deletes


@dataclass
class StagingResult:
    table: DataFrame
    schema: str
    model: str
    skipped: bool = False


def sync_date(column: str = "_bronze_sync_timestamp") -> Column:
    """Partition of a Silver row: the UTC date it landed in Bronze, computed
    from epoch seconds so it does not depend on the session time zone."""
    days = F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int")
    return F.coalesce(F.date_from_unix_date(days), F.lit("1970-01-01").cast("date")).cast("string")


def touched_partitions(lake: Lake, latest: Version, delta: DataFrame, keys, deletes: DataFrame | None,
                       predicate: Column | None, lookback_start: datetime | None) -> list[str]:
    """Partitions a merge rewrites: those the delta's rows land in, and those
    holding matchable stored rows of a key the delta updates or deletes.

    Found with a semi-join on the keys and sync time only (two columns of the
    stored table, and with a bounded merge only its recent partitions); the
    result is one value per day, collected to plan the partition reads.
    """
    keys = list(keys)
    changed = delta.select(*keys)
    if deletes is not None:
        changed = changed.unionByName(deletes.select(*keys))
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    changed = changed.filter(not_null).distinct()
    parts = lake.partitions(latest)
    if lookback_start is not None:
        parts = [d for d in parts if d >= lookback_start.date().isoformat()]
    stored = lake.read_version(latest, parts).select(*keys, "_bronze_sync_timestamp")
    if predicate is not None:
        stored = stored.filter(predicate)
    hit = stored.join(changed, keys, "left_semi").select(sync_date().alias("d"))
    new = delta.select(sync_date().alias("d"))
    return sorted(r.d for r in hit.union(new).distinct().collect())


def merge_delta(lake: Lake, schema: str, spec: TableSpec, latest: Version | None, delta: DataFrame,
                run_id: str, *, predicate: Column | None = None, lookback_start: datetime | None = None,
                deletes: DataFrame | None = None, comments=None) -> DataFrame:
    """Merge a (staged) delta into the stored table and write the new version.

    A partitioned table rewrites only the touched partitions; other tables
    (and a first partitioned write) are written whole.
    """
    preserve = ["_silver_load_timestamp"]
    if latest is None:
        merged = upsert(None, delta, spec.keys, delete_keys=deletes)
        if spec.partitioned:
            return lake.write_partitions(merged, schema, spec.model, run_id, sync_date(), None, None,
                                         spec.description, comments)
        return lake.write(merged, schema, spec.model, run_id, spec.description, comments)
    if spec.partitioned and latest.partitioned:
        touched = touched_partitions(lake, latest, delta, spec.keys, deletes, predicate, lookback_start)
        target = lake.read_version(latest, touched)
        merged = upsert(target, delta, spec.keys, preserve=preserve, target_predicate=predicate,
                        delete_keys=deletes)
        return lake.write_partitions(merged, schema, spec.model, run_id, sync_date(), touched, latest,
                                     spec.description, comments)
    merged = upsert(lake.read_version(latest), delta, spec.keys, preserve=preserve, target_predicate=predicate,
                    delete_keys=deletes)
    if spec.partitioned:
        return lake.write_partitions(merged, schema, spec.model, run_id, sync_date(), None, None,
                                     spec.description, comments)
    return lake.write(merged, schema, spec.model, run_id, spec.description, comments)


def run_staging(lake: Lake, bronze: DataFrame, spec: TableSpec, ctx: RunContext, *,
                columns: list[str] | None = None, cutoff: bool = True,
                full_refresh: bool = False) -> StagingResult:
    """One staging run: read the stored table, merge this run's delta, write
    a new version. ``cutoff`` limits Bronze to rows landed by the run clock
    (Bronze as it stood then). A rerun of a committed run returns the stored
    table unchanged. A full refresh of an existing staging table is ignored. A
    run is refused if the table holds rows that landed after its clock: it would
    put older rows over them.
    """
    schema = schema_name(ctx.env, spec.silver_schema)
    latest = lake.latest(schema, spec.model)
    if lake.has_run(schema, spec.model, ctx.run_id):
        return StagingResult(lake.read_version(latest), schema, spec.model, skipped=True)
    if full_refresh and latest is not None:
        log.warning("full refresh of %s.%s ignored: staging tables are only merged into", schema, spec.model)
    source = landed_by(bronze, ctx.as_of) if cutoff else bronze
    # A private handle, so concurrent runs sharing a lake keep their own staged files.
    lake = Lake(lake.spark, lake.root)
    mark = None if latest is None else stored_mark(lake, latest, ctx.min_date)
    if cutoff and mark is not None and mark > ctx.as_of:
        raise ValueError(f"run {ctx.run_id} of {spec.model} at {ctx.as_of} lies before a run that has been applied")
    delta, deletes = stage_delta(source, spec, ctx, mark, columns)
    comments = {**described(delta.columns), **AUDIT_COMMENTS}
    predicate = lookback = None
    if latest is not None:
        delta = lake.stage(delta, f"{spec.model}-{ctx.run_id}")
        if deletes is not None:
            deletes = lake.stage(deletes, f"{spec.model}-{ctx.run_id}-deletes")
        if spec.bounded_merge and ctx.mode != CORRECTED:
            predicate = F.col("_bronze_sync_timestamp") >= ts_lit(ctx.lookback_start)
            lookback = ctx.lookback_start
    elif deletes is not None:
        deletes = None
    stored = merge_delta(lake, schema, spec, latest, delta, ctx.run_id, predicate=predicate,
                         lookback_start=lookback, deletes=deletes, comments=comments)
    lake.discard_staged()
    return StagingResult(stored, schema, spec.model)
