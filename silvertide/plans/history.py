"""History (type 2) jobs: one snapshot run, or a backfill of a run schedule.

Snapshots read the whole Bronze relation with no casts or filters; soft-
deleted rows become ordinary versions. Personal-data tags of the Bronze
columns are carried onto the written history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silvertide.context import SYNCED, RunContext
from silvertide.descriptions import described
from silvertide.functions.literals import open_end
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.filters import landed_by
from silvertide.operators.governance import carry_tags, tag_pii, with_comments
from silvertide.operators.history import (IGNORE, INVALIDATE, IS_CURRENT, NEW_RECORD, SCD_ID, VALID_TO, backfill_history,
                                          changed_versions, open_versions, replace_versions)
from silvertide.plans.storage import Lake, safe_name, schema_name
from silvertide.specs import TableSpec

# Partition columns of a history: the date a version ends, and the run that opened or closed it.
CLOSED_ON = "_in_closed_on"
RUN = "_in_run"
CHANGES = "changes"
OPEN_DATE = date(9999, 12, 31)

HISTORY_COMMENTS = {
    "dbt_scd_id": "Surrogate key of the version.",
    "dbt_valid_from": "When this version became current.",
    "dbt_valid_to": "End of the version's validity; the far date 9999-12-31 marks an open one.",
    "dbt_is_current": "True for the open version of the key.",
    "dbt_is_deleted": "True for a tombstone of a key missing from the source.",
}


def tagged_source(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Bronze rows with the table's personal-data tags attached."""
    return tag_pii(bronze, spec.pii) if spec.pii else bronze


def run_name(ctx: RunContext) -> str:
    """Name of a snapshot run; names sort by the runs' clocks."""
    return f"{ctx.as_of:%Y%m%dT%H%M%SZ}-{safe_name(ctx.run_id)}"


def closing_date() -> Column:
    """Partition of a version: the UTC date it ends, far ahead while it is open."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(VALID_TO) / 86400).cast("int"))


def extend_history(lake: Lake, schema: str, model: str, changed: DataFrame, run: str) -> DataFrame | None:
    """Add the versions that a run opened or closed; returns the stored history (None if it is empty).

    They are first kept as the run's own partition of ``changes``, then brought into ``rows``, which
    is partitioned by closing date. Both steps may be repeated, so a run that stops in between is
    completed by its repetition or by the next run. Files of versions closed earlier aren't touched.
    """
    lake.put(changed.withColumn(RUN, F.lit(run)), schema, model, RUN, part=CHANGES)
    return settle(lake, schema, model, run)


def unsettled(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Changes that the stored history lacks. It is merged with them, not broadcast: it grows with
    the keys, and its ids take more memory than the size of its files suggests."""
    return changes.join(stored.select(SCD_ID, CLOSED_ON).hint("merge"), [SCD_ID, CLOSED_ON], "left_anti")


def settle(lake: Lake, schema: str, model: str, run: str) -> DataFrame | None:
    """Bring a run's kept changes into the stored history, unless they are there."""
    changes = lake.rows(schema, model, CHANGES)
    if changes is not None:
        changes = changes.filter(F.col(RUN) == run).drop(RUN).withColumn(CLOSED_ON, closing_date())
        dates = [r[0] for r in changes.select(CLOSED_ON).distinct().collect()]
        stored = lake.rows(schema, model)
        if stored is not None:
            touched = stored.filter(F.col(CLOSED_ON).isin(*dates, OPEN_DATE))
            if unsettled(changes, touched).isEmpty():
                return lake.read(schema, model)
            changes = replace_versions(touched, changes)
        lake.put(changes, schema, model, CLOSED_ON)
    return lake.read(schema, model)


def run_snapshot(lake: Lake, bronze: DataFrame, spec: TableSpec, ctx: RunContext, *,
                 updated_at: str = SYNCED, hard_deletes: str = NEW_RECORD, cutoff: bool = True,
                 appended_only: bool = False) -> DataFrame:
    """One snapshot run at ``ctx.as_of``; returns the stored history.

    ``cutoff`` limits the source to rows landed before the run clock (Bronze
    as it stood then). Repeating a run changes nothing. A new run whose clock lies before
    that of an applied one is refused: it would take newer keys for deleted ones. So is the
    repetition, after a later run, of one that found no changes, as it left no trace.

    By default the whole Bronze relation is the source. With
    ``appended_only`` (Bronze only ever gains rows, so no key can vanish)
    only rows newer than the greatest ``updated_at`` of the open versions
    are read: a row at or below that mark was
    already seen by an earlier run and cannot open a version. The result is
    the same; the daily scan shrinks from all of Bronze to one day of it.
    """
    schema = schema_name(ctx.env, spec.silver_schema)
    run = run_name(ctx)
    done = [r for r in lake.partition_values(schema, spec.model, CHANGES) if r[0].isdigit()]
    if run not in done and done and done[-1].split("-")[0] > run.split("-")[0]:
        raise ValueError(f"run {run} of {spec.model} lies before {done[-1]}, which has been applied")
    stored = settle(lake, schema, spec.model, done[-1]) if done else None
    if run in done:
        return stored
    source = tagged_source(bronze, spec)
    if cutoff:
        source = landed_by(source, ctx.as_of, inclusive=False)
    if stored is None:
        changed = open_versions(latest_per_key(source, spec.keys, updated_at), spec.keys, updated_at)
    else:
        opened = _opened(lake, schema, spec.model)
        if appended_only:
            micros = opened.agg(F.max(F.unix_micros(updated_at))).first()[0]
            if micros is not None:
                source = source.filter(F.col(updated_at) > F.timestamp_micros(F.lit(micros)))
            hard_deletes = IGNORE
        elif hard_deletes == INVALIDATE and source.isEmpty():
            raise ValueError(f"the source of {spec.model} is empty: every version would end")
        changed = changed_versions(opened, source, spec.keys, updated_at, ctx.as_of, hard_deletes)
    changed = _described(carry_tags(source, changed), source, spec)
    return _or_empty(extend_history(lake, schema, spec.model, changed, run), changed)


def extend_with_batch(lake: Lake, schema: str, batch: DataFrame, spec: TableSpec, updated_at: str, run: str) -> None:
    """Add the versions that a stream's micro-batch opens or closes, once."""
    done = lake.partition_values(schema, spec.model, CHANGES)
    if run in done:
        settle(lake, schema, spec.model, run)
        return
    source = tagged_source(batch, spec)
    if lake.partition_values(schema, spec.model):
        changed = changed_versions(_opened(lake, schema, spec.model), source, spec.keys, updated_at, None, IGNORE)
    else:
        changed = open_versions(latest_per_key(source, spec.keys, updated_at), spec.keys, updated_at)
    extend_history(lake, schema, spec.model, _described(carry_tags(source, changed), source, spec), run)


def _opened(lake: Lake, schema: str, model: str) -> DataFrame:
    """The open versions of a stored history."""
    return lake.rows(schema, model).filter(F.col(CLOSED_ON) == F.lit(OPEN_DATE)).drop(CLOSED_ON)


def backfill_snapshots(lake: Lake, bronze: DataFrame, spec: TableSpec, run_times: Sequence[datetime],
                       ctx: RunContext, *, updated_at: str = SYNCED) -> DataFrame:
    """The history that snapshot runs at ``run_times`` (each over the rows landed before it)
    build, computed in one pass. It is stored as those runs store it: a partition of changes
    per run, and versions by closing date."""
    schema = schema_name(ctx.env, spec.silver_schema)
    runs = {t: run_name(ctx.with_(as_of=t)) for t in run_times}
    if runs[max(runs)] in lake.partition_values(schema, spec.model, CHANGES):
        return lake.read(schema, spec.model)
    source = tagged_source(bronze, spec)
    built = backfill_history(source, spec.keys, updated_at, run_times, runs=True)
    versions = built.drop("opened_by", "closed_by")
    history = _described(carry_tags(source, versions), source, spec)
    lake.put(history.withColumn(CLOSED_ON, closing_date()), schema, spec.model, CLOSED_ON)

    def by_run(time: str, **fields: Column) -> DataFrame:
        name = F.concat(F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyyMMdd'T'HHmmss'Z'"), F.lit(f"-{safe_name(ctx.run_id)}"))
        return built.filter(F.col(time).isNotNull()).withColumns({**fields, RUN: name}).drop("opened_by", "closed_by")

    opened = by_run("opened_by", **{VALID_TO: open_end(), IS_CURRENT: F.lit(True)})
    lake.put(carry_tags(source, opened.unionByName(by_run("closed_by"))), schema, spec.model, RUN, part=CHANGES)
    return _or_empty(lake.read(schema, spec.model), history)


def _described(history: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    return with_comments(history, {**described(source.columns), **HISTORY_COMMENTS}, spec.description)


def _or_empty(stored: DataFrame | None, like: DataFrame) -> DataFrame:
    return like.limit(0) if stored is None else stored
