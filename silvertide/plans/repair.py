"""Comparing incremental Silver tables with what the source holds now, and mending them.

Incremental runs drift from the source: a key deleted after it was loaded stays, a late
version is stored beside an older one that a bounded merge could not see, rows without a key
pile up. A repair finds such keys from keys and sync times alone and replaces their rows;
only the partitions that hold them are written again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from silvertide.context import CORRECTED, RunContext
from silvertide.descriptions import described
from silvertide.operators.audit import AUDIT_COMMENTS
from silvertide.plans.checks import AUDIT_SCHEMA
from silvertide.plans.refresh import short_name
from silvertide.plans.staging import stage_delta, sync_date
from silvertide.plans.storage import Lake, run_concurrently, schema_name
from silvertide.specs import TableSpec

SYNC, FIRST_LOAD = "_bronze_sync_timestamp", "_silver_load_timestamp"
DISAGREEMENTS = "silver_disagreements"


def wanted_rows(bronze: DataFrame, spec: TableSpec, ctx: RunContext) -> DataFrame:
    """What the table should hold: the latest landed row of each key (rows without a key
    count as one key), unless it is deleted or its status is excluded."""
    return stage_delta(bronze, spec, ctx.with_(mode=CORRECTED), None)[0]


def differing_keys(stored: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose stored rows aren't exactly the wanted one: stored_rows, wanted_rows and
    first_load, when the key was first loaded. A key with one outdated row differs as well."""
    side = lambda rows, held, due: rows.select(*keys, SYNC, FIRST_LOAD, F.lit(held).alias("held"), F.lit(due).alias("due"))
    newest = lambda flag: F.max(F.when(F.col(flag) == 1, F.col(SYNC)))
    return side(stored, 1, 0).union(side(wanted, 0, 1)).groupBy(*keys).agg(
        F.sum("held").alias("stored_rows"), F.sum("due").cast("int").alias("wanted_rows"),
        F.min(F.when(F.col("held") == 1, F.col(FIRST_LOAD))).alias("first_load"),
        newest("held").alias("held_sync"), newest("due").alias("due_sync"),
    ).filter((F.col("stored_rows") != F.col("wanted_rows")) | ~F.col("held_sync").eqNullSafe(F.col("due_sync"))).drop("held_sync", "due_sync")


def _matching(rows: DataFrame, differing: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on the keys, where a missing key equals a missing key."""
    other = differing.select(*[F.col(k).alias(f"_key_{k}") for k in keys], "first_load")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return rows.join(other, same, how)


def mend(lake: Lake, bronze: DataFrame, spec: TableSpec, differing: DataFrame, ctx: RunContext) -> None:
    """Replace the stored rows of differing keys by the wanted ones. Keys that were stored
    before keep their first load time; all other rows stay as they are."""
    schema = schema_name(ctx.env, spec.silver_schema)
    latest = lake.latest(schema, spec.model)
    stored = lake.read_version(latest)
    fresh = wanted_rows(_matching(bronze, differing, spec.keys, "left_semi"), spec, ctx)
    due = lake.stage(_matching(fresh, differing, spec.keys, "inner").withColumn(
        FIRST_LOAD, F.coalesce("first_load", FIRST_LOAD)).select(*stored.columns), f"{spec.model}-due")
    comments = {**described(stored.columns), **AUDIT_COMMENTS}
    if not latest.partitioned:
        kept = _matching(stored, differing, spec.keys, "left_anti")
        lake.write(kept.unionByName(due), schema, spec.model, ctx.run_id, spec.description, comments)
        return
    old = _matching(stored.select(*spec.keys, SYNC), differing, spec.keys, "left_semi")
    dates = [r[0] for r in old.select(sync_date()).union(due.select(sync_date())).distinct().collect()]  # one value a day
    kept = _matching(lake.read_version(latest, dates), differing, spec.keys, "left_anti")
    lake.write_partitions(kept.unionByName(due), schema, spec.model, ctx.run_id, sync_date(), dates, latest, spec.description, comments)


def repair(lake: Lake, bronze: Mapping[str, DataFrame], tables: Sequence[TableSpec], ctx: RunContext) -> DataFrame:
    """Compare each stored table with its landed rows, store the keys whose number of rows
    is wrong, mend the tables that differ, and return the stored list: table_name, record_key
    (the parts of a key joined by ``|``), stored_rows, wanted_rows.

    The list is stored before anything is mended. Repairing again finds nothing.
    """
    def compare(spec: TableSpec) -> DataFrame:
        stored = lake.read(schema_name(ctx.env, spec.silver_schema), spec.model)
        return lake.stage(differing_keys(stored, wanted_rows(bronze[spec.name], spec, ctx), spec.keys), f"{spec.model}-differing")

    def listed(spec: TableSpec) -> DataFrame:
        parts = [part for k in spec.keys for part in (F.lit("|"), F.col(k).cast("string"))][1:]
        return differing[spec.name].filter("stored_rows != wanted_rows").select(
            F.lit(short_name(spec)).alias("table_name"), F.concat(*parts).alias("record_key"), "stored_rows", "wanted_rows")

    differing = run_concurrently({s.name: (lambda s=s: compare(s)) for s in tables})
    found = lake.write(reduce(DataFrame.union, map(listed, tables)), AUDIT_SCHEMA, DISAGREEMENTS, ctx.run_id)
    run_concurrently({s.name: (lambda s=s: mend(lake, bronze[s.name], s, differing[s.name], ctx))
                      for s in tables if not differing[s.name].isEmpty()})
    lake.discard_staged()
    return found
