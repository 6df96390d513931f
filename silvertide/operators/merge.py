"""Keyed upsert of a delta into a target table, without MERGE support.

The target is never rewritten in place: the merged frame is written as a new
table version by the caller. The plan never shuffles the target when the
delta is small: the target is split with a left-anti join against the delta
keys (a broadcast hash join when the delta is below Spark's checked broadcast
threshold) and only target rows that match a delta key are joined to the
delta. Sides are chosen by presence markers, never ``coalesce(new, old)``,
so an update to NULL is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCHED = "_merge_matched"


def split_by_keys(stored: DataFrame, changed: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key (NULL-safe) occurs in ``changed``, and the rest.

    Only the first part needs to meet the changes; the rest passes through
    without a shuffle when the changed keys are small enough to broadcast.
    """
    keys = list(keys)
    ck = changed.select(*[F.col(k).alias(f"_ck_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(ck[f"_ck_{k}"])
        cond = c if cond is None else cond & c
    return stored.join(ck, cond, "left_semi"), stored.join(ck, cond, "left_anti")


def align_columns(target: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Append delta columns the target lacks (typed NULLs, no backfill) and
    keep target columns the delta dropped. Returns the widened target, the
    delta with the dropped columns as NULLs, and the final column order."""
    t_names = target.columns
    t_upper = {c.upper() for c in t_names}
    d_types = {f.name: f.dataType for f in delta.schema.fields}
    new_cols = [c for c in delta.columns if c.upper() not in t_upper]
    for c in new_cols:
        target = target.withColumn(c, F.lit(None).cast(d_types[c]))
    order = t_names + new_cols
    d_upper = {c.upper() for c in delta.columns}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    dropped = [c for c in t_names if c.upper() not in d_upper]
    for c in dropped:
        delta = delta.withColumn(c, F.lit(None).cast(t_types[c]))
    return target.select(*order), delta.select(*order), dropped


def upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str],
           preserve: Sequence[str] = (), target_predicate: Column | None = None,
           delete_keys: DataFrame | None = None) -> DataFrame:
    """Update target rows whose key equals a delta key, insert the other delta
    rows, keep every other target row.

    preserve          columns kept from the matched target row (e.g. first-load time)
    target_predicate  only target rows where it holds can match; a delta row
                      whose key exists only in other target rows is inserted
                      as another row
    delete_keys       keys removed from the target (and not inserted)

    NULL keys never match. Columns new in the delta are appended; columns the
    delta lacks keep their stored value on update and are NULL on insert.
    """
    keys = list(keys)
    if target is None:
        out = delta
        if delete_keys is not None:
            out = out.join(delete_keys.select(*keys), keys, "left_anti")
        return out
    target, delta, dropped = align_columns(target, delta)
    order = target.columns
    if target_predicate is not None:
        # Written without coalesce so both halves push into the scan.
        matchable = target.filter(target_predicate)
        fixed = target.filter(target_predicate.isNull() | ~target_predicate)
    else:
        matchable, fixed = target, None

    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    delta_keys = delta.select(*keys).filter(not_null)
    if delete_keys is not None:
        delta_keys = delta_keys.unionByName(delete_keys.select(*keys).filter(not_null))
    delta_keys = delta_keys.distinct()

    kept = matchable.join(delta_keys, keys, "left_anti")
    carried = [c for c in order if c in set(preserve) | set(dropped)]
    matched = (matchable.join(delta_keys, keys, "left_semi")
               .select(*keys, *carried, F.lit(True).alias(_MATCHED)))
    if delete_keys is not None:
        delta = delta.join(delete_keys.select(*keys).filter(not_null), keys, "left_anti")
    renamed = matched.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in carried], _MATCHED)
    joined = delta.join(renamed, keys, "left")
    hit = F.coalesce(F.col(_MATCHED), F.lit(False))
    upserted = joined.select(*[
        F.when(hit, F.col(f"_t_{c}")).otherwise(F.col(c)).alias(c) if c in carried else F.col(c)
        for c in order
    ])
    out = kept.unionByName(upserted)
    if fixed is not None:
        out = out.unionByName(fixed)
    return out
