"""Audit columns appended to every Silver staging row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.context import DELETED, SYNCED, RunContext
from silvertide.functions.literals import ts_lit

AUDIT_COLUMNS = ("_bronze_sync_timestamp", "_silver_load_timestamp", "_dbt_run_id", "_is_deleted")

AUDIT_COMMENTS = {
    "_bronze_sync_timestamp": "When the row landed in Bronze.",
    "_silver_load_timestamp": "When the key was first loaded into Silver; not changed by updates.",
    "_dbt_run_id": "Run that last wrote the row.",
    "_is_deleted": "Delete flag as landed; NULL kept.",
}


def with_audit(df: DataFrame, ctx: RunContext, business_columns: Sequence[str] | None = None,
               synced: str = SYNCED, deleted: str = DELETED) -> DataFrame:
    """Business columns, then sync time, load time, run id and delete flag."""
    if business_columns is None:
        business_columns = [c for c in df.columns if c not in (synced, deleted)]
    return df.select(
        *[F.col(c) for c in business_columns],
        F.col(synced).alias("_bronze_sync_timestamp"),
        ts_lit(ctx.as_of).alias("_silver_load_timestamp"),
        F.lit(ctx.run_id).alias("_dbt_run_id"),
        F.col(deleted).cast("boolean").alias("_is_deleted"),
    )
