"""Post-load verification and source freshness of landed tables.

Both are one aggregation per table (count and max sync time), unioned into a
small report; no table is scanned twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.functions.literals import ts_lit


class EmptyTableError(RuntimeError):
    """Raised when a landed table holds no rows after a load."""


def load_summary(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """table_name, row_count (all rows, copies and deleted included), last_synced."""
    parts = [df.agg(F.count("*").alias("row_count"), F.max(col).alias("last_synced"))
             .select(F.lit(name).alias("table_name"), "row_count", "last_synced")
             for name, (df, col) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def require_loaded(summary: DataFrame) -> DataFrame:
    """Raise when any table is empty; return the summary.

    The summary (one row per table) is computed once: the checked rows are
    returned, so the tables are not scanned again.
    """
    rows = summary.collect()
    empty = [r.table_name for r in rows if r.row_count == 0]
    if empty:
        raise EmptyTableError(f"empty landed tables: {empty}")
    return summary.sparkSession.createDataFrame(rows, summary.schema)


# Freshness thresholds per source system: (warn after, error after).
FRESHNESS = {
    "erp": (timedelta(minutes=60), timedelta(hours=4)),
    "crm": (timedelta(minutes=60), timedelta(hours=4)),
    "marketing": (timedelta(hours=26), timedelta(hours=48)),
}


def freshness(tables: Mapping[str, tuple[DataFrame, str, str]], as_of: datetime) -> DataFrame:
    """Per table: max_synced, age_seconds (whole seconds) and status, the worst
    threshold exceeded ('pass', 'warn', 'error'); an empty table is 'error'.

    ``tables`` maps name -> (frame, sync column, source system).
    """
    now = ts_lit(as_of)
    parts = []
    for name, (df, col, system) in tables.items():
        warn, error = FRESHNESS[system]
        m = df.agg(F.max(col).alias("max_synced"))
        age_us = F.unix_micros(now) - F.unix_micros(F.col("max_synced"))
        status = (F.when(F.col("max_synced").isNull(), F.lit("error"))
                  .when(age_us > int(error.total_seconds() * 1_000_000), F.lit("error"))
                  .when(age_us > int(warn.total_seconds() * 1_000_000), F.lit("warn"))
                  .otherwise(F.lit("pass")))
        parts.append(m.select(F.lit(name).alias("table_name"), "max_synced",
                              F.floor(age_us / 1_000_000).cast("bigint").alias("age_seconds"),
                              status.alias("status")))
    return reduce(DataFrame.unionByName, parts)
