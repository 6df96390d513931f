"""Row filters of the incremental slice.

All filters compare against literals so Catalyst pushes them into the
Parquet scan (visible as ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.context import DELETED, SYNCED
from silvertide.functions.literals import ntz_lit, ts_lit
from silvertide.functions.timestamps import parse_text_timestamp

# Order statuses that staging drops (compared exactly, case and blanks count).
EXCLUDED_ORDER_STATUSES = ("Cancelled", "Returned")


def landed_by(df: DataFrame, as_of: datetime, synced: str = SYNCED, inclusive: bool = True) -> DataFrame:
    """Bronze as it stood at ``as_of``: rows synced up to (or strictly before) it."""
    c = F.col(synced)
    return df.filter(c <= ts_lit(as_of) if inclusive else c < ts_lit(as_of))


def newer_than(df: DataFrame, mark: datetime, synced: str = SYNCED) -> DataFrame:
    """Rows synced strictly after the high-water mark."""
    return df.filter(F.col(synced) > ts_lit(mark))


def incremental_slice(df: DataFrame, mark: datetime, as_of: datetime, lookback_days: int = 3,
                      synced: str = SYNCED) -> DataFrame:
    """Rows after the mark, or synced within the lookback before the run clock.

    The lookback counts from the clock, not from the mark, and its bound is
    inclusive. There is no upper bound.
    """
    c = F.col(synced)
    return df.filter((c > ts_lit(mark)) | (c >= ts_lit(as_of - timedelta(days=lookback_days))))


def active(df: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Rows not flagged deleted; a NULL flag counts as not deleted."""
    return df.filter(F.col(deleted).isNull() | ~F.col(deleted))


def exclude_values(df: DataFrame, column: str, values: Iterable[str] = EXCLUDED_ORDER_STATUSES) -> DataFrame:
    """Drop rows whose value is in ``values`` (exact text) or NULL."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values))


def limit_dates(df: DataFrame, column: str, env: str, as_of: datetime, days: int = 90) -> DataFrame:
    """Outside prod keep rows dated on or after the run date minus ``days``.

    The column is parsed as a text date first (unparseable or NULL drops);
    in prod the frame is returned unchanged.
    """
    if env.lower() == "prod":
        return df
    start = as_of.date() - timedelta(days=days)
    dtype = df.schema[column].dataType.simpleString()
    parsed = parse_text_timestamp(F.col(column)) if dtype == "string" else F.col(column).cast("timestamp_ntz")
    return df.filter(parsed >= ntz_lit(start))
