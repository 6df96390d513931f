"""Zone-explicit literals.

Literals are built from text with an explicit offset (or none, for zone-less
values) so a plan does not depend on the session time zone or on the Python
process's local zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from silvertide.context import as_utc

OPEN_END_TEXT = "9999-12-31 00:00:00"


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP (instant) literal for an aware or UTC-naive datetime."""
    text = as_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.lit(text).cast("timestamp")


def ntz_lit(value: datetime | date) -> Column:
    """A TIMESTAMP_NTZ (wall clock) literal."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def open_end() -> Column:
    """End of an open history interval: 9999-12-31 00:00:00 UTC."""
    return F.lit(OPEN_END_TEXT + "+00:00").cast("timestamp")
