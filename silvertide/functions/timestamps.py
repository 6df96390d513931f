"""Parsing of landed text dates into zone-less timestamps.

Landed text dates are ISO dates, optionally followed by ' ' or 'T' and a
time with an optional fraction, and sometimes an offset suffix such as
'+05:30'. The offset is dropped and the wall time kept. Anything else
(empty, 'n/a', '31/05/2024', impossible calendar dates) becomes NULL and the
row is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ISO date, optional time and fraction (group 1), optional offset suffix.
ISO_TEXT_DATE = r"\A(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}:?\d{2})?\z"


def parse_text_timestamp(c: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Text to TIMESTAMP_NTZ; NULL for text that is not an ISO date or date-time.

    The shape is checked with a regular expression, because a plain cast also
    accepts forms such as a bare year; the cast then rejects impossible dates
    such as February 30. ``fallback_formats`` (Spark datetime patterns
    without an offset, e.g. 'dd/MM/yyyy') are tried in order for text that is
    not ISO.
    """
    c = F.col(c) if isinstance(c, str) else c
    # One regex pass: the group is empty exactly when the text does not match.
    core = F.regexp_extract(c, ISO_TEXT_DATE, 1)
    iso = F.when(core != F.lit(""), core.try_cast("timestamp_ntz"))
    if not fallback_formats:
        return iso
    others = [F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in fallback_formats]
    return F.coalesce(iso, *others)


def to_timestamp_ntz(df: DataFrame, name: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Column ``name`` of ``df`` as TIMESTAMP_NTZ, whatever its landed type."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return parse_text_timestamp(F.col(name), fallback_formats)
    return F.col(name).try_cast("timestamp_ntz")


def normalize_timestamps(df: DataFrame, columns: list[str],
                         fallback_formats: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Convert ``columns`` to TIMESTAMP_NTZ in place; other columns untouched.

    ``fallback_formats`` maps a column to extra text formats accepted for it.
    """
    fallback_formats = {k.upper(): v for k, v in (fallback_formats or {}).items()}
    present = {f.name.upper(): f.name for f in df.schema.fields}
    updates = {}
    for name in columns:
        actual = present.get(name.upper())
        if actual is not None:
            updates[actual] = to_timestamp_ntz(df, actual, fallback_formats.get(name.upper(), ()))
    return df.withColumns(updates) if updates else df
