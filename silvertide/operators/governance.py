"""Personal-data tags and masked reads.

Tags live in column metadata (``pii_type``), which Parquet stores with the
schema, so they survive writes and reads. They are lost through expressions
and from the right side of a union, so jobs re-apply them after each write
(``carry_tags``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from silvertide.functions.masking import is_privileged, mask_date, mask_string, privileged_role
from silvertide.specs import PII_CLASSES

PII_KEY = "pii_type"
GOLD = "gold"


def tag_pii(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach a personal-data class to columns; unknown classes are rejected."""
    for column, cls in tags.items():
        if cls not in PII_CLASSES:
            raise ValueError(f"{cls!r} is not an allowed personal-data class for {column}")
    out = df
    for column, cls in tags.items():
        meta = dict(out.schema[column].metadata)
        meta[PII_KEY] = cls
        out = out.withMetadata(column, meta)
    return out


def pii_tags(df: DataFrame) -> dict[str, str]:
    """Column -> class, read from the schema."""
    return {f.name: f.metadata[PII_KEY] for f in df.schema.fields if PII_KEY in f.metadata}


def carry_tags(source: DataFrame, out: DataFrame) -> DataFrame:
    """Re-apply the source's tags to same-named columns of ``out``."""
    present = set(out.columns)
    return tag_pii(out, {c: t for c, t in pii_tags(source).items() if c in present})


def with_comments(df: DataFrame, comments: Mapping[str, str], description: str | None = None) -> DataFrame:
    """Store column descriptions in metadata (``comment``); the table's own is kept with the first column."""
    out = df
    if description and df.columns:
        first = df.columns[0]
        out = df.withMetadata(first, {**df.schema[first].metadata, "table_comment": description})
    for column, text in comments.items():
        if column in out.columns:
            meta = dict(out.schema[column].metadata)
            meta["comment"] = text
            out = out.withMetadata(column, meta)
    return out


def pii_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row per tagged column: table_name, column_name, pii_type,
    non_null_count, computed in a single scan."""
    tags = pii_tags(df)
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in tags])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(t).alias("pii_type"), F.col(c).cast("bigint").alias("non_null_count"))
            for c, t in tags.items()]
    return counts.select(F.inline(F.array(*rows)))


def column_dictionary(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of a stored table: its place, type, personal-data class and
    description, all read from the stored schema, and how many rows lack a value."""
    nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in df.schema.fields])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(f.metadata.get(PII_KEY)).cast("string").alias("pii_type"),
                     F.lit(f.metadata.get("comment")).cast("string").alias("description"), F.col(f.name).alias("null_count"))
            for i, f in enumerate(df.schema.fields, 1)]
    return nulls.select(F.inline(F.array(*rows)))


def tag_listing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Tagged columns of several tables as (table_name, column_name, pii_type),
    read from the stored schemas (so an empty table still lists its tags)."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, c, t) for name, df in tables.items() for c, t in pii_tags(df).items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, pii_type string")


def _masked_column(df: DataFrame, column: str, visible):
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return mask_string(F.col(column), visible)
    if isinstance(dtype, DateType):
        return mask_date(F.col(column), visible)
    raise TypeError(f"tagged column {column} has type {dtype.simpleString()}, which cannot be masked")


def masked(df: DataFrame, roles: Iterable[str] | str, layer: str = GOLD) -> DataFrame:
    """Read of ``df`` as seen by a reader with ``roles`` in ``layer``.

    Only Gold reads are masked, and only for readers without a privileged
    role: tagged text becomes the mask text (NULL too), tagged dates keep
    their year. A tagged column of any other type raises.
    """
    tags = pii_tags(df)
    updates = {c: _masked_column(df, c, False) for c in tags}
    if layer.lower() != GOLD or is_privileged(roles):
        return df
    return df.withColumns(updates)


def masked_for_roles(df: DataFrame, roles: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Each row once per role, with ``columns`` masked for unprivileged roles.

    The roles are generated per row (``explode``), so the table is scanned
    once however many roles are listed.
    """
    roles = list(roles)
    out = df.withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
    visible = privileged_role(F.col("role"))
    return out.withColumns({c: _masked_column(df, c, visible) for c in columns})
