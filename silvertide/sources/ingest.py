"""Landing source tables into Bronze.

* ``read_operational`` reads a source table in parallel, by ranges of a column.
* ``initial_load`` stamps a full copy with the load time and an undeleted flag.
* ``ingest`` loads only allow-listed tables, matched case-insensitively.
* ``absorb_drift`` widens Bronze with new source columns (NULL in older rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silvertide.context import DELETED, SYNCED
from silvertide.functions.literals import ts_lit
from silvertide.plans.storage import BATCH

ALLOW_ALL = "ALLOW_ALL"
ALLOW_COLUMNS = "ALLOW_COLUMNS"


def read_operational(spark: SparkSession, table: str, *, jdbc_url: str | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int = 8,
                     properties: Mapping[str, str] | None = None, schema: StructType | str | None = None,
                     file_format: str = "parquet") -> DataFrame:
    """Parallel read of an operational table: by ranges of ``partition_column`` if it is
    given, from a database (with its bounds) or from files."""
    if jdbc_url is not None:
        if partition_column is None:
            return spark.read.jdbc(jdbc_url, table, properties=dict(properties or {}))
        return spark.read.jdbc(jdbc_url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=dict(properties or {}))
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    source = reader.load(table)
    return source if partition_column is None else read_ranges(source, partition_column, num_partitions)


def read_ranges(source: DataFrame, column: str, ranges: int) -> DataFrame:
    """``source`` as the union of one filtered scan per range of ``column``.

    Bounds are quantiles, so ranges hold like numbers of rows; a value that many rows share
    stays in one range. Each filter reaches the scan, where it skips files and row groups.
    """
    bounds = source.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    bounds = sorted(set(bounds or []))
    c = F.col(column)
    if not bounds:
        return source
    filters = [c.isNull() | (c <= bounds[0]), *[(c > low) & (c <= high) for low, high in zip(bounds, bounds[1:])], c > bounds[-1]]
    return reduce(DataFrame.union, [source.filter(f) for f in filters])


def initial_load(source: DataFrame, as_of: datetime) -> DataFrame:
    """Full historical copy stamped as landed at ``as_of``, not deleted."""
    return source.withColumns({SYNCED: ts_lit(as_of), DELETED: F.lit(False)})


def match_allow_list(available: Sequence[tuple[str, str]], allow: Sequence[str],
                     policy: str = ALLOW_COLUMNS) -> list[tuple[str, str]]:
    """Tables to load. Entries are 'schema.table', compared ignoring case but
    not blanks. ``ALLOW_ALL`` loads every available table, new ones included."""
    if policy == ALLOW_ALL:
        return list(available)
    if policy != ALLOW_COLUMNS:
        raise ValueError(f"unknown policy {policy!r}")
    wanted = set()
    for entry in allow:
        schema, _, table = entry.partition(".")
        wanted.add((schema.lower(), table.lower()))
    return [(s, t) for s, t in available if (s.lower(), t.lower()) in wanted]


def ingest(sources: Mapping[tuple[str, str], DataFrame], allow: Sequence[str], as_of: datetime,
           write, policy: str = ALLOW_COLUMNS) -> DataFrame:
    """Load allow-listed tables and count the rows loaded per table.

    ``write(schema, table, df) -> DataFrame`` stores one Bronze table and
    returns it as stored. The result has one row per loaded table:
    schema_name, table_name (lower case), rows_loaded.
    """
    chosen = match_allow_list(list(sources), allow, policy)
    if not chosen:
        return SparkSession.active().createDataFrame([], "schema_name string, table_name string, rows_loaded bigint")
    counts = []
    for schema, table in chosen:
        stored = write(schema.lower(), table.lower(), initial_load(sources[(schema, table)], as_of))
        counts.append(stored.agg(F.count("*").alias("rows_loaded")).select(
            F.lit(schema.lower()).alias("schema_name"), F.lit(table.lower()).alias("table_name"), "rows_loaded"))
    return reduce(DataFrame.unionByName, counts)


def absorb_drift(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Bronze widened by the batch's new columns: older rows get NULLs.

    Columns keep the batch's (newest) order, then columns only Bronze has.
    """
    merged = bronze.unionByName(batch, allowMissingColumns=True)
    order = batch.columns + [c for c in bronze.columns if c not in set(batch.columns)]
    return merged.select(*order)


def append_with_drift(lake, schema: str, table: str, batch: DataFrame, name: str) -> DataFrame:
    """Land ``batch`` under its name into an append-only Bronze table, which gains the
    batch's new columns; landing it again changes nothing. Returns the table as later reads see it."""
    lake.put(batch.withColumn(BATCH, F.lit(name)), schema, table, BATCH)
    return lake.read(schema, table)
