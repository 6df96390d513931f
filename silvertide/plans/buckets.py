"""Tables stored in buckets of their key, for merges and checks by that key.

Spark finds the rows of a key in one known bucket, so a join by the key reads the
stored table where it lies and exchanges the other side alone. That pays off where
changes are too many to broadcast, again and again into the same large table; a
single join costs less without buckets. All tables that are to be joined in place need
the same number of buckets, which stays fixed for as long as a table lives.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silvertide.operators.merge import upsert


def store(frame: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Writes a new table to the folder ``path``, which must not exist or be empty, and returns it as stored."""
    return _write(frame.repartition(buckets, *keys), path, keys, buckets)


def read(spark: SparkSession, path: str, keys: Sequence[str], buckets: int, schema: StructType | None = None) -> DataFrame:
    """The table stored in ``path`` with these keys and buckets, also by another session.
    Without a ``schema`` it is taken from the files, of which an empty table has none.

    Only Spark's catalog can tell a reader about buckets, so the folder is entered there
    for the moment of reading; leaving the catalog keeps its files.
    """
    name = f"bucketed_{uuid4().hex}"
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema or spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(map(_quoted, keys))}) "
              f"INTO {buckets} BUCKETS LOCATION '{_escaped(path)}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def merge_into(stored: DataFrame, changes: DataFrame, path: str, keys: Sequence[str], buckets: int,
               preserve: Sequence[str] = ()) -> DataFrame:
    """Writes ``stored`` with ``changes`` merged in (see ``upsert``) to the new folder ``path``.

    Each task writes to the bucket that it read, so stored rows never leave theirs;
    only the changes are exchanged.
    """
    return _write(upsert(stored, changes.repartition(buckets, *keys), keys, preserve), path, keys, buckets)


def _write(frame: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    spark, name = frame.sparkSession, f"bucketed_{uuid4().hex}"
    frame.write.format("parquet").bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    return read(spark, path, keys, buckets, frame.schema)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _escaped(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")
