"""Scans of landed Bronze tables under a configurable root.

A landed table is read with its declared schema (never an inferred one), so
a drifting or malformed file fails loudly instead of silently changing
types. Column names resolve case-insensitively, as in the source systems.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silvertide.specs import TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a landed table with its declared schema; optionally only ``columns``."""
    df = spark.read.schema(spec.schema).parquet(table_path(root, spec.name))
    if columns is not None:
        df = select_columns(df, columns)
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select by name, case-insensitively, keeping the table's spelling."""
    by_upper = {c.upper(): c for c in df.columns}
    missing = [c for c in columns if c.upper() not in by_upper]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.select(*[F.col(by_upper[c.upper()]) for c in columns])


def stream_landed(spark: SparkSession, root: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """Landed rows of one table as a stream, with the declared schema.

    A table is a folder, whose new files are picked up in landing order, or a
    single file; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, spec.name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream cannot be given a single file: it reads the folder around it.
    return reader.option("pathGlobFilter", f"{spec.name}.parquet").parquet(root)


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()
