"""Versioned storage: uncommitted versions are invisible; runs resume."""

import os

from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import RunContext, utc
from silvertide.sources.bronze import read_landed


def test_uncommitted_version_is_ignored(spark, lake):
    first = lake.write(spark.range(3).select(F.col("id").alias("K")), "S", "t", "run-1")
    # A write that stopped before its commit: files but no _SUCCESS marker.
    partial = f"{lake.table_dir('S', 't')}/v000002_run-2"
    spark.range(10).select(F.col("id").alias("K")).write.parquet(partial)
    os.remove(partial.replace("file:", "") + "/_SUCCESS")
    assert [v.run_id for v in lake.versions("S", "t")] == ["run-1"]
    assert lake.read("S", "t").count() == first.count() == 3
    redo = lake.write(spark.range(5).select(F.col("id").alias("K")), "S", "t", "run-2")
    assert lake.read("S", "t").count() == redo.count() == 5
    assert lake.metrics(lake.latest("S", "t"))["rows"] == 5


def test_merge_rewrites_only_touched_partitions(spark, sf_small, lake):
    from silvertide.plans.staging import run_staging

    spec = specs.INTERACTIONS
    bronze = read_landed(spark, sf_small, spec)
    run_staging(lake, bronze, spec, RunContext(utc(2024, 6, 29), "run-1"))
    out = run_staging(lake, bronze, spec, RunContext(utc(2024, 7, 1), "run-2")).table
    first, second = lake.versions(spec.silver_schema, spec.model)
    assert first.partitioned and second.partitioned
    all_parts = lake.partitions(second)
    written = [d for d, e in lake.manifest(second)["partitions"].items() if e["dir"].startswith(second.path)]
    assert 0 < len(written) < len(all_parts)
    assert min(written) >= "2024-06-26"
    assert out.count() == lake.metrics(second)["rows"]


def test_partial_write_refuses_unplanned_partitions(spark, lake):
    import pytest

    df = spark.createDataFrame([(1, "2024-06-01"), (2, "2024-06-02")], "K bigint, D string")
    first = lake.write_partitions(df, "S", "p", "r1", F.col("D"), None, None)
    assert first.count() == 2
    base = lake.latest("S", "p")
    with pytest.raises(ValueError):
        lake.write_partitions(df, "S", "p", "r2", F.col("D"), ["2024-06-01"], base)
    assert [v.run_id for v in lake.versions("S", "p")] == ["r1"]
    lake.write_partitions(df.filter("K = 1"), "S", "p", "r3", F.col("D"), ["2024-06-01"], base)
    assert sorted(r.K for r in lake.read("S", "p").collect()) == [1, 2]
