"""Staging and merge edge cases, run at day 22 (lookback from day 19)."""

from dataclasses import replace

from pyspark.sql import functions as F

from silvertide.context import CORRECTED, RunContext
from silvertide.operators.filters import incremental_slice, newer_than
from silvertide.operators.merge import upsert
from silvertide.plans.history import run_snapshot
from silvertide.plans.staging import run_staging

from .conftest import TOY, day, rows_df


def row(i, synced, name="x", status="Open", deleted=False, lmd="2024-01-01"):
    return {"ID": i, "NAME": name, "ORDER_STATUS": status, "LAST_MODIFIED_DATE": lmd,
            "_FIVETRAN_SYNCED": synced, "_FIVETRAN_DELETED": deleted}


def test_strict_mark_and_inclusive_lookback(spark):
    df = rows_df(spark, TOY, [row(1, day(10)), row(2, day(11)), row(3, day(18)), row(4, day(19))])
    assert {r.ID for r in newer_than(df, day(10)).collect()} == {2, 3, 4}
    assert {r.ID for r in incremental_slice(df, day(21), day(22), 3).collect()} == {4}


def test_null_flag_kept_and_statuses(spark, lake):
    df = rows_df(spark, TOY, [
        row(1, day(1), deleted=None), row(2, day(1), status="Cancelled"), row(3, day(1), status="Returned"),
        row(4, day(1), status=None), row(5, day(1), status="cancelled"), row(6, day(1), deleted=True)])
    out = run_staging(lake, df, TOY, RunContext(day(22))).table
    got = {r.ID: r._is_deleted for r in out.collect()}
    assert got == {1: None, 5: False}


def test_late_delete_parity_and_corrected(spark, lake):
    df = rows_df(spark, TOY, [row(1, day(1)), row(1, day(21), deleted=True)])
    parity = run_staging(lake, df, TOY, RunContext(day(22))).table
    assert [r._bronze_sync_timestamp.day for r in parity.collect()] == [1]
    corrected = run_staging(lake.__class__(spark, lake.root + "/c"), df, TOY,
                            RunContext(day(22), mode=CORRECTED)).table
    assert corrected.count() == 0


def test_bounded_merge_duplicates_and_key_only(spark, lake):
    spec_bounded = TOY.__class__(**{**TOY.__dict__, "bounded_merge": True})
    first = rows_df(spark, TOY, [row(1, day(1))])
    both = rows_df(spark, TOY, [row(1, day(1)), row(1, day(21), name="y")])
    run_staging(lake, first, spec_bounded, RunContext(day(2), "run-1"))
    out = run_staging(lake, both, spec_bounded, RunContext(day(22), "run-2")).table
    assert sorted(r.NAME for r in out.collect()) == ["x", "y"]
    other = lake.__class__(spark, lake.root + "/k")
    run_staging(other, first, TOY, RunContext(day(2), "run-1"))
    out = run_staging(other, both, TOY, RunContext(day(22), "run-2")).table
    assert [r.NAME for r in out.collect()] == ["y"]


def test_first_load_time_kept_and_update_to_null(spark, lake):
    first = rows_df(spark, TOY, [row(1, day(19), name="x")])
    both = rows_df(spark, TOY, [row(1, day(19), name="x"), row(1, day(21), name=None)])
    run_staging(lake, first, TOY, RunContext(day(20), "run-1"))
    out = run_staging(lake, both, TOY, RunContext(day(22), "run-2")).table.collect()
    assert len(out) == 1
    assert out[0].NAME is None
    assert out[0]._silver_load_timestamp.day == 20
    assert out[0]._dbt_run_id == "run-2"


def test_rerun_of_committed_run_changes_nothing(spark, lake):
    df = rows_df(spark, TOY, [row(1, day(19)), row(2, day(21))])
    run_staging(lake, df, TOY, RunContext(day(20), "run-1"))
    a = run_staging(lake, df, TOY, RunContext(day(22), "run-2"))
    b = run_staging(lake, df, TOY, RunContext(day(22), "run-2"))
    assert b.skipped and sorted(map(tuple, a.table.collect())) == sorted(map(tuple, b.table.collect()))


def test_merge_new_column_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "K bigint, V string")
    delta = spark.createDataFrame([(1, "a2", "new"), (None, "n2", "z")], "K bigint, V string, W string")
    def key(t):
        return [(v is None, str(v)) for v in t]

    out = sorted((tuple(r) for r in upsert(target, delta, ["K"]).collect()), key=key)
    assert out == sorted([(1, "a2", "new"), (None, "n", None), (None, "n2", "z"), (2, "b", None)], key=key)


def test_merge_keeps_dropped_column_on_update(spark):
    target = spark.createDataFrame([(1, "t", "keep")], "K bigint, V string, OLD string")
    delta = spark.createDataFrame([(1, "u"), (2, "v")], "K bigint, V string")
    out = sorted(tuple(r) for r in upsert(target, delta, ["K"]).collect())
    assert out == [(1, "u", "keep"), (2, "v", None)]


def test_dev_window_only_outside_prod(spark, lake):
    df = rows_df(spark, TOY, [row(1, day(1)), row(2, day(1))])
    spec = TOY.__class__(**{**TOY.__dict__, "dev_window_col": "LAST_MODIFIED_DATE"})
    df = df.withColumn("LAST_MODIFIED_DATE", F.when(F.col("ID") == 1, "2023-01-01").otherwise("2024-01-10"))
    dev = run_staging(lake, df, spec, RunContext(day(22), env="dev")).table
    assert [r.ID for r in dev.collect()] == [2]
    assert lake.exists("dev_SILVER_ERP", "stg_toy")
    prod = run_staging(lake, df, spec, RunContext(day(22))).table
    assert prod.count() == 2


def test_rerunning_an_earlier_run_changes_nothing(spark, lake):
    first = rows_df(spark, TOY, [row(1, day(20), name="old")])
    both = rows_df(spark, TOY, [row(1, day(20), name="old"), row(1, day(23), name="new")])
    run_staging(lake, first, TOY, RunContext(day(22), run_id="run:1"))
    run_staging(lake, both, TOY, RunContext(day(24), run_id="run:2"))
    again = run_staging(lake, first, TOY, RunContext(day(22), run_id="run:1"))
    assert again.skipped and [r.NAME for r in again.table.collect()] == ["new"]
    for run, clock, source in (("run:1", 22, first), ("run:2", 24, both), ("run:1", 22, first)):
        history = run_snapshot(lake, source, replace(TOY, model="snp_toy"), RunContext(day(clock), run_id=run))
    assert sorted((r.NAME, r.dbt_is_current) for r in history.collect()) == [("new", True), ("old", False)]
