"""History (type 2) rules, and backfills equal to run-by-run snapshots."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import RunContext
from silvertide.functions.literals import OPEN_END_TEXT
from silvertide.operators.history import (INVALIDATE, NEW_RECORD, backfill_extract_history, backfill_history,
                                          snapshot)
from silvertide.plans import history as history_plans
from silvertide.plans.history import CLOSED_ON, backfill_snapshots, run_snapshot, settle, unsettled
from silvertide.sources.bronze import read_landed
from silvertide.specs import TableSpec

from .conftest import day

SCHEMA = "K bigint, V string, U timestamp"


def _src(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _versions(h):
    out = []
    for r in h.orderBy("dbt_valid_from", "dbt_is_deleted").collect():
        to = None if r.dbt_valid_to.year == 9999 else r.dbt_valid_to.day
        out.append((r.V, r.dbt_valid_from.day, to, r.dbt_is_deleted))
    return out


def test_one_key_walkthrough(spark):
    h = snapshot(None, _src(spark, [(1, "A", day(1))]), ["K"], "U", day(2))
    assert _versions(h) == [("A", 1, None, False)]
    h = snapshot(h, _src(spark, [(1, "B", day(3))]), ["K"], "U", day(4))
    assert _versions(h) == [("A", 1, 3, False), ("B", 3, None, False)]
    same = snapshot(h, _src(spark, [(1, "C", day(3))]), ["K"], "U", day(5))
    assert _versions(same) == _versions(h)
    empty = _src(spark, []).filter("false")
    h = snapshot(h, empty, ["K"], "U", day(6))
    assert _versions(h) == [("A", 1, 3, False), ("B", 3, 6, False), ("B", 6, None, True)]
    again = snapshot(h, empty, ["K"], "U", day(7))
    assert _versions(again) == _versions(h)
    h = snapshot(h, _src(spark, [(1, "D", day(8))]), ["K"], "U", day(9))
    assert _versions(h) == [("A", 1, 3, False), ("B", 3, 6, False), ("B", 6, 8, True), ("D", 8, None, False)]
    ids = [r.dbt_scd_id for r in h.collect()]
    assert len(set(ids)) == len(ids) and all(ids)


def test_invalidate_closes_without_tombstone(spark):
    h = snapshot(None, _src(spark, [(1, "A", day(1))]), ["K"], "U", day(2))
    h = snapshot(h, _src(spark, []).filter("false"), ["K"], "U", day(6), INVALIDATE)
    assert _versions(h) == [("A", 1, 6, False)]


def _loop(spark, rows_df, keys, u, run_times):
    h = None
    for t in run_times:
        src = rows_df.filter(F.col(u) < F.lit(t.strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp"))
        if h is None and src.isEmpty():
            continue
        h = snapshot(h, src, keys, u, t, NEW_RECORD)
        h = spark.createDataFrame(h.collect(), h.schema)
    return h


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_backfill_equals_daily_runs(spark, sf_small):
    customers = read_landed(spark, sf_small, specs.CUSTOMERS)
    runs = [day(1) + timedelta(days=152 + 5 * i) for i in range(7)]
    loop = _loop(spark, customers, ["CUSTOMER_ID"], "_FIVETRAN_SYNCED", runs)
    fast = backfill_history(customers, ["CUSTOMER_ID"], "_FIVETRAN_SYNCED", runs)
    assert _as_set(fast) == _as_set(loop.select(*fast.columns))


def test_history_intervals_never_overlap(spark, sf_small):
    addresses = read_landed(spark, sf_small, specs.ADDRESSES)
    runs = [day(1) + timedelta(days=153 + i) for i in range(30)]
    h = backfill_history(addresses, ["ADDRESS_ID"], "_FIVETRAN_SYNCED", runs)
    rows = h.select("ADDRESS_ID", "dbt_valid_from", "dbt_valid_to", "dbt_is_current").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.ADDRESS_ID, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.dbt_valid_from)
        assert sum(r.dbt_is_current for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.dbt_valid_to <= b.dbt_valid_from
            assert a.dbt_valid_from < a.dbt_valid_to


def test_extract_backfill_equals_run_per_extract(spark, sf_small):
    ex = read_landed(spark, sf_small, specs.CAMPAIGN_EXTRACTS)
    times = sorted(r[0] for r in ex.select("_EXTRACTED_AT").distinct().collect())
    for policy in (NEW_RECORD, INVALIDATE):
        h = None
        for x in times:
            lit = F.lit(x.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
            src = ex.filter(F.col("_EXTRACTED_AT") == lit)
            h = snapshot(h, src, ["CAMPAIGN_ID"], "_EXTRACTED_AT", x, policy)
            h = spark.createDataFrame(h.collect(), h.schema)
        fast = backfill_extract_history(ex, ["CAMPAIGN_ID"], "_EXTRACTED_AT", policy)
        assert _as_set(fast) == _as_set(h.select(*fast.columns)), policy


def test_open_end_text():
    assert OPEN_END_TEXT == "9999-12-31 00:00:00"


def test_appended_only_runs_equal_whole_source_runs(spark, sf_small, lake):
    customers = read_landed(spark, sf_small, specs.CUSTOMERS)
    runs = [day(1) + timedelta(days=152 + 7 * i) for i in range(5)]
    other = lake.__class__(spark, lake.root + "/whole")
    for i, t in enumerate(runs):
        fast = run_snapshot(lake, customers, specs.CUSTOMERS, RunContext(t, f"r{i}"), appended_only=True)
        whole = run_snapshot(other, customers, specs.CUSTOMERS, RunContext(t, f"r{i}"))
    assert _as_set(fast) == _as_set(whole)


TOY_HISTORY = TableSpec(name="toy", system="crm", source_table="TOY", model="snp_toy", columns="K bigint, V string", keys=("K",), audit="U timestamp")


def _run(lake, rows, clock, run, **options):
    source = lake.spark.createDataFrame(rows, SCHEMA)
    return run_snapshot(lake, source, TOY_HISTORY, RunContext(day(clock), run), updated_at="U", cutoff=False, **options)


def _closed_files(lake):
    return {f for f in lake.rows(TOY_HISTORY.silver_schema, "snp_toy").inputFiles() if f"{CLOSED_ON}=9999" not in f}


def test_runs_add_to_the_history_and_leave_closed_versions_alone(spark, lake):
    _run(lake, [(1, "A", day(1)), (2, "X", day(1))], 2, "r1")
    _run(lake, [(1, "B", day(2)), (2, "X", day(1))], 3, "r2")
    closed = _closed_files(lake)
    assert len(closed) == 1
    h = _run(lake, [(1, "C", day(3)), (3, "N", day(3))], 4, "r3")
    assert closed < _closed_files(lake)
    assert _versions(h.filter("K = 1")) == [("A", 1, 2, False), ("B", 2, 3, False), ("C", 3, None, False)]
    assert _versions(h.filter("K = 2")) == [("X", 1, 4, False), ("X", 4, None, True)]
    files = set(h.inputFiles())
    again = _run(lake, [(1, "Z", day(9))], 4, "r3")
    assert set(again.inputFiles()) == files and again.columns == h.columns


def test_a_run_before_the_last_one_is_refused(spark, lake):
    h = _run(lake, [(1, "A", day(1)), (2, "X", day(7))], 8, "r1")
    with pytest.raises(ValueError, match="lies before"):
        _run(lake, [(1, "A", day(1))], 3, "late")
    assert _as_set(lake.read(TOY_HISTORY.silver_schema, "snp_toy")) == _as_set(h)


def test_a_run_that_stopped_halfway_is_completed(spark, lake, monkeypatch):
    _run(lake, [(1, "A", day(1))], 2, "r1")
    with monkeypatch.context() as stopped:
        stopped.setattr(history_plans, "settle", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")) if _[-1].endswith("r2") else settle(*_))
        with pytest.raises(RuntimeError):
            _run(lake, [(1, "B", day(2))], 3, "r2")
    assert lake.read(TOY_HISTORY.silver_schema, "snp_toy").count() == 1
    h = _run(lake, [(1, "C", day(3))], 4, "r3")
    assert _versions(h) == [("A", 1, 2, False), ("B", 2, 3, False), ("C", 3, None, False)]


def test_an_empty_source_gives_an_empty_history(spark, lake):
    empty = _run(lake, [], 2, "r1")
    assert empty.count() == 0 and "dbt_valid_to" in empty.columns
    _run(lake, [(1, "A", day(1))], 3, "r2")
    with pytest.raises(ValueError, match="empty"):
        _run(lake, [], 4, "r3", hard_deletes=INVALIDATE)


def test_a_backfill_is_stored_as_its_runs_are(spark, sf_small, lake):
    customers = read_landed(spark, sf_small, specs.CUSTOMERS)
    runs = [day(1) + timedelta(days=152 + 10 * i) for i in range(4)]
    other = lake.__class__(spark, f"{lake.root}/single")
    for t in runs:
        run_snapshot(other, customers, specs.CUSTOMERS, RunContext(t, "r"))
    backfill_snapshots(lake, customers, specs.CUSTOMERS, runs, RunContext(runs[-1], "r"))
    name = (specs.CUSTOMERS.silver_schema, specs.CUSTOMERS.model)
    for part in ("rows", "changes"):
        one, many = lake.rows(*name, part), other.rows(*name, part)
        assert _as_set(one) == _as_set(many.select(*one.columns)), part
    assert run_snapshot(lake, customers, specs.CUSTOMERS, RunContext(runs[-1], "r")).count() == lake.rows(*name).count()


def test_a_stored_history_is_not_broadcast(spark):
    stored = spark.createDataFrame([("a", day(1).date()), ("b", day(2).date())], f"dbt_scd_id string, {CLOSED_ON} date")
    changes = stored.union(spark.createDataFrame([("a", day(2).date())], stored.schema))
    missing = unsettled(changes, stored)
    assert "Broadcast" not in missing._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in missing.collect()] == [("a", day(2).date())]
