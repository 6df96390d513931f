"""The physical plans are the ones we want at scale."""

import tempfile

from silvertide import specs
from silvertide.context import utc
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.filters import incremental_slice
from silvertide.operators.merge import upsert
from silvertide.plans import replay
from silvertide.plans.storage import Lake
from silvertide.sources.bronze import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filter_reaches_the_scan(spark, sf_small):
    df = incremental_slice(read_landed(spark, sf_small, specs.ORDER_HEADERS), utc(2024, 6, 20), utc(2024, 6, 22))
    plan = _plan(df.select("ORDER_ID"))
    assert "PushedFilters: [Or(" in plan and "_FIVETRAN_SYNCED" in plan
    assert "ReadSchema: struct<ORDER_ID:bigint,_FIVETRAN_SYNCED:timestamp>" in plan


def test_latest_per_key_limits_before_the_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(latest_per_key(read_landed(spark, sf_small, specs.PRODUCTS), specs.PRODUCTS.keys))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_small_delta_is_broadcast_and_target_not_shuffled(spark, sf_small):
    lake = Lake(spark, tempfile.mkdtemp(prefix="silvertide-plan-"))
    target = lake.stage(latest_per_key(read_landed(spark, sf_small, specs.PRODUCTS), ["INVENTORY_ITEM_ID"]), "t")
    delta = lake.stage(target.limit(10), "d")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(upsert(target, delta, ["INVENTORY_ITEM_ID"]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_in_job_plans(spark, sf_small):
    for job in (replay.stg_order_headers, replay.snp_customers, replay.cdc_changed_columns, replay.masked_view,
                replay.scd2_delete_new_record, replay.snapshot_diff_sync):
        plan = _plan(job(spark, sf_small))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
