"""Named jobs over a small landed month, against values worked out by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import RunContext, utc
from silvertide.functions.literals import ts_lit
from silvertide.plans import replay
from silvertide.plans.monitoring import EmptyTableError, freshness, load_summary, require_loaded
from silvertide.plans.staging import high_water_mark, run_staging
from silvertide.sources.ingest import ingest

from .conftest import TOY, day, rows_df


def june(n, hour=0):
    return utc(2024, 6, n, hour)


@pytest.fixture()
def landed(spark, tmp_path):
    """Writes landed tables from rows of the fields that matter."""
    def write(**tables):
        for name, rows in tables.items():
            rows_df(spark, specs.spec(name), rows).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def plain(row):
    return tuple(v.isoformat() if isinstance(v, datetime) else v for v in row)


def test_campaigns_follow_their_extracts(spark, landed):
    seen = lambda key, d, spend, name="c": {"CAMPAIGN_ID": key, "CAMPAIGN_NAME": name, "TOTAL_SPEND": Decimal(spend), "START_DATE": "2024-06-01",
                                            "_EXTRACTED_AT": june(d, 2)}
    root = landed(campaign_extracts=[seen(1, 1, 10), seen(1, 2, 12), seen(1, 3, 12), seen(2, 1, 5), seen(2, 1, 5), seen(3, 1, 7), seen(3, 3, 7)])
    bronze = replay.snapshot_diff_sync(spark, root).select("CAMPAIGN_ID", F.col("TOTAL_SPEND").cast("int"), "_FIVETRAN_SYNCED", "_FIVETRAN_DELETED")
    assert sorted(map(plain, bronze.collect())) == [
        (1, 12, "2024-06-02T02:00:00", False), (2, 5, "2024-06-02T02:00:00", True), (3, 7, "2024-06-03T02:00:00", False)]
    silver = replay.stg_campaigns(spark, root).select("CAMPAIGN_ID", F.col("TOTAL_SPEND").cast("int"), "START_DATE", "_bronze_sync_timestamp")
    assert sorted(map(plain, silver.collect())) == [
        (1, 12, "2024-06-01T00:00:00", "2024-06-02T02:00:00"), (3, 7, "2024-06-01T00:00:00", "2024-06-03T02:00:00")]
    first = replay.initial_load(spark, root).select("CAMPAIGN_ID", F.col("TOTAL_SPEND").cast("int"), "_FIVETRAN_SYNCED", "_FIVETRAN_DELETED")
    assert sorted(map(plain, first.collect())) == [(k, v, "2024-06-01T03:00:00", False) for k, v in ((1, 10), (2, 5), (3, 7))]


def test_soft_deleted_customers_have_versions(spark, landed):
    version = lambda key, d, deleted: {"CUSTOMER_ID": key, "_FIVETRAN_SYNCED": june(d, 5), "_FIVETRAN_DELETED": deleted}
    root = landed(customers=[version(1, 1, False), version(1, 4, True), version(1, 9, None), version(2, 3, True), version(3, 2, False)])
    rows = replay.scd2_soft_delete_history(spark, root)
    assert sorted((r.CUSTOMER_ID, r.dbt_valid_from.day, r.dbt_valid_to.year, r.dbt_valid_to.day, r.dbt_is_current, r.dbt_is_deleted)
                  for r in rows.collect()) == [(1, 4, 2024, 9, False, False), (2, 3, 9999, 31, True, False)]


def test_ingested_tables_count_their_rows(spark, lake):
    sources = {("ERP", "A"): spark.range(3), ("erp", "b"): spark.range(5), ("crm", "a"): spark.range(7)}
    loaded = ingest(sources, ["erp.a", "CRM.A", "erp.c"], day(1), lambda s, t, df: lake.write(df, s, t, "first"))
    assert sorted(map(tuple, loaded.collect())) == [("crm", "a", 7), ("erp", "a", 3)]
    stored = lake.read("erp", "a").collect()
    assert len(stored) == 3 and all(r._FIVETRAN_SYNCED == day(1).replace(tzinfo=None) and r._FIVETRAN_DELETED is False for r in stored)


def test_a_full_refresh_of_a_stored_table_is_ignored(spark, lake):
    row = lambda key, d: {"ID": key, "NAME": "n", "ORDER_STATUS": "Open", "_FIVETRAN_SYNCED": day(d)}
    run_staging(lake, rows_df(spark, TOY, [row(1, 1), row(2, 1)]), TOY, RunContext(day(2), "r1"))
    again = run_staging(lake, rows_df(spark, TOY, [row(2, 3)]), TOY, RunContext(day(4), "r2"), full_refresh=True)
    assert sorted((r.ID, r._bronze_sync_timestamp.day) for r in again.table.collect()) == [(1, 1), (2, 3)]


def test_a_late_staging_run_is_refused(spark, lake):
    rows = rows_df(spark, TOY, [{"ID": 1, "ORDER_STATUS": "Open", "_FIVETRAN_SYNCED": day(5)}])
    run_staging(lake, rows, TOY, RunContext(day(6), "r1"))
    with pytest.raises(ValueError, match="lies before"):
        run_staging(lake, rows, TOY, RunContext(day(3), "late"))


def test_marks_and_loads_of_empty_tables(spark):
    empty = spark.createDataFrame([], "_bronze_sync_timestamp timestamp")
    assert high_water_mark(empty).first()[0].year == 2000
    full = spark.createDataFrame([(day(3),), (day(2),), (None,)], "S timestamp")
    assert plain(require_loaded(load_summary({"t": (full, "S")})).first()) == ("t", 3, "2024-01-03T00:00:00")
    with pytest.raises(EmptyTableError, match="bare"):
        require_loaded(load_summary({"t": (full, "S"), "bare": (full.limit(0), "S")}))


@pytest.mark.parametrize("system, warn, error", [("erp", timedelta(minutes=60), timedelta(hours=4)), ("crm", timedelta(minutes=60), timedelta(hours=4)),
                                                 ("marketing", timedelta(hours=26), timedelta(hours=48))])
def test_freshness_at_each_threshold(spark, system, warn, error):
    moment = timedelta(microseconds=1)
    ages = {"now": timedelta(0), "warn": warn, "late": warn + moment, "error": error, "stale": error + moment}
    tables = {name: (spark.range(1).select(ts_lit(day(9) - age).alias("S")), "S", system) for name, age in ages.items()}
    tables["empty"] = (spark.range(0).select(ts_lit(day(9)).alias("S")), "S", system)
    assert {r.table_name: r.status for r in freshness(tables, day(9)).collect()} == {
        "now": "pass", "warn": "pass", "late": "warn", "error": "warn", "stale": "error", "empty": "error"}
