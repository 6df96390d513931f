"""Change feeds and extract diffing against straightforward Python versions."""

import itertools
import random
from dataclasses import replace

from silvertide import specs
from silvertide.sources.bronze import read_landed, select_columns
from silvertide.sources.ingest import (ALLOW_ALL, ALLOW_COLUMNS, absorb_drift, append_with_drift, ingest, match_allow_list,
                                       read_operational)

from .conftest import day

SCHEMA = "K bigint, V string, S timestamp, D boolean"


def _brute_apply(rows):
    """Last change per key wins; deletes keep the latest earlier payload."""
    out = {}
    for k in {r[0] for r in rows}:
        changes = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], bool(r[3])))
        win = changes[-1]
        body = [r for r in changes if not r[3]]
        if not body:
            continue
        b = body[-1]
        out[k] = (k, b[1], win[2].replace(tzinfo=None), bool(win[3]))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda t: [(v is None, str(v)) for v in t])


def _plain_extracts(rows, keys, time):
    """Bronze after comparing every extract with it, one after the other."""
    bronze = {}
    for x in sorted({r[time] for r in rows}):
        extract = {}
        for r in sorted((r for r in rows if r[time] == x), key=lambda r: [(v is not None, v) for v in r if v != x]):
            extract[tuple(r[k] for k in keys)] = tuple(v for c, v in r.asDict().items() if c != time)
        for key, row in extract.items():
            old = bronze.get(key)
            if old is None or old[0] != row or old[2]:
                bronze[key] = (row, x, False)
        for key, (row, _, deleted) in list(bronze.items()):
            if key not in extract and not deleted:
                bronze[key] = (row, x, True)
    return _sorted((*row, x, deleted) for row, x, deleted in bronze.values())


def test_allow_list_matching():
    available = [("erp", "order_headers"), ("erp", "order_lines"), ("crm", "customers"), ("crm", "surveys")]
    allow = ["ERP.ORDER_HEADERS", "erp.Order_Lines", "Crm.CUSTOMERS", "crm.surveys ", "crm.tickets"]
    assert match_allow_list(available, allow, ALLOW_COLUMNS) == available[:3]
    assert match_allow_list(available, allow, ALLOW_ALL) == available


def test_scan_is_case_insensitive_and_declared(spark, sf_small):
    df = select_columns(read_landed(spark, sf_small, specs.ORDER_LINES), ["line_id", "Order_Id"])
    assert df.columns == ["LINE_ID", "ORDER_ID"]
    assert df.schema["ORDER_ID"].dataType.simpleString() == "bigint"


def test_absorb_drift(spark):
    old = spark.createDataFrame([(1, "a")], "K bigint, A string")
    new = spark.createDataFrame([(2, True, "b")], "K bigint, N boolean, A string")
    out = absorb_drift(old, new)
    assert out.columns == ["K", "N", "A"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, "a"), (2, True, "b")]


def test_landing_a_batch_twice_adds_nothing_and_later_reads_are_wide(spark, lake):
    old = spark.createDataFrame([(1, "a")], "K bigint, A string")
    new = spark.createDataFrame([(2, "b", True)], "K bigint, A string, N boolean")
    for batch, name in ((old, "b1"), (new, "b2"), (new, "b2"), (old, "b1")):
        append_with_drift(lake, "BRONZE", "t", batch, name)
    stored = lake.read("BRONZE", "t").select("K", "A", "N")
    assert sorted(map(tuple, stored.collect())) == [(1, "a", None), (2, "b", True)]


def test_ranges_cover_every_row_once(spark, tmp_path):
    rows = [(k, i) for i, k in enumerate([None, None, -3, *[7] * 40, *range(30), 10**12])]
    spark.createDataFrame(rows, "K bigint, N int").write.parquet(f"{tmp_path}/t")
    for parts in (1, 4):
        table = read_operational(spark, f"{tmp_path}/t", partition_column="K", num_partitions=parts)
        assert sorted(r.N for r in table.collect()) == list(range(len(rows)))
    assert read_operational(spark, f"{tmp_path}/t", schema="K bigint, N int", partition_column="K").filter("K > 10000000000000").count() == 0


def test_an_allow_list_without_a_match_loads_nothing(spark):
    assert ingest({("erp", "a"): spark.range(1)}, ["crm.b"], day(1), None).count() == 0
