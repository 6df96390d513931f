"""Tables in buckets of their key: right rows, joined where they lie."""

import tempfile
from contextlib import contextmanager
from glob import glob

import pytest

from silvertide.operators.merge import upsert
from silvertide.operators.quality import orphans
from silvertide.plans import buckets

KEYS = ["AREA", "ORDER"]
SCHEMA = "AREA string, `ORDER` int, PRICE decimal(9,2), NOTE string"
OLD = [("a", 1, None, "old"), ("a", 2, None, "old"), ("b", 1, None, "old"), (None, 1, None, "old"), (None, 1, None, "old")]
NEW = [("a", 2, None, None), ("c", 1, None, "new"), (None, 1, None, "new")]


@contextmanager
def large_changes(spark):
    """Plans as they are where no side is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def exchanged(frame) -> list[str]:
    """What stands below each exchange of the plan, as text."""
    plan = frame._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in plan]
    found = []
    for i, line in enumerate(plan):
        if line.lstrip(" :+-*").startswith("Exchange"):
            end = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            found.append("\n".join(plan[i:end]))
    return found


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="silvertide-test-") + "/it's"


def test_merge_equals_upsert_and_lasts(spark, folder):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    stored = buckets.store(old, f"{folder}/1", KEYS, 4)
    merged = buckets.merge_into(stored, new, f"{folder}/2", KEYS, 4)
    expected = sorted(map(repr, upsert(old, new, KEYS).collect()))
    assert len(expected) == 7 and sorted(map(repr, merged.collect())) == expected
    assert sorted(map(repr, buckets.read(spark, f"{folder}/2", KEYS, 4).collect())) == expected
    assert stored.count() == len(OLD)
    again = buckets.merge_into(merged, new.filter("AREA IS NOT NULL"), f"{folder}/3", KEYS, 4)
    assert sorted(map(repr, again.collect())) == expected
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_empty_tables(spark, folder):
    none, new = spark.createDataFrame([], SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    stored = buckets.store(none, f"{folder}/1", KEYS, 4)
    assert stored.count() == 0 and stored.columns == new.columns
    assert buckets.merge_into(stored, new, f"{folder}/2", KEYS, 4).count() == len(NEW)


def test_stored_files_are_never_replaced(spark, folder):
    frame = spark.createDataFrame(OLD, SCHEMA)
    buckets.store(frame, folder, KEYS, 4)
    files = sorted(glob(f"{folder}/*"))
    with pytest.raises(Exception, match="(?i)non-empty|already exists"):
        buckets.store(frame, folder, KEYS, 4)
    assert sorted(glob(f"{folder}/*")) == files


def test_only_changes_are_exchanged(spark, folder):
    stored = buckets.store(spark.range(100).selectExpr("id", "'old' AS note"), f"{folder}/1", ["id"], 4)
    changes = spark.range(90, 110).selectExpr("id", "'new' AS note").repartition(4, "id")
    with large_changes(spark):
        below = exchanged(upsert(stored, changes, ["id"]))
        assert below and not any("FileScan" in text for text in below)


def test_orphans_of_two_stored_tables_need_no_exchange(spark, folder):
    lines = buckets.store(spark.range(40).selectExpr("id AS line", "id % 20 AS order_id"), f"{folder}/lines", ["order_id"], 4)
    orders = buckets.store(spark.range(15).selectExpr("id AS order_id"), f"{folder}/orders", ["order_id"], 4)
    with large_changes(spark):
        found = orphans(lines, orders, "order_id")
        assert exchanged(found) == []
        assert sorted(r.order_id for r in found.collect()) == [n for n in range(15, 20) for _ in range(2)]
