from datetime import date

import pytest
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.operators import quality
from silvertide.operators.governance import masked, pii_report, pii_tags, tag_pii
from silvertide.plans.checks import AUDIT_SCHEMA, FILE_CHECKS, grade_stored, silver_rules
from silvertide.sources.bronze import read_landed

from .conftest import day


def test_rule_set_has_49_rules(spark):
    rules = silver_rules(date(2024, 7, 1))
    assert len(rules) == 49
    assert len({(r.table, r.kind, r.column_name) for r in rules}) == 49


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, 0), (1, "b", None, 2), (None, "c", 12, 3), (2, None, 4, 1)], "ID bigint, N string, S int, T int")
    assert [tuple(r) for r in quality.unique(df, "ID").collect()] == [(1, 2)]
    assert quality.not_null(df, "N").count() == 1
    assert sorted(tuple(r) for r in quality.accepted_values(df, "T", [1, 2, 3]).collect()) == [(0, 1)]
    assert quality.accepted_range(df, "S", 0, 10).count() == 1
    assert quality.expression_is_true(df, F.col("S") > 4).count() == 1
    assert [tuple(r) for r in quality.unique_combination(df.select("ID"), ["ID"]).collect()] == [(1, 2)]
    assert quality.positive_amount(df, "T").count() == 1


def test_suite_grades(spark):
    t = spark.createDataFrame([(1, 5), (1, None), (2, -1)], "K bigint, Q int")
    rules = [quality.Rule("t", "unique", ("K",)), quality.Rule("t", "not_null", ("Q",), quality.WARN),
             quality.Rule("t", "expression_is_true", ("Q",), quality.WARN, expression=F.col("Q") > 10)]
    got = {r.check_name: (r.failures, r.status) for r in quality.run_checks({"t": t}, rules).collect()}
    assert got == {"unique": (1, "fail"), "not_null": (1, "warn"), "expression_is_true": (2, "warn")}
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.run_checks({"t": t}, rules))


def test_column_type(spark, sf_small):
    df = read_landed(spark, sf_small, specs.ORDER_HEADERS)
    got = [tuple(r) for r in quality.column_type(df, {"ORDER_ID": "BIGINT", "ORDER_DATE": "TIMESTAMP_NTZ"}).collect()]
    assert got == [("ORDER_DATE", "TIMESTAMP_NTZ", "string")]
    assert quality.column_type(df.filter("false"), {"ORDER_DATE": "TIMESTAMP_NTZ"}).count() == 0


def test_tags_survive_write_and_reject_unknown(spark, lake, sf_small):
    df = tag_pii(read_landed(spark, sf_small, specs.CUSTOMERS), specs.CUSTOMERS.pii)
    stored = lake.write(df, "BRONZE_CRM", "customers", "t")
    assert pii_tags(stored) == specs.CUSTOMERS.pii
    with pytest.raises(ValueError):
        tag_pii(df, {"EMAIL": "SECRET"})
    report = {r.column_name: r.non_null_count for r in pii_report(stored, "customers").collect()}
    assert report["EMAIL"] == df.filter("EMAIL IS NOT NULL").count()


def test_masked_view(spark):
    df = tag_pii(spark.createDataFrame([("x", date(1990, 5, 6), 3)], "E string, B date, N int"),
                 {"E": "EMAIL", "B": "DOB"})
    assert tuple(masked(df, "ANALYST_ROLE").first()) == ("***MASKED***", date(1990, 1, 1), 3)
    assert tuple(masked(df, "ADMIN_ROLE").first()) == ("x", date(1990, 5, 6), 3)
    assert tuple(masked(df, "ANALYST_ROLE", layer="silver").first()) == ("x", date(1990, 5, 6), 3)
    with pytest.raises(TypeError):
        masked(tag_pii(df, {"N": "OTHER"}), "ANALYST_ROLE")


def test_failing_records_count_broken_rules(spark):
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", None), (None, None, 99), (4, "b", 99)], "K int, P string, V int")
    parents = spark.createDataFrame([("a",)], "P string")
    rules = [quality.Rule("t", "not_null", ("K",)), quality.Rule("t", "accepted_range", ("V",), quality.WARN, low=0, high=9),
             quality.Rule("t", "unique", ("P",)), quality.Rule("t", "relationships", ("P",), parent="p", parent_key="P")]
    got = quality.failing_records({"t": rows, "p": parents}, rules, {"t": ("K",)}).collect()
    assert {r.record_key: (r.error_rules, r.warn_rules) for r in got} == {"1": (1, 0), "2": (1, 0), None: (1, 1), "4": (1, 1)}


def test_stored_tables_are_graded_alike_from_new_files_alone(spark, lake):
    """Two tables in plain folders; the second run adds a file to one of them."""
    rules = [quality.Rule("t", "not_null", ("N",)), quality.Rule("t", "unique", ("K",)),
             quality.Rule("t", "expression_is_true", ("N",), quality.WARN, expression=F.col("N") > 0), quality.Rule("u", "not_null", ("N",))]
    columns = "K int, N int, _in_part string"
    lake.put(spark.createDataFrame([(1, None, "a"), (2, -1, "a"), (2, 3, "b")], columns), "S", "t", "_in_part")
    lake.put(spark.createDataFrame([(1, 1, "a")], columns), "S", "u", "_in_part")
    for run, added in enumerate(([], [(1, None, "c"), (5, -2, "c")], [(1, 1, "a")])):
        if added:
            lake.put(spark.createDataFrame(added, columns), "S", "t", "_in_part")
        tables = {name: lake.read("S", name) for name in "tu"}
        graded = grade_stored(lake, tables, rules, f"run-{run}")
        assert graded.collect() == quality.run_checks(tables, rules).collect()
        read = lake.rows(AUDIT_SCHEMA, FILE_CHECKS).filter(f"_in_batch = 'run-{run}'").select("table_name", "file").distinct().collect()
        assert {r.table_name for r in read} == ({"t"} if run else {"t", "u"})
        assert {f"={r.file.split('_in_part=')[1][0]}" for r in read} == [{"=a", "=b"}, {"=c"}, {"=a"}][run]
