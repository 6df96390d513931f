"""The Silver rule set: 49 assertions over the staging and history tables.

Tables are addressed by their short names (``stg_order_headers`` ...
``snp_addresses``). Row rules of one table are graded in one scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.functions.email import EMAIL_TEST_PATTERN
from silvertide.functions.literals import ntz_lit
from silvertide.operators.quality import ADDITIVE_RULES, ERROR, WARN, Rule, count_by_file, run_checks
from silvertide.plans.storage import BATCH, Lake, safe_name


def _key(table: str, column: str) -> list[Rule]:
    return [Rule(table, "unique", (column,)), Rule(table, "not_null", (column,))]


def silver_rules(run_date: date) -> list[Rule]:
    """All assertions of a Silver refresh; ``run_date`` is the run's CURRENT_DATE."""
    h, l_ = "stg_order_headers", "stg_order_lines"
    rules = [
        *_key(h, "ORDER_ID"),
        Rule(h, "not_null", ("CUSTOMER_ID",)),
        Rule(h, "not_null", ("TOTAL_AMOUNT",)),
        Rule(h, "expression_is_true", ("TOTAL_AMOUNT",), expression=F.col("TOTAL_AMOUNT") > 0),
        Rule(h, "expression_is_true", ("ORDER_DATE",), WARN,
             expression=F.col("ORDER_DATE") <= ntz_lit(run_date)),
        *_key(l_, "LINE_ID"),
        Rule(l_, "not_null", ("ORDER_ID",)),
        Rule(l_, "expression_is_true", ("QUANTITY",), WARN, expression=F.col("QUANTITY") > 0),
        Rule("stg_city_tiers", "unique_combination", ("CITY", "STATE")),
        Rule("stg_city_tiers", "not_null", ("CITY",)),
        Rule("stg_city_tiers", "not_null", ("STATE",)),
        Rule("stg_city_tiers", "accepted_values", ("TIER",), WARN, values=(1, 2, 3)),
        *_key("stg_products", "INVENTORY_ITEM_ID"),
        *_key("stg_categories", "CATEGORY_ID"),
        *_key("stg_brands", "BRAND_ID"),
        *_key("snp_addresses", "dbt_scd_id"),
        Rule("snp_addresses", "not_null", ("ADDRESS_ID",)),
        Rule("snp_addresses", "not_null", ("dbt_valid_from",)),
        Rule("snp_addresses", "not_null", ("dbt_is_current",)),
        *_key("stg_registration_sources", "REGISTRATION_SOURCE_ID"),
        Rule("stg_registration_sources", "not_null", ("CHANNEL",)),
        *_key("stg_incidents", "INCIDENT_ID"),
        *_key("stg_interactions", "INTERACTION_ID"),
        *_key("stg_surveys", "SURVEY_ID"),
        Rule("stg_surveys", "accepted_range", ("NPS_SCORE",), WARN, low=0, high=10),
        Rule("stg_surveys", "accepted_range", ("CSAT_SCORE",), WARN, low=1, high=5),
        *_key("snp_customers", "dbt_scd_id"),
        Rule("snp_customers", "not_null", ("CUSTOMER_ID",)),
        Rule("snp_customers", "not_null", ("EMAIL",)),
        Rule("snp_customers", "not_null", ("REGISTRATION_DATE",)),
        Rule("snp_customers", "not_null", ("dbt_valid_from",)),
        Rule("snp_customers", "not_null", ("dbt_is_current",)),
        Rule("snp_customers", "matches_regex", ("EMAIL",), WARN, values=(EMAIL_TEST_PATTERN,)),
        *_key("stg_campaigns", "CAMPAIGN_ID"),
        Rule("stg_campaigns", "expression_is_true", ("TOTAL_SPEND",), WARN, expression=F.col("TOTAL_SPEND") >= 0),
        Rule(l_, "relationships", ("ORDER_ID",), ERROR, parent=h, parent_key="ORDER_ID"),
        Rule(h, "relationships", ("CUSTOMER_ID",), ERROR, parent="snp_customers", parent_key="CUSTOMER_ID",
             parent_filter=F.col("dbt_is_current")),
    ]
    return rules


HISTORY_TABLES = ("snp_customers", "snp_addresses")


def history_rules(run_date: date) -> list[Rule]:
    """The assertions on the two history tables only."""
    return [r for r in silver_rules(run_date) if r.table in HISTORY_TABLES and r.kind != "relationships"]


def rules_for(tables: Mapping[str, DataFrame], run_date: date, history_only: bool = False) -> list[Rule]:
    """The rules of the tables present (and whose parents are present)."""
    rules = history_rules(run_date) if history_only else silver_rules(run_date)
    return [r for r in rules if r.table in tables and (r.parent is None or r.parent in tables)]


def grade(tables: Mapping[str, DataFrame], run_date: date, history_only: bool = False) -> DataFrame:
    """Grade the rules of the tables present."""
    return run_checks(tables, rules_for(tables, run_date, history_only))


AUDIT_SCHEMA = "SILVER_AUDIT"
FILE_CHECKS = "file_checks"


def _definition(rule: Rule) -> str:
    """Text that changes when the rule's meaning does."""
    return f"{rule.kind} {rule.column_name} {rule.values} {rule.low} {rule.high} {rule.expression}"


def grade_stored(lake: Lake, tables: Mapping[str, DataFrame], rules: Sequence[Rule], run_id: str) -> DataFrame:
    """Grade rules on stored tables, reading again only what changed.

    Stored files never change, so the failures of a rule on single rows are counted once per
    file and kept; a later run counts them for new files and adds up those of the table's present
    files. Rules across rows (unique keys, parents) read their key columns of the whole table, and
    a rule that names the run's date is counted anew, from its one column.
    """
    additive = {i: r for i, r in enumerate(rules) if r.kind in ADDITIVE_RULES}
    kept = lake.rows(AUDIT_SCHEMA, FILE_CHECKS)
    known = defaultdict(set)
    if kept is not None:
        for row in kept.groupBy("table_name", "rule").agg(F.collect_set("file").alias("files")).toLocalIterator():
            known[row.table_name, row.rule] = set(row.files)
    files = {name: set(table.inputFiles()) for name, table in tables.items()}
    new = []
    for name, table in tables.items():
        unread = defaultdict(dict)
        for r in additive.values():
            if r.table == name and (missing := files[name] - known[name, _definition(r)]):
                unread[frozenset(missing)][_definition(r)] = r
        for missing, group in unread.items():
            counts = count_by_file(table.sparkSession.read.schema(table.schema).parquet(*sorted(missing)), group)
            new.append(counts.select(F.lit(name).alias("table_name"), "*"))
    if new:
        lake.put(reduce(DataFrame.union, new).withColumn(BATCH, F.lit(safe_name(run_id))), AUDIT_SCHEMA, FILE_CHECKS, BATCH)
        kept = lake.rows(AUDIT_SCHEMA, FILE_CHECKS)
    counted = dict.fromkeys(additive, 0)
    if additive and kept is not None:
        present = lake.spark.createDataFrame([(name, f) for name, some in files.items() for f in some], "table_name string, file string")
        sums = kept.dropDuplicates(["table_name", "file", "rule"]).join(present, ["table_name", "file"], "left_semi")
        total = {(r.table_name, r.rule): r.failures for r in sums.groupBy("table_name", "rule").agg(F.sum("failures").alias("failures")).collect()}
        counted = {i: total.get((r.table, _definition(r)), 0) for i, r in additive.items()}
    return run_checks(tables, rules, counted)
