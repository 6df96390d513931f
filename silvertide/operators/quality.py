"""Data-quality assertions. Each check returns its violations; an empty
result is a pass. ``run_checks`` grades a whole rule set with one scan per
table for the row rules, one aggregation per uniqueness rule and one join
per referential rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silvertide.functions.email import EMAIL_TEST_PATTERN, is_malformed_email

ERROR = "error"
WARN = "warn"


# ---------------------------------------------------------------- single checks

def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts ``n``."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).filter("n > 1")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples held by more than one row (NULLs group together), with ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).filter("n > 1")


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with ``n``."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count("*").alias("n"))


def accepted_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose value lies outside the inclusive bounds; NULL passes."""
    return df.filter(~F.col(column).between(low, high))


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~e)


def matches_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Non-NULL values that do not match ``pattern`` (anchor it yourself)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.rlike(pattern))


def valid_email(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL malformed emails (apostrophes rejected), one row per row."""
    return df.filter(is_malformed_email(F.col(column))).select(column)


def positive_amount(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that are zero or negative, one row per row."""
    return df.filter(F.col(column) <= 0).select(column)


def column_type(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """One row (column_name, expected_type, actual_type) per column whose SQL
    type name differs from the expected one, ignoring case. The type is read
    with ``typeof`` from one row, so an empty table passes."""
    one = df.limit(1)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("expected_type"),
                      F.typeof(F.col(c)).alias("actual_type")) for c, t in expected.items()]
    rows = one.select(F.inline(F.array(*pairs)))
    return rows.filter(F.lower("expected_type") != F.lower("actual_type"))


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
            columns: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no parent: one row per child row."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    out = child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")
    return out.select(*(columns or [key]))


# ------------------------------------------------------------------ rule suite

@dataclass(frozen=True)
class Rule:
    """One assertion on one table.

    kind: 'unique', 'not_null', 'unique_combination', 'accepted_values',
    'accepted_range', 'expression_is_true', 'matches_regex', 'relationships'.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    values: tuple = ()
    low: object = None
    high: object = None
    expression: Column | None = field(default=None, compare=False)
    label: str | None = None
    parent: str | None = None
    parent_key: str | None = None
    parent_filter: Column | None = field(default=None, compare=False)

    @property
    def column_name(self) -> str:
        return self.label or ",".join(self.columns)


def _breaks(rule: Rule) -> Column:
    """True for rows that break a row-level rule; NULL or false for the others."""
    c = F.col(rule.columns[0])
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "accepted_range":
        return ~c.between(rule.low, rule.high)
    if rule.kind == "accepted_values":
        return ~c.isin(*rule.values)
    if rule.kind == "expression_is_true":
        return ~rule.expression
    if rule.kind == "matches_regex":
        return ~c.rlike(rule.values[0] if rule.values else EMAIL_TEST_PATTERN)
    raise ValueError(rule.kind)


def _row_rule_failure(rule: Rule) -> Column:
    """Count of violations of a row-level rule, as an aggregate expression."""
    if rule.kind == "accepted_values":  # one failure per bad value, however many rows hold it
        return F.count_distinct(F.when(_breaks(rule), F.col(rule.columns[0])))
    return F.count_if(_breaks(rule))


ROW_RULES = {"not_null", "accepted_range", "accepted_values", "expression_is_true", "matches_regex"}
# Row rules whose failures add up over parts of a table.
ADDITIVE_RULES = ROW_RULES - {"accepted_values"}


def _parents(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The rows that a referential rule accepts as parents."""
    parent = tables[rule.parent]
    return parent if rule.parent_filter is None else parent.filter(rule.parent_filter)


def failing_records(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                    keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Records that break a rule: table_name, record_key (the table's key columns as
    text, joined by '|'; NULL without a key) and how many rules of either severity
    they break. Stored rows that share a key are listed as one record.
    """
    def found(rows: DataFrame, table: str, errors: Column, warnings: Column) -> DataFrame:
        key = F.concat_ws("|", *keys[table])
        complete = sum((F.col(k).isNull().cast("int") for k in keys[table]), F.lit(0)) == 0
        return rows.select(F.lit(table).alias("table_name"), F.when(complete, key).alias("record_key"),
                           errors.alias("error_rules"), warnings.alias("warn_rules"))

    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        def broken(severity: str) -> Column:
            return sum((F.coalesce(_breaks(r), F.lit(False)).cast("int") for r in rules
                        if r.table == table and r.kind in ROW_RULES and r.severity == severity), F.lit(0))

        parts.append(found(tables[table], table, broken(ERROR), broken(WARN)).filter("error_rules + warn_rules > 0"))
    for r in rules:
        if r.kind in ROW_RULES:
            continue
        rows = tables[r.table]
        if r.kind == "relationships":
            bad = orphans(rows, _parents(tables, r), r.columns[0], r.parent_key, rows.columns)
        else:
            repeated = unique(rows, r.columns[0]) if r.kind == "unique" else unique_combination(rows, r.columns)
            values = repeated.select(*[F.col(c).alias(f"_{c}") for c in r.columns])
            bad = rows.join(values, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in r.columns], "left_semi")
        parts.append(found(bad, r.table, F.lit(int(r.severity == ERROR)), F.lit(int(r.severity == WARN))))
    return reduce(DataFrame.union, parts).groupBy("table_name", "record_key").agg(
        F.sum("error_rules").cast("int").alias("error_rules"), F.sum("warn_rules").cast("int").alias("warn_rules"))


def count_by_file(rows: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Failures of row rules in each stored file: file, rule (its key in ``rules``), failures.
    They add up over files, so a file needs to be read once only."""
    counts = rows.groupBy(F.input_file_name().alias("file")).agg(*[F.count_if(_breaks(r)).alias(f"_{i}") for i, r in enumerate(rules.values())])
    pairs = [F.struct(F.lit(name).alias("rule"), F.col(f"_{i}").alias("failures")) for i, name in enumerate(rules)]
    return counts.select("file", F.inline(F.array(*pairs)))


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule], counted: Mapping[int, int] | None = None) -> DataFrame:
    """Grade every rule: (table_name, check_name, column_name, severity,
    failures, status). Status is 'pass' when nothing fails, else 'warn' or
    'fail' by severity; warnings do not fail a run. ``counted`` has the failures of
    rules, by their position, that needn't be evaluated."""
    parts: list[DataFrame] = []
    counted = counted or {}
    order = {id(r): i for i, r in enumerate(rules)}
    by_table: dict[str, list[Rule]] = {}
    for i, r in enumerate(rules):
        if r.kind in ROW_RULES and i not in counted:
            by_table.setdefault(r.table, []).append(r)

    def labelled(rule: Rule, failures: Column) -> Column:
        return F.struct(
            F.lit(order[id(rule)]).alias("_ord"),
            F.lit(rule.table).alias("table_name"), F.lit(rule.kind).alias("check_name"),
            F.lit(rule.column_name).alias("column_name"), F.lit(rule.severity).alias("severity"),
            failures.cast("bigint").alias("failures"))

    if counted:
        one = next(iter(tables.values())).sparkSession.range(1)
        parts.append(one.select(F.inline(F.array(*[labelled(rules[i], F.lit(n)) for i, n in counted.items()]))))
    for table, trs in by_table.items():
        agg = tables[table].agg(*[_row_rule_failure(r).alias(f"_f{i}") for i, r in enumerate(trs)])
        parts.append(agg.select(F.inline(F.array(*[labelled(r, F.col(f"_f{i}")) for i, r in enumerate(trs)]))))
    for r in rules:
        if r.kind == "unique":
            v = unique(tables[r.table], r.columns[0])
        elif r.kind == "unique_combination":
            v = unique_combination(tables[r.table], r.columns)
        elif r.kind == "relationships":
            v = orphans(tables[r.table], _parents(tables, r), r.columns[0], r.parent_key)
        else:
            continue
        parts.append(v.agg(F.count("*").alias("_n")).select(F.inline(F.array(labelled(r, F.col("_n"))))))
    # Every part has the same columns in the same order, so a positional union
    # (cheaper to analyse than by-name) is exact.
    graded = reduce(DataFrame.union, parts)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == WARN, F.lit("warn")).otherwise(F.lit("fail")))
    return graded.withColumn("status", status).orderBy("_ord").drop("_ord")


class QualityGateError(RuntimeError):
    """Raised when an error-severity rule fails."""


def failed_rules(graded: DataFrame) -> list[str]:
    """Names of failed error-severity rules (one small action)."""
    rows = graded.filter(F.col("status") == "fail").select("table_name", "check_name", "column_name").collect()
    return [f"{r.table_name}.{r.check_name}({r.column_name})" for r in rows]


def enforce(graded: DataFrame) -> None:
    """Fail the run when any error-severity rule failed (one small action)."""
    failed = failed_rules(graded)
    if failed:
        raise QualityGateError(f"{len(failed)} error-severity checks failed: {', '.join(failed)}")
