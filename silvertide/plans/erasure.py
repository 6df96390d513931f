"""Erasing personal data from every stored layer.

A column counts as personal if its table's specification tags it. In all rows of the customers
to forget, older versions included, these columns become NULL; the rows themselves, and so every
figure that doesn't need a person, stay. Only partitions that hold such rows are written again,
and Spark removes the files they replace.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.context import DELETED
from silvertide.operators.dedup import latest_per_key
from silvertide.plans.checks import AUDIT_SCHEMA
from silvertide.plans.history import CHANGES
from silvertide.plans.storage import Lake
from silvertide.specs import TableSpec


def forgotten(customers: DataFrame) -> DataFrame:
    """Keys of the customers whose latest landed row says that the source deleted them."""
    latest = latest_per_key(customers.select("CUSTOMER_ID", "_FIVETRAN_SYNCED", DELETED), ["CUSTOMER_ID"])
    return latest.filter(F.col(DELETED) & F.col("CUSTOMER_ID").isNotNull()).select("CUSTOMER_ID")


def count_values(rows: DataFrame, columns: Sequence[str], people: DataFrame, table: str) -> DataFrame:
    """Per column: values that belong to ``people`` (erased_values) and all others (kept_values)."""
    marked = rows.join(people.withColumn("_gone", F.lit(True)), "CUSTOMER_ID", "left")
    counts = marked.agg(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNotNull() & F.col("_gone").isNotNull()).alias("erased_values"),
                                   F.count_if(F.col(c).isNotNull() & F.col("_gone").isNull()).alias("kept_values")).alias(c) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*columns)))


def erase(lake: Lake, schema: str, table: str, part: str, columns: Sequence[str], people: DataFrame) -> None:
    """Set ``columns`` to NULL in the stored rows of ``people``, tags and all other data unchanged."""
    rows = lake.rows(schema, table, part)
    partitions = [c for c in rows.columns if c.startswith("_in_")]
    held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    outer = F.col(partitions[0])
    touched = [r[0] for r in rows.filter(held).join(people, "CUSTOMER_ID", "left_semi").select(outer).distinct().collect()]
    if not touched:
        return
    marked = rows.filter(outer.isin(*touched)).join(people.withColumn("_gone", F.lit(True)), "CUSTOMER_ID", "left")
    cleared = marked.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in columns}).select(*rows.columns)
    for c in columns:  # the column keeps its tag and description
        cleared = cleared.withMetadata(c, rows.schema[c].metadata)
    lake.put(cleared, schema, table, *partitions, part=part)


def erase_everywhere(lake: Lake, stored: Sequence[tuple[str, str, str, TableSpec]], people: DataFrame, run_id: str) -> DataFrame:
    """Erase from each stored table: (name in the report, schema, table, specification).

    Returns table_name, column_name, erased_values and kept_values. They are counted before the
    erasure and stored, as the values themselves are gone afterwards. Erasing again finds nothing.
    """
    people = lake.stage(people, "erasure-people")
    counts = reduce(DataFrame.union, [count_values(lake.read(schema, table), list(spec.pii), people, name) for name, schema, table, spec in stored])
    report = lake.write(counts, AUDIT_SCHEMA, "erasures", run_id)
    for _, schema, table, spec in stored:
        for part in ("rows", CHANGES):
            if lake.partition_values(schema, table, part):
                erase(lake, schema, table, part, list(spec.pii), people)
    lake.discard_staged()
    return report
