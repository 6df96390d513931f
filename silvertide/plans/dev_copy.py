"""A small, complete and masked copy of production for developers.

The copy starts from recent orders and takes in every record that they refer to, directly
or over others, so that joins in development find what they would find in production.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from silvertide import specs
from silvertide.context import RunContext
from silvertide.descriptions import described
from silvertide.functions.literals import ntz_lit
from silvertide.operators.filters import active
from silvertide.operators.governance import masked, tag_pii
from silvertide.plans.marts import current_rows
from silvertide.plans.replay import ANALYST, MONTH_END_RUN
from silvertide.plans.storage import Lake, schema_name

#: The columns of copied tables that refer to a table. Each table stands after all that refer to it.
REFERENCES = {
    "addresses": (("order_headers", "SHIPPING_ADDRESS_ID"), ("order_headers", "BILLING_ADDRESS_ID")),
    "customers": (("order_headers", "CUSTOMER_ID"), ("addresses", "CUSTOMER_ID")),
    "products": (("order_lines", "PRODUCT_ID"),),
    "brands": (("products", "BRAND_ID"),),
    "categories": (("products", "CATEGORY_ID"),),
}


def pick(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` is among the values of the one column of ``wanted``."""
    return rows.join(wanted.toDF(key).dropna().distinct(), key, "left_semi")


def with_ancestors(lake: Lake, rows: DataFrame, key: str, parent: str, wanted: DataFrame) -> DataFrame:
    """Rows named by ``wanted`` and all rows above them, one step per level of the tree.
    Rows that are their own ancestors end the search like a root."""
    links = lake.stage(rows.select(key, parent), "links")
    found = level = lake.stage(pick(links, key, wanted), "level")
    while not level.isEmpty():
        level = lake.stage(pick(links, key, level.select(parent)).join(found, key, "left_anti"), "level")
        found = found.union(level)
    return pick(rows, key, found.select(key))


def copy_for_development(lake: Lake, production: Mapping[str, DataFrame], since: date, ctx: RunContext) -> dict[str, DataFrame]:
    """Store the copy in the schemas of the development environment ``ctx.env`` and return its tables.

    ``production`` holds the current rows of each table. Personal data is masked before it is
    written. References to rows that production doesn't have stay as they are.
    """
    copied: dict[str, DataFrame] = {}

    def store(name: str, rows: DataFrame) -> None:
        spec = specs.spec(name)
        hidden = tag_pii(masked(tag_pii(rows, spec.pii), ANALYST), spec.pii)
        copied[name] = lake.write(hidden, schema_name(ctx.env, spec.silver_schema), spec.model, ctx.run_id, spec.description,
                                  described(rows.columns))

    store("order_headers", production["order_headers"].filter(F.col("ORDER_DATE") >= ntz_lit(since)))
    store("order_lines", pick(production["order_lines"], "ORDER_ID", copied["order_headers"].select("ORDER_ID")))
    for name, columns in REFERENCES.items():
        wanted = reduce(DataFrame.union, [copied[table].select(column) for table, column in columns])
        key = specs.spec(name).keys[0]
        store(name, with_ancestors(lake, production[name], key, "PARENT_CATEGORY_ID", wanted) if name == "categories"
              else pick(production[name], key, wanted))
    lake.discard_staged()
    return copied


def dev_copy(spark: SparkSession, root: str) -> DataFrame:
    """Key of every record copied for the orders of the last 90 days."""
    ctx = MONTH_END_RUN.with_(env="dev")
    production = {name: active(current_rows(spark, root, specs.spec(name))) for name in ("order_headers", "order_lines", *REFERENCES)}
    copied = copy_for_development(Lake.fresh(spark, "dev-copy"), production, ctx.run_date - timedelta(days=ctx.dev_window_days), ctx)
    return reduce(DataFrame.union, [rows.select(F.lit(name).alias("table_name"), F.col(specs.spec(name).keys[0]).cast("string").alias("record_key"))
                                    for name, rows in copied.items()])
