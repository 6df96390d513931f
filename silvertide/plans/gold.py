"""Gold analytics over the Silver tables.

Each job aggregates its fact rows per key before joining, so partial
aggregation runs before the shuffle: a hot key (such as a guest account
holding many orders) costs one row per map task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per current customer: order count, revenue, first and last order date.

    ``orders`` are Silver order headers (live, not cancelled or returned);
    customers without orders get 0 orders and 0 revenue.
    """
    per_customer = (orders.filter(F.col("CUSTOMER_ID").isNotNull())
                    .groupBy("CUSTOMER_ID")
                    .agg(F.count("*").alias("orders"), F.sum("TOTAL_AMOUNT").alias("revenue"),
                         F.min("ORDER_DATE").alias("first_order_date"),
                         F.max("ORDER_DATE").alias("last_order_date")))
    out = customers.select("CUSTOMER_ID", "CUSTOMER_TYPE").join(per_customer, "CUSTOMER_ID", "left")
    return out.select(
        "CUSTOMER_ID", "CUSTOMER_TYPE",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"),
        "first_order_date", "last_order_date")


def acquisition_cost(campaigns: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per campaign: spend, sign-ups and distinct customers attributed to it,
    and spend per acquired customer (NULL when none)."""
    per_campaign = (registrations.filter(F.col("CAMPAIGN_ID").isNotNull())
                    .groupBy("CAMPAIGN_ID")
                    .agg(F.count("*").alias("registrations"),
                         F.count_distinct("CUSTOMER_ID").alias("customers")))
    out = campaigns.select("CAMPAIGN_ID", "CAMPAIGN_NAME", "CHANNEL", "TOTAL_SPEND").join(
        per_campaign, "CAMPAIGN_ID", "left")
    customers = F.coalesce("customers", F.lit(0).cast("bigint"))
    return out.select(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", "CHANNEL", "TOTAL_SPEND",
        F.coalesce("registrations", F.lit(0).cast("bigint")).alias("registrations"),
        customers.alias("customers"),
        F.when(customers > 0, F.col("TOTAL_SPEND").cast("double") / customers.cast("double"))
        .alias("spend_per_customer"))


def nps_by_month(surveys: DataFrame) -> DataFrame:
    """Net promoter score per response month over valid scores (0 to 10):
    promoters score 9-10, detractors 0-6; NPS = 100 * (promoters - detractors) / responses."""
    s = F.col("NPS_SCORE")
    valid = surveys.filter(s.between(0, 10) & F.col("RESPONSE_DATE").isNotNull())
    per_month = valid.groupBy(F.trunc(F.to_date("RESPONSE_DATE"), "month").alias("month")).agg(
        F.count("*").alias("responses"),
        F.count_if(s >= 9).alias("promoters"),
        F.count_if(s <= 6).alias("detractors"))
    nps = (F.col("promoters") - F.col("detractors")).cast("double") * F.lit(100.0) / F.col("responses").cast("double")
    return per_month.select("month", "responses", "promoters", "detractors", nps.alias("nps"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by first-order month (cohort) and the share of each cohort
    ordering again k months later.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with many orders in a month counts once and a hot customer
    costs one row per month.
    """
    month = F.trunc(F.to_date("ORDER_DATE"), "month")
    active_months = (orders.filter(F.col("CUSTOMER_ID").isNotNull() & F.col("ORDER_DATE").isNotNull())
                     .select("CUSTOMER_ID", month.alias("month")).distinct())
    first = active_months.groupBy("CUSTOMER_ID").agg(F.min("month").alias("cohort_month"))
    joined = active_months.join(first, "CUSTOMER_ID")
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count("*").alias("customers"))
    size = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return counts.join(size, "cohort_month").select(
        "cohort_month", "months_since_first", "customers", "cohort_size",
        (F.col("customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"))


def revenue_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Line revenue and quantity per month, product category and its parent.

    Lines are aggregated per (product, month) before joining the item master
    and the category tree, so a product on many lines (an add-on) costs one
    row per month. Lines of unknown products or categories are reported
    under NULL names rather than dropped; categories that share a name stay
    apart by their ids.
    """
    month = F.trunc(F.to_date("CREATED_DATE"), "month")
    per_product = (lines.groupBy(F.col("PRODUCT_ID"), month.alias("month"))
                   .agg(F.sum("LINE_AMOUNT").alias("revenue"), F.sum("QUANTITY").alias("quantity"),
                        F.count("*").alias("lines")))
    items = products.select(F.col("INVENTORY_ITEM_ID").alias("PRODUCT_ID"), "CATEGORY_ID")
    cats = categories.select("CATEGORY_ID", "CATEGORY_NAME", "PARENT_CATEGORY_ID")
    parents = categories.select(F.col("CATEGORY_ID").alias("PARENT_CATEGORY_ID"),
                                F.col("CATEGORY_NAME").alias("PARENT_CATEGORY_NAME"))
    j = (per_product.join(items, "PRODUCT_ID", "left").join(cats, "CATEGORY_ID", "left")
         .join(parents, "PARENT_CATEGORY_ID", "left"))
    return j.groupBy("month", "PARENT_CATEGORY_ID", "PARENT_CATEGORY_NAME", "CATEGORY_ID", "CATEGORY_NAME").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines"))
