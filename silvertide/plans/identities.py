"""Customer accounts that belong to one person.

Two accounts are linked if they ever had the same email or phone, and links carry on
over any number of accounts. All landed versions of an account count, so a contact that
was changed later still links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from silvertide import specs
from silvertide.functions.email import EMAIL_TEST_PATTERN
from silvertide.plans.components import connected_components
from silvertide.plans.storage import configure
from silvertide.sources.bronze import read_landed

PHONE_DIGITS = 10  # compared from the end, so that country codes and leading zeros don't matter


def contacts(customers: DataFrame) -> DataFrame:
    """Each CUSTOMER_ID with every usable email and phone that it ever had, in the form
    that is compared. An email holds an at sign and a phone doesn't, so they never mix."""
    email, digits = F.btrim("EMAIL", F.lit(" \t\r\n")), F.regexp_replace("PHONE", "[^0-9]", "")
    usable = F.array(F.when(email.rlike(EMAIL_TEST_PATTERN), F.lower(email)),
                     F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))))
    return customers.select("CUSTOMER_ID", F.explode(usable).alias("contact")).dropna().distinct()


def link_accounts(customers: DataFrame) -> DataFrame:
    """One row per CUSTOMER_ID: person_id, the smallest id of the person's accounts, and
    account_count, how many there are.

    A contact links its accounts to the smallest of them, so one that many accounts share
    costs as many links as it has accounts, not as many as it has pairs of accounts.
    """
    held = contacts(customers)
    smallest = held.groupBy("contact").agg(F.min("CUSTOMER_ID").alias("v"))
    links = held.join(smallest, "contact").filter("CUSTOMER_ID > v").select(F.col("CUSTOMER_ID").alias("u"), "v").distinct()
    member = connected_components(links).withColumnRenamed("node", "CUSTOMER_ID")
    accounts = customers.select("CUSTOMER_ID").dropna().distinct().join(member, "CUSTOMER_ID", "left").select(
        "CUSTOMER_ID", F.coalesce("component", "CUSTOMER_ID").alias("person_id"))
    sizes = accounts.groupBy("person_id").agg(F.count("*").alias("account_count"))
    return accounts.join(sizes, "person_id").select("CUSTOMER_ID", "person_id", "account_count")


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind each landed customer account."""
    return link_accounts(read_landed(configure(spark), root, specs.CUSTOMERS))
