from datetime import date, datetime

from silvertide import specs
from silvertide.context import RunContext
from silvertide.plans.dev_copy import copy_for_development
from tests.conftest import day

RUN = RunContext(day(20), "copy", env="dev")


def production(spark):
    made = {
        "order_headers": ("ORDER_ID bigint, CUSTOMER_ID bigint, SHIPPING_ADDRESS_ID bigint, BILLING_ADDRESS_ID bigint, ORDER_DATE timestamp_ntz",
                          [(1, 1, 11, 12, datetime(2024, 1, 5)), (2, 2, 13, 13, datetime(2023, 1, 5)), (3, 99, None, 11, datetime(2024, 1, 1)),
                           (4, 1, 11, 11, None)]),
        "order_lines": ("LINE_ID string, ORDER_ID bigint, PRODUCT_ID bigint", [("1-1", 1, 21), ("2-1", 2, 22), ("3-1", 3, None), ("3-2", 3, 21)]),
        # Contacts made up for the test.
        "customers": ("CUSTOMER_ID bigint, EMAIL string, DATE_OF_BIRTH date, PHONE string, FIRST_NAME string, LAST_NAME string",
                      [(i, "a@example.com", date(1990, 5, 6), None, "A", "B") for i in (1, 2, 3)]),
        "addresses": ("ADDRESS_ID bigint, CUSTOMER_ID bigint, STREET_LINE_1 string, STREET_LINE_2 string, LANDMARK string, PINCODE string, "
                      "PHONE string", [(a, c, "1 High Street", None, None, "1", "2") for a, c in ((11, 1), (12, 3), (13, 2))]),
        "products": ("INVENTORY_ITEM_ID bigint, CATEGORY_ID bigint, BRAND_ID bigint", [(21, 31, 41), (22, 35, 42), (None, 35, 42)]),
        "categories": ("CATEGORY_ID bigint, PARENT_CATEGORY_ID bigint", [(31, 32), (32, 33), (33, 32), (34, 31), (35, None)]),
        "brands": ("BRAND_ID bigint", [(41,), (42,)]),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in made.items()}


def test_copy_holds_all_that_recent_orders_refer_to_and_hides_people(spark, lake):
    copied = copy_for_development(lake, production(spark), date(2024, 1, 1), RUN)
    keys = {name: {r[0] for r in rows.select(specs.spec(name).keys[0]).collect()} for name, rows in copied.items()}
    assert keys == {"order_headers": {1, 3}, "order_lines": {"1-1", "3-1", "3-2"}, "addresses": {11, 12}, "customers": {1, 3},
                    "products": {21}, "brands": {41}, "categories": {31, 32, 33}}  # 32 and 33 are each other's parents
    stored = lake.read("dev_SILVER_CRM", specs.CUSTOMERS.model).collect()
    assert {(r.EMAIL, r.PHONE, r.DATE_OF_BIRTH) for r in stored} == {("***MASKED***", "***MASKED***", date(1990, 1, 1))}
    assert {r.STREET_LINE_1 for r in lake.read("dev_SILVER_ERP", specs.ADDRESSES.model).collect()} == {"***MASKED***"}
    assert not lake.exists("SILVER_CRM", specs.CUSTOMERS.model)


def test_copy_of_nothing_recent_is_empty(spark, lake):
    copied = copy_for_development(lake, production(spark), date(2030, 1, 1), RUN)
    assert len(copied) == 7 and all(rows.isEmpty() for rows in copied.values())
