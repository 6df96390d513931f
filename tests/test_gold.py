from datetime import date, datetime
from decimal import Decimal

from silvertide.plans import gold


def test_acquisition_cost(spark):
    campaigns = spark.createDataFrame(
        [(1, "A", "email", Decimal("100.00")), (2, "B", "social", Decimal("-5.00")), (3, "C", "tv", None)],
        "CAMPAIGN_ID bigint, CAMPAIGN_NAME string, CHANNEL string, TOTAL_SPEND decimal(18,2)")
    regs = spark.createDataFrame(
        [(10, 1), (11, 1), (11, 1), (12, 2), (13, None), (None, 1)], "CUSTOMER_ID bigint, CAMPAIGN_ID bigint")
    got = {r.CAMPAIGN_ID: (r.registrations, r.customers, r.spend_per_customer)
           for r in gold.acquisition_cost(campaigns, regs).collect()}
    assert got == {1: (4, 2, 50.0), 2: (1, 1, -5.0), 3: (0, 0, None)}


def test_lifetime_value_and_nps(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("10.00"), datetime(2024, 1, 2)), (1, None, datetime(2024, 3, 1)), (None, Decimal("5.00"), None)],
        "CUSTOMER_ID bigint, TOTAL_AMOUNT decimal(18,2), ORDER_DATE timestamp_ntz")
    customers = spark.createDataFrame([(1, "retail"), (2, "guest")], "CUSTOMER_ID bigint, CUSTOMER_TYPE string")
    got = {r.CUSTOMER_ID: tuple(r)[2:] for r in gold.lifetime_value(orders, customers).collect()}
    assert got == {1: (2, Decimal("10.00"), datetime(2024, 1, 2), datetime(2024, 3, 1)), 2: (0, Decimal("0.00"), None, None)}
    surveys = spark.createDataFrame([(10, datetime(2024, 6, 3)), (5, datetime(2024, 6, 9)), (11, datetime(2024, 6, 9)),
                                     (8, datetime(2024, 6, 1)), (None, datetime(2024, 6, 1))],
                                    "NPS_SCORE int, RESPONSE_DATE timestamp_ntz")
    row = gold.nps_by_month(surveys).first()
    assert (row.month, row.responses, row.promoters, row.detractors, row.nps) == (date(2024, 6, 1), 3, 1, 1, 0.0)
