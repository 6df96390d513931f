import random
from datetime import date, datetime
from decimal import Decimal

from silvertide.plans.forecast import forecast_value

ORDERS = "CUSTOMER_ID bigint, TOTAL_AMOUNT decimal(18,2), ORDER_DATE timestamp_ntz"


def test_forecast_beats_repeating_the_last_month(spark, lake):
    """Made-up customers with a habit each and noisy months; the last month is held out."""
    rng = random.Random(4)
    habits = {c: rng.uniform(20, 400) for c in range(80)} | {999: 90_000.0}
    months = [datetime(2023 + m // 12, m % 12 + 1, 9) for m in range(18)]
    value = {(c, m): Decimal(round(h * rng.uniform(0.4, 1.6), 2)).quantize(Decimal("0.01")) for c, h in habits.items() for m in months}
    orders = spark.createDataFrame([(c, v, m) for (c, m), v in value.items()] + [(None, Decimal(5), months[0]), (1, None, None)], ORDERS)
    got = {r.CUSTOMER_ID: r for r in forecast_value(orders, date(2024, 6, 1), lake).collect()}
    assert set(got) == set(habits)
    miss = lambda guess: sum(abs(guess(c) - float(value[c, months[17]])) for c in range(80))
    assert miss(lambda c: got[c].forecast_value) < 0.85 * miss(lambda c: got[c].last_month_value)


def test_forecast_without_a_past_to_learn_from(spark, lake):
    orders = spark.createDataFrame([(1, Decimal(120), datetime(2024, 5, 3)), (2, Decimal(7), datetime(2024, 6, 3))], ORDERS)
    assert [(r.CUSTOMER_ID, r.forecast_value) for r in forecast_value(orders, date(2024, 6, 1), lake).collect()] == [(1, 10.0)]
    assert forecast_value(orders.limit(0), date(2024, 6, 1), lake).collect() == []
