"""Forecast of each customer's order value in the coming month."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.plans.marts import live_rows
from silvertide.plans.replay import MONTH_END
from silvertide.plans.storage import Lake

LOOKBACK_MONTHS = 12
TRAINING_MONTHS = 6
FEATURES = ("value_1", "value_3", "value_12", "orders_12", "months_idle")


def _month(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def past_behaviour(monthly: DataFrame, first: int, last: int) -> DataFrame:
    """What each customer did in the year before each month from ``first`` to ``last``.
    ``monthly`` has one row per customer and month with its value and orders."""
    target = F.explode(F.sequence(F.greatest(F.col("month") + 1, F.lit(first)),
                                  F.least(F.col("month") + LOOKBACK_MONTHS, F.lit(last))))
    due = monthly.filter((F.col("month") < last) & (F.col("month") >= first - LOOKBACK_MONTHS))
    age = F.col("target") - F.col("month")
    value = lambda months: F.sum(F.when(age <= months, F.col("value")).otherwise(0.0))
    return due.withColumn("target", target).groupBy("CUSTOMER_ID", "target").agg(
        value(1).alias("value_1"), value(3).alias("value_3"), value(LOOKBACK_MONTHS).alias("value_12"),
        F.sum("orders").cast("double").alias("orders_12"), F.min(age).cast("double").alias("months_idle"))


def forecast_value(orders: DataFrame, coming: date, lake: Lake) -> DataFrame:
    """Expected order value of every customer with an order in the year before the month
    of ``coming``: a linear model of past behaviour, trained on the six months before.

    Large accounts vary more, so a row's weight falls with the value of its year; one
    account with very many orders doesn't set the model. Without rows to learn from, the
    forecast is a twelfth of the past year's value.
    """
    month = coming.year * 12 + coming.month - 1
    day = F.col("ORDER_DATE")
    monthly = lake.stage(orders.filter(F.col("CUSTOMER_ID").isNotNull() & (_month(day) < month)).groupBy(
        "CUSTOMER_ID", _month(day).alias("month")).agg(
        F.sum(F.coalesce("TOTAL_AMOUNT", F.lit(0))).cast("double").alias("value"), F.count("*").alias("orders")), "monthly-value")
    outcome = monthly.select("CUSTOMER_ID", F.col("month").alias("target"), F.col("value").alias("outcome"))
    lessons = past_behaviour(monthly, month - TRAINING_MONTHS, month - 1).join(outcome, ["CUSTOMER_ID", "target"], "left").select(
        *FEATURES, F.coalesce("outcome", F.lit(0.0)).alias("outcome"), (1 / (1 + F.abs("value_12"))).alias("weight"))
    now = past_behaviour(monthly, month, month)
    if lessons.isEmpty():
        expected = now.withColumn("prediction", F.col("value_12") / LOOKBACK_MONTHS)
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                                 LinearRegression(labelCol="outcome", weightCol="weight", regParam=1e-6)]).fit(lessons)
        expected = model.transform(now)
    return expected.select("CUSTOMER_ID", F.lit(coming.replace(day=1)).alias("forecast_month"),
                           F.greatest("prediction", F.lit(0.0)).alias("forecast_value"),
                           F.col("value_1").alias("last_month_value"), F.col("value_12").alias("last_year_value"))


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast for every live customer; 0 for those without an order in the last year."""
    orders = live_rows(spark, root, specs.ORDER_HEADERS, "CUSTOMER_ID", "TOTAL_AMOUNT", "ORDER_DATE")
    forecast = forecast_value(orders, MONTH_END.date(), Lake.fresh(spark, "forecast"))
    return live_rows(spark, root, specs.CUSTOMERS).select("CUSTOMER_ID").join(forecast, "CUSTOMER_ID", "left").select(
        "CUSTOMER_ID", F.lit(MONTH_END.date()).alias("forecast_month"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("forecast_value", "last_month_value", "last_year_value")])
