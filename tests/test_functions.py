from datetime import date, datetime

from pyspark.sql import functions as F
from silvertide.functions.masking import MASK_TEXT, mask_date, mask_string
from silvertide.functions.timestamps import parse_text_timestamp


def test_text_dates(spark):
    cases = {
        "2024-01-02": datetime(2024, 1, 2),
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04:05.123456": datetime(2024, 1, 2, 3, 4, 5, 123456),
        "2024-01-02 03:04:05+05:30": datetime(2024, 1, 2, 3, 4, 5),
        "2024-02-30 10:00:00": None, "2024-13-01": None, "31/05/2024": None, "n/a": None, "TBD": None,
        "": None, "2024": None, "0000-00-00 00:00:00": None, " 2024-01-02": None, "2024-01-02\n": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_text_timestamp("t").alias("p")).collect()}
    assert got == cases


def test_masking(spark):
    df = spark.createDataFrame([("x", date(1990, 5, 6)), (None, None)], "s string, d date")
    rows = df.select(mask_string(F.col("s"), False).alias("s"), mask_date(F.col("d"), False).alias("d")).collect()
    assert [tuple(r) for r in rows] == [(MASK_TEXT, date(1990, 1, 1)), (MASK_TEXT, None)]
    same = df.select(mask_string(F.col("s"), True).alias("s"), mask_date(F.col("d"), True).alias("d")).collect()
    assert [tuple(r) for r in same] == [("x", date(1990, 5, 6)), (None, None)]


def test_fallback_formats(spark):
    df = spark.createDataFrame([("31/05/2024",), ("2024-05-31",), ("TBD",)], "t string")
    got = [r.p for r in df.select(parse_text_timestamp("t", ["dd/MM/yyyy"]).alias("p")).collect()]
    assert got == [datetime(2024, 5, 31), datetime(2024, 5, 31), None]
