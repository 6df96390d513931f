import pytest
from pyspark.sql import functions as F

# Odd texts, made up for the tests: null, empty, blank, short, repeated and non-Latin ones.
ODD = [None, "", " \n\t ", "a", "One. Two,\x0bthree!\x1cfour", "ÀÉ naïve Straße 漢字 café", "\x00\x01 nul", "the the the the the the",
       "x" * 3000, "1 2 3 4 5 6 7 8 9 10 11 12 13"]


@pytest.fixture()
def documents(spark):
    """Builds documents from texts, numbered from 0, with columns that operators
    might use themselves."""
    def build(texts, **columns):
        rows = [(i, t, "en", f"host{i % 2}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
        frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
        return frame.withColumns({"id": F.lit("x"), "kept": F.lit(1), "part": F.lit(None).cast("int"), **columns})
    return build


@pytest.fixture()
def odd(documents):
    return documents(ODD + ODD[:4])
