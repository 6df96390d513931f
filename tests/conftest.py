import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

from silvertide.plans.storage import Lake, configure
from silvertide.specs import TableSpec


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="silvertide-test-"))


def day(n: int, hour: int = 0) -> datetime:
    """Midnight (or ``hour``) of day n of January 2024, UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=n - 1, hours=hour)


# A small staging model used by the edge-case tests.
TOY = TableSpec(
    name="toy", system="erp", source_table="TOY", model="stg_toy",
    columns="ID bigint, NAME string, ORDER_STATUS string, LAST_MODIFIED_DATE string",
    keys=("ID",), status_col="ORDER_STATUS",
)


def rows_df(spark, spec_or_schema, rows):
    """Frame with the spec's landed schema; missing fields are NULL."""
    schema = spec_or_schema.schema if isinstance(spec_or_schema, TableSpec) else spec_or_schema
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
