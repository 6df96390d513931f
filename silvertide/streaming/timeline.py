"""A Gold timeline of what customers did, kept current by one stream per landed table.

Each micro-batch adds its events as a partition of its own; the timeline is a view that takes
the newest version of every record. So streams don't wait for each other, late rows change
nothing, a deletion counts even if it lands first, and repeated batches or streams add nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import DELETED, SYNCED
from silvertide.functions.timestamps import to_timestamp_ntz
from silvertide.plans.storage import BATCH, Lake, configure, run_concurrently
from silvertide.sources.bronze import stream_landed
from silvertide.streaming.jobs import batch_name, stream_into

GOLD_SCHEMA = "GOLD"
TIMELINE = "customer_timeline"


class EventSource(NamedTuple):
    """A landed table whose records are events, and its columns for their time and detail."""
    spec: specs.TableSpec
    time: str
    detail: str


SOURCES = (
    EventSource(specs.REGISTRATION_SOURCES, "REGISTRATION_DATE", "CHANNEL"),
    EventSource(specs.ORDER_HEADERS, "ORDER_DATE", "ORDER_STATUS"),
    EventSource(specs.INTERACTIONS, "INTERACTION_DATE", "INTERACTION_TYPE"),
    EventSource(specs.SURVEYS, "RESPONSE_DATE", "SURVEY_TYPE"),
)


def events(landed: DataFrame, source: EventSource) -> DataFrame:
    """The newest landed row of each record, as an event with its version and delete flag."""
    fields = [F.col("CUSTOMER_ID"), to_timestamp_ntz(landed, source.time).alias("event_time"), F.col(source.detail).alias("detail")]
    deleted = F.coalesce(DELETED, F.lit(False)).alias(DELETED)
    rows = landed.select(F.lit(source.spec.name).alias("source"), F.col(source.spec.keys[0]).alias("record_id"), SYNCED, deleted, *fields)
    return newest(rows)


def newest(rows: DataFrame) -> DataFrame:
    """One row per record: the one that landed last."""
    key = ["source", "record_id"]
    last = rows.groupBy(*key).agg(F.max(F.struct(*[c for c in rows.columns if c not in key])).alias("last"))
    return last.select(*key, "last.*")


def timeline_batch_handler(lake: Lake, source: EventSource):
    """foreachBatch function adding one micro-batch's events to the timeline."""
    def handle(batch: DataFrame, epoch: int) -> None:
        lake.put(events(batch, source).withColumn(BATCH, F.lit(batch_name(batch, epoch))), GOLD_SCHEMA, TIMELINE, BATCH)

    return handle


def read_timeline(lake: Lake) -> DataFrame:
    """source, record_id, CUSTOMER_ID, event_time and detail of every record that is live and names a customer."""
    live = newest(lake.read(GOLD_SCHEMA, TIMELINE)).filter(~F.col(DELETED) & F.col("CUSTOMER_ID").isNotNull())
    return live.select("source", "record_id", "CUSTOMER_ID", "event_time", "detail")


def stream_timeline(lake: Lake, root: str, files_per_batch: int | None = None) -> None:
    """Bring the timeline up to date with what has landed: the streams run side by side, each with
    its progress in a checkpoint of its own."""
    def follow(source: EventSource) -> None:
        landed = stream_landed(lake.spark, root, source.spec, files_per_batch)
        stream_into(lake, landed, timeline_batch_handler(lake, source), f"{lake.root}/_checkpoints/timeline-{source.spec.name}")

    run_concurrently({source.spec.name: (lambda source=source: follow(source)) for source in SOURCES})


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups, orders, contacts and survey answers of every customer."""
    lake = Lake.fresh(configure(spark), "customer-timeline")
    stream_timeline(lake, root)
    return read_timeline(lake)
