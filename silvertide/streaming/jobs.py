"""Streaming jobs: Silver staging upserts, history, and change-feed replication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silvertide.context import SYNCED, RunContext
from silvertide.operators.merge import split_by_keys
from silvertide.plans.history import extend_with_batch
from silvertide.plans.replicas import add_changes
from silvertide.plans.staging import merge_delta, stage_delta
from silvertide.plans.storage import Lake, schema_name
from silvertide.specs import TableSpec
from silvertide.streaming.runner import AVAILABLE_NOW, start


def batch_name(batch: DataFrame, epoch: int) -> str:
    """Identity of a micro-batch: its stream's id, which the checkpoint keeps, and its number.

    A restarted stream repeats its last batch under the same name. One that begins again with a
    new checkpoint has a new id, so its batches are never taken for those of another stream.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"batch-{stream}-{epoch:08d}"


def newer_or_equal(delta: DataFrame, target: DataFrame | None, keys, delta_sync: str, target_sync: str) -> DataFrame:
    """Delta rows at least as new as the stored row of their key (only stored
    rows of the delta's keys are read past the semi-join)."""
    if target is None:
        return delta
    touched, _ = split_by_keys(target.select(*keys, target_sync), delta, keys)
    stored = touched.groupBy(*keys).agg(F.max(target_sync).alias("_stored_sync"))
    j = delta.join(stored, list(keys), "left")
    return j.filter(F.col("_stored_sync").isNull() | (F.col(delta_sync) >= F.col("_stored_sync"))).drop("_stored_sync")


def staging_batch_handler(lake: Lake, spec: TableSpec, env: str = "prod"):
    """foreachBatch function upserting one landed micro-batch into Silver, by the steps of a staging run."""
    schema = schema_name(env, spec.silver_schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        run_id = batch_name(batch, epoch)
        if lake.has_run(schema, spec.model, run_id):
            return
        ctx = RunContext(as_of=datetime.now(timezone.utc), run_id=run_id, env=env)
        delta, _ = stage_delta(batch, spec, ctx, mark=None)
        latest = lake.latest(schema, spec.model)
        target = None if latest is None else lake.read_version(latest)
        run_lake = Lake(lake.spark, lake.root)
        delta = run_lake.stage(delta, f"{spec.model}-{run_id}")
        delta = newer_or_equal(delta, target, spec.keys, "_bronze_sync_timestamp", "_bronze_sync_timestamp")
        merge_delta(run_lake, schema, spec, latest, delta, run_id)
        run_lake.discard_staged()

    return handle


def history_batch_handler(lake: Lake, spec: TableSpec, env: str = "prod", updated_at: str = SYNCED):
    """foreachBatch function adding to a history the versions that one micro-batch opens or closes.
    Absence from a batch is not a delete."""
    schema = schema_name(env, spec.silver_schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        extend_with_batch(lake, schema, batch, spec, updated_at, batch_name(batch, epoch))

    return handle


def replication_batch_handler(lake: Lake, spec: TableSpec):
    """foreachBatch function adding one batch of landed changes to a replica."""
    return lambda batch, epoch: add_changes(lake, batch, spec, batch_name(batch, epoch))


def stream_into(lake: Lake, stream: DataFrame, handler, checkpoint: str, trigger: str = AVAILABLE_NOW):
    """Run a handler over a landed stream; with 'available_now' it returns
    after all landed data is processed, otherwise the running query."""
    q = start(stream, handler, checkpoint, trigger)
    if trigger == AVAILABLE_NOW:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
