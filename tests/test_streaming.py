"""Streams over several landed files give the batch result; restarts resume."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from silvertide import specs
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.filters import active
from silvertide.operators.history import current
from silvertide.plans.storage import Lake
from silvertide.sources.bronze import read_landed, stream_landed
from silvertide.streaming.jobs import (history_batch_handler, staging_batch_handler,
                                       stream_into)


def _land_in_pieces(src_root, spec, pieces):
    """Copy a landed table into ``pieces`` files, in landing (file) order."""
    folder = tempfile.mkdtemp(prefix="silvertide-landing-")
    os.mkdir(f"{folder}/{spec.name}.parquet")
    table = pq.read_table(f"{src_root}/{spec.name}.parquet")
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(table.slice(i * step, step), f"{folder}/{spec.name}.parquet/part-{i:03d}.parquet")
    return folder, table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, str(v)) for v in t])


def test_stream_staging_equals_latest_live_rows(spark, sf_small):
    spec = specs.INTERACTIONS
    folder, _ = _land_in_pieces(sf_small, spec, 3)
    lake = Lake(spark, tempfile.mkdtemp(prefix="silvertide-stream-"))
    stream_into(lake, stream_landed(spark, folder, spec, files_per_batch=1), staging_batch_handler(lake, spec),
                f"{lake.root}/_checkpoints/s")
    got = lake.read(spec.silver_schema, spec.model)
    want = latest_per_key(active(read_landed(spark, sf_small, spec)), spec.keys)
    assert got.count() == want.count()
    pairs = {(r.INTERACTION_ID, r._bronze_sync_timestamp) for r in got.collect()}
    assert pairs == {(r.INTERACTION_ID, r._FIVETRAN_SYNCED) for r in want.collect()}


def test_stream_history_current_versions(spark, sf_small):
    spec = specs.CUSTOMERS
    folder, _ = _land_in_pieces(sf_small, spec, 3)
    lake = Lake(spark, tempfile.mkdtemp(prefix="silvertide-stream-"))
    stream_into(lake, stream_landed(spark, folder, spec, files_per_batch=1), history_batch_handler(lake, spec),
                f"{lake.root}/_checkpoints/h")
    h = lake.read(spec.silver_schema, spec.model)
    cur = current(h)
    want = latest_per_key(read_landed(spark, sf_small, spec), spec.keys)
    assert _sorted(cur.select(*want.columns).collect()) == _sorted(want.collect())
    keys = [r.CUSTOMER_ID for r in cur.collect()]
    assert len(keys) == len(set(keys))


def test_two_streams_into_one_table_lose_nothing(spark, sf_small):
    """Each stream brings half of the files, numbers its batches from 0 and has its own checkpoint."""
    for spec, handler in ((specs.INTERACTIONS, staging_batch_handler), (specs.CUSTOMERS, history_batch_handler)):
        lake = Lake(spark, tempfile.mkdtemp(prefix="silvertide-stream-"))
        table = pq.read_table(f"{sf_small}/{spec.name}.parquet")
        for half in range(2):
            folder = tempfile.mkdtemp(prefix="silvertide-landing-")
            pq.write_table(table.take(list(range(half, table.num_rows, 2))), f"{folder}/{spec.name}.parquet")
            for _ in range(2):
                stream_into(lake, stream_landed(spark, folder, spec), handler(lake, spec), f"{lake.root}/_checkpoints/{half}")
        stored = lake.read(spec.silver_schema, spec.model)
        landed = read_landed(spark, sf_small, spec)
        if spec is specs.CUSTOMERS:
            stored, want = current(stored), latest_per_key(landed, spec.keys)
        else:
            want = latest_per_key(active(landed), spec.keys)
        time = "_bronze_sync_timestamp" if "_bronze_sync_timestamp" in stored.columns else "_FIVETRAN_SYNCED"
        assert _sorted(stored.select(*spec.keys, time).collect()) == _sorted(want.select(*spec.keys, "_FIVETRAN_SYNCED").collect())


def test_a_stream_leaves_out_excluded_orders(spark, sf_small):
    lake = Lake(spark, tempfile.mkdtemp(prefix="silvertide-stream-"))
    spec = specs.ORDER_HEADERS
    stream_into(lake, stream_landed(spark, sf_small, spec), staging_batch_handler(lake, spec), f"{lake.root}/_checkpoints/o")
    stored = lake.read(spec.silver_schema, spec.model)
    assert stored.count() > 0
    assert stored.filter("ORDER_STATUS is null or ORDER_STATUS in ('Cancelled', 'Returned')").count() == 0
