"""The customer timeline equals the newest landed row of each record, however rows arrive."""

import random

from silvertide.streaming import timeline
from silvertide.streaming.jobs import stream_into
from silvertide.sources.bronze import stream_landed

from .conftest import day, rows_df


def test_timeline_follows_four_streams(spark, lake, tmp_path):
    draw = random.Random(3)
    expected = {}
    for source in timeline.SOURCES:
        spec, newest = source.spec, {}
        rows = [{spec.keys[0]: draw.randrange(12), "CUSTOMER_ID": draw.choice([None, 1, 2]), source.time: draw.choice(["2024-01-05", "TBD"]),
                 source.detail: draw.choice("abc"), "_FIVETRAN_SYNCED": day(1 + i % 28, i // 28), "_FIVETRAN_DELETED": draw.choice([None, False, False, True])}
                for i in range(60)]
        for r in sorted(rows, key=lambda r: r["_FIVETRAN_SYNCED"]):
            newest[r[spec.keys[0]]] = r
        for key, r in newest.items():
            if not r["_FIVETRAN_DELETED"] and r["CUSTOMER_ID"]:
                expected[spec.name, key] = (r["CUSTOMER_ID"], 5 if r[source.time] != "TBD" else None, r[source.detail])
        draw.shuffle(rows)
        for part in range(3):
            rows_df(spark, spec, rows[part::3] + rows[:2]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{spec.name}.parquet")

    def found():
        return {(r.source, r.record_id): (r.CUSTOMER_ID, r.event_time and r.event_time.day, r.detail) for r in timeline.read_timeline(lake).collect()}

    timeline.stream_timeline(lake, str(tmp_path), files_per_batch=1)
    assert found() == expected
    batches = lake.partition_values(timeline.GOLD_SCHEMA, timeline.TIMELINE)
    timeline.stream_timeline(lake, str(tmp_path))
    assert lake.partition_values(timeline.GOLD_SCHEMA, timeline.TIMELINE) == batches
    again = timeline.SOURCES[1]
    stream_into(lake, stream_landed(spark, str(tmp_path), again.spec), timeline.timeline_batch_handler(lake, again), f"{lake.root}/_checkpoints/new")
    assert found() == expected and timeline.read_timeline(lake).count() == len(expected)
