"""Uniform shuffle of a table into shards of exact size.

The number of rows that each part of the table sends to each bucket is drawn
first, from the multivariate hypergeometric law that a uniform permutation
implies. Each part then deals its rows out by these counts in random order, the
rows are exchanged, and each bucket is permuted again: every order of all rows is
equally likely, and shards have exactly the planned sizes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from silvertide.llm.state import checkpointed


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes that differ by one row at most."""
    return [rows * (i + 1) // shards - rows * i // shards for i in range(shards)]


def rows_sent(part: int, part_rows: list[int], bucket_rows: list[int], seed: int) -> np.ndarray:
    """Rows that a part sends to each bucket: its row of the matrix that a uniform permutation gives.

    The parts are split in halves, and halves again, down to the part. Each split draws how
    many rows of each bucket come from its first half, from a seed of its own, so every task
    finds its own row, all rows agree, and nobody holds the matrix.
    """
    low, high, left = 0, len(part_rows), np.array(bucket_rows, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        first = random.multivariate_hypergeometric(left, sum(part_rows[low:middle]), method="marginals")
        if part < middle:
            high, left = middle, first
        else:
            low, left = middle, left - first
    return left


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 7, bucket_rows: int = 250_000) -> DataFrame:
    """Adds ``shard`` (0 up to ``shards``) and ``slot`` (gapless from 0 in each shard).

    A shard is made of buckets of about ``bucket_rows`` rows, so no task sorts more
    than that. The rows are checkpointed first, which fixes the parts and their order
    for all later steps; pass slim rows and join large columns afterwards. Which row
    goes where depends on the seed alone and not on any column, so null and repeated
    rows are dealt like others. Columns named shard, slot, bucket, draw or part are
    replaced.
    """
    rows = checkpointed(rows.drop("shard", "slot", "bucket", "draw").withColumn("part", F.spark_partition_id()))
    counts = rows.groupBy("part").count().orderBy("part").collect()  # one row per input partition
    per_shard = shard_sizes(sum(c["count"] for c in counts), shards)
    plan, shard_of, first_slot = [], [], []
    for shard, size in enumerate(per_shard):
        slot = 0
        for bucket in shard_sizes(size, max(1, -(-size // bucket_rows))):
            plan.append(bucket)
            shard_of.append(shard)
            first_slot.append(slot)
            slot += bucket
    parts, part_rows = [c["part"] for c in counts], [c["count"] for c in counts]
    names = rows.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = random = None
        at = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if targets is None:
                part = batch.column("part")[0].as_py()
                random = np.random.default_rng([seed, part])
                targets = random.permutation(np.repeat(
                    np.arange(len(plan), dtype=np.int32), rows_sent(bisect_left(parts, part), part_rows, plan, seed)))
            here = targets[at:at + batch.num_rows]
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(here), pa.array(random.random(batch.num_rows))], [*names, "bucket", "draw"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"{kind}, bucket int, draw double")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("draw", "part")) - 1
    look = lambda values, type_: F.get(F.lit(values).cast(f"array<{type_}>"), F.col("bucket"))
    return dealt.withColumn("slot", look(first_slot, "bigint") + place).withColumn(
        "shard", look(shard_of, "int")).drop("bucket", "draw", "part")
