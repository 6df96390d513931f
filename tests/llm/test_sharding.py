from collections import Counter

import numpy as np

from silvertide.llm.sharding import rows_sent, shard_sizes, shuffle_into_shards


def test_matrix_has_exact_margins_and_fair_cells():
    sizes = shard_sizes(103, 4)
    assert sum(sizes) == 103 and max(sizes) - min(sizes) == 1
    drawn = np.array([[rows_sent(part, [50, 0, 53], sizes, seed) for part in range(3)] for seed in range(400)])
    assert (drawn.sum(axis=2) == [50, 0, 53]).all() and (drawn.sum(axis=1) == sizes).all()
    assert abs(drawn[:, 0, 0].mean() - 50 * sizes[0] / 103) < 0.5


def test_shards_are_exact_and_slots_gapless(odd, spark):
    table = odd.repartition(5)
    rows = shuffle_into_shards(table, shards=3, bucket_rows=2).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {4, 5}
    assert shuffle_into_shards(odd.limit(0)).count() == 0


def test_every_place_is_equally_likely(spark):
    rows = spark.range(0, 6, 1, 3)
    first = Counter(r.id for seed in range(60) for r in shuffle_into_shards(rows, 2, seed).filter("shard = 0 AND slot = 0").collect())
    assert set(first) == set(range(6)) and max(first.values()) < 25
