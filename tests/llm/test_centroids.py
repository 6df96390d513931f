import hashlib
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from silvertide.llm.centroids import cluster
from silvertide.llm.queries import vector_clusters

SCHEMA = "vec_id bigint, embedding array<float>, x int, dots int, id string"


def plain_clusters(rows, k, rounds, scale, seed):
    vectors = [(i, [math.floor(scale * c) for c in v]) for i, v in rows]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    key = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(vectors, key=key)[:k]]
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(groups[j]) for c in zip(*groups[j])] if j in groups else old for j, old in enumerate(centroids)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), key=str), centroids


def test_clusters_equal_a_plain_search(spark):
    draw = random.Random(5)
    rows = [(i, [round(draw.gauss(i % 3, 0.6), 3) for _ in range(4)]) for i in range(120)]
    rows += [(7, rows[7][1]), (7, [0.0] * 4), (None, [1.5, -2.0, 0.25, 0.0])] + [(200 + i, [0.5] * 4) for i in range(30)]
    odd = [(300, None), (301, [1.0] * 3), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4), (305, [])]
    table = spark.createDataFrame([(i, v, 1, 2, "a") for i, v in rows + odd], SCHEMA).repartition(5)
    stored = [(r.vec_id, r.embedding) for r in table.filter("vec_id is null or vec_id < 300").collect()]
    found = cluster(table, dimensions=4, clusters=5, rounds=4, scale=64)
    expected, centroids = plain_clusters(stored, 5, 4, 64, 3)
    assert sorted(map(tuple, found.assigned.collect()), key=str) == expected
    assert found.centroids == centroids
    assert found.inertia == [sum(d for _, c, d in expected if c == k) for k in range(5)]


def test_small_and_large_inputs(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5], 0, 0, ""), (2, [0.5, -0.5], 0, 0, "")], SCHEMA)
    few = cluster(table, dimensions=2)
    assert [(r.cluster, r.distance) for r in few.assigned.collect()] == [(0, 0), (0, 0)] and few.inertia == [0, 0]
    none = cluster(table.limit(0), dimensions=2)
    assert (none.assigned.count(), none.centroids, none.inertia) == (0, [], [])
    with pytest.raises(PySparkException, match="scale the vectors down"):
        cluster(table.withColumn("embedding", F.array(F.lit(1e9), F.lit(0.0))), dimensions=2)


def test_summary_of_clusters(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, [draw.random() for _ in range(64)], 0, 0, "") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(stored, 8, 10, 1024, 3)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for *_, d in expected)
    inertia = [sum(d for _, c, d in expected if c == k) for k in range(8)]
    assert sorted(map(tuple, vector_clusters(spark, str(tmp_path)).collect()), key=str) == [
        (i, c, d, inertia[c], total, digest[c]) for i, c, d in expected]
