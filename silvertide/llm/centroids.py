"""Clustering of vectors around centroids, in exact whole numbers.

Each vector keeps its dot product with every centroid. When a centroid moves, only
the components that changed are multiplied again and added to the stored products;
distances, and with them the nearest centroid, follow from the products alone:

    |x - c|^2 = |x|^2 - 2 x.c + |c|^2

Results don't depend on the number of partitions or on the order of rows, as no
rounding takes place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.storagelevel import StorageLevel

from silvertide.llm.state import checkpointed

# Whole components below this keep every product and distance of 64 components within 64 bits.
_LARGEST = 2**27


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has id, cluster and squared distance of each vector; the cluster's
    number is its position in ``centroids``. ``inertia`` is summed over each cluster."""
    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def whole_vectors(vectors: DataFrame, id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``x``, the floor of ``scale`` times each component, of the vectors
    that have exactly ``dimensions`` components, all of them finite."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(c * scale))
    in_range = F.forall(whole, lambda c: F.abs(c) < _LARGEST)
    return vectors.filter((F.size(vector) == dimensions) & finite).select(
        F.col(id).alias("id"), F.when(in_range, whole).otherwise(F.raise_error(F.lit(
            f"a component is not below {_LARGEST / scale:g}: scale the vectors down"))).alias("x"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _moved(steps: np.ndarray) -> Column:
    """Dot products after each centroid moved by its row of ``steps``."""
    changed = np.flatnonzero(steps.any(axis=0))

    @F.arrow_udf("array<bigint>")
    def update(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for x, dots in batches:
            vectors, products = _matrix(x, steps.shape[1]), _matrix(dots, len(steps)).copy()
            for centroid, step in enumerate(steps):
                parts = changed[step[changed] != 0]
                products[:, centroid] += vectors[:, parts] @ step[parts]
            yield pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(steps), pa.array(products.ravel()))

    return update("x", "dots")


def _nearest(centroids: np.ndarray) -> Column:
    """Struct of distance, less the vector's own square, and cluster; the smaller number wins a tie."""
    norms = F.array(*[F.lit(int(c @ c)) for c in centroids])
    return F.array_min(F.transform("dots", lambda dot, k: F.struct((F.get(norms, k) - 2 * dot).alias("rest"), k.alias("cluster"))))


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster's centroid stays. What reaches
    the driver is one row per cluster."""
    sums = [F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in assigned.groupBy("nearest.cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row.cluster] = [row[f"s{i}"] // row.n for i in range(centroids.shape[1])]
    return moved


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[Sequence[int]]:
    """The vectors whose ids have the smallest hashes; ids that repeat stand in order of their vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    return [r.x for r in vectors.orderBy(order.asc_nulls_last(), "x").limit(count).select("x").collect()]


def cluster(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", *, dimensions: int = 64, clusters: int = 8,
            rounds: int = 10, scale: int = 1024, seed: int = 3) -> Clustering:
    """``rounds`` rounds of assigning every vector to its nearest centroid and moving the
    centroids to the means, then a last assignment.

    Vectors that are null, of another length, or hold a null or non-finite component are
    left out. Repeated rows count as often as they stand there, a null id is kept, and a
    table without vectors gives no clusters. Components of ``2**27 / scale`` or more are
    an error, as their distances don't fit in 64 bits.
    """
    data = checkpointed(whole_vectors(vectors, id, vector, dimensions, scale))
    centroids = np.array(first_centroids(data, clusters, seed), dtype=np.int64).reshape(-1, dimensions)
    state = data.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    steps, kept = centroids, None
    for round in range(rounds + 1 if len(centroids) else 0):
        state = state.select("id", "x", _moved(steps).alias("dots")).persist(StorageLevel.MEMORY_AND_DISK)
        assigned = state.withColumn("nearest", _nearest(centroids))
        if round < rounds:
            means = _means(assigned, centroids)
            steps, centroids = means - centroids, means
            if kept is not None:
                kept.unpersist()
            kept = state
    if not len(centroids):
        state = assigned = data.withColumn("nearest", F.lit(None).cast("struct<rest: bigint, cluster: int>"))
    square = F.aggregate("x", F.lit(0).cast("bigint"), lambda total, c: total + c * c)
    result = checkpointed(assigned.select("id", F.col("nearest.cluster").alias("cluster"), (square + F.col("nearest.rest")).alias("distance")))
    for frame in (state, kept):
        if frame is not None:
            frame.unpersist()
    inertia = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    return Clustering(result.withColumnRenamed("id", id), centroids.tolist(), [inertia.get(k, 0) for k in range(len(centroids))])
