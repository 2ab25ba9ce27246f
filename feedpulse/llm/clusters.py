"""K-means on integer vectors, with exact distances worked out only where bounds leave a doubt.

Each vector's distances to a few pivots are worked out once. Together they fix the apex of a simplex whose
base is the pivots: coordinates in the space of the pivots, and a height above it. The distance of two
vectors lies between the distances of their apexes with the heights on the same side and on opposite sides.
A centroid whose lower bound is above another's upper bound cannot be the nearest; the rest are compared
exactly, in integers. Centroids are a few rows and go to all tasks; vectors never leave theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.common import Scratch, read_table

#: Components are below this size, so that squared distances of vectors fit a long.
LIMIT = 1 << 27
PIVOTS = 16


class Simplex:
    """The pivots' simplex: turns distances to the pivots into apex coordinates."""

    def __init__(self, pivots: np.ndarray):
        chosen, base = [0], np.zeros((1, 0))
        for n in range(1, len(pivots)):
            apex = self._apex(squares(pivots[n : n + 1], pivots[chosen]), base)[0]
            # A pivot in the plane of the earlier ones would add nothing but division by zero.
            if apex[-1] ** 2 > 1e-6 * max(1.0, apex @ apex):
                chosen.append(n)
                base = np.vstack((np.hstack((base, np.zeros((len(base), 1)))), apex))
        self.pivots, self.base = pivots[chosen], base

    @staticmethod
    def _apex(distances: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Coordinates over the base, the height last, from squared distances to the base's corners."""
        apex = np.zeros((len(distances), base.shape[1] + 1))
        for n, corner in enumerate(base[1:]):
            inner = (distances[:, 0] + corner @ corner - distances[:, n + 1]) / 2
            apex[:, n] = (inner - apex[:, :n] @ corner[:n]) / corner[n]
        apex[:, -1] = np.sqrt(np.maximum(distances[:, 0] - (apex**2).sum(axis=1), 0))
        return apex

    def apex(self, vectors: np.ndarray) -> np.ndarray:
        return self._apex(squares(vectors, self.pivots), self.base)


def squares(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every one of a few others."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


def nearest_centroids(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (of equals the first), its squared distance, and how many were compared."""
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    high = (flat + (apexes[:, None, -1] + centres[None, :, -1]) ** 2).min(axis=1)
    # Rounding stays far below this margin, so no centroid is ruled out wrongly.
    margin = 1 + 1e-6 * ((apexes**2).sum(axis=1) + (centres**2).sum(axis=1).max())
    row, number = np.nonzero(low <= (high + margin)[:, None])
    distance = np.full(low.shape, np.iinfo(np.int64).max)
    distance[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(axis=1)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(vectors)), nearest], len(row)


def whole_vectors(table: DataFrame, scale: int, size: int) -> DataFrame:
    """``vec_id`` and ``vector``: ``floor(scale * x)`` of every component of the usable embeddings."""
    parts = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LIMIT))
    usable = table.where((F.size("embedding") == size) & fits)
    return usable.select("vec_id", parts.cast("array<int>").alias("vector"))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def cluster_vectors(
    table: DataFrame, scratch: Scratch, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, size: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of ``table (vec_id, embedding, ...)``; also returns the final centroids.

    Components become ``floor(scale * x)``. The first centroids are the vectors whose ``seed:vec_id`` has the
    smallest SHA-256; in every round each vector goes to its nearest centroid (of equals the first) and each
    centroid with vectors moves to their mean, rounded down. Returns ``vec_id, cluster, distance`` (squared).

    Vectors that are null, of another size, or have a component that is null, not finite or too large for
    squared distances in a long take no part. A null ``vec_id`` is clustered but starts no centroid unless all
    others do. With fewer vectors than clusters each starts one. Repeated rows count as often as they stand
    there, other columns are ignored, and an empty table gives no rows.
    """
    vectors = whole_vectors(table, scale, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(max(clusters, PIVOTS)).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    start = np.array([row.vector for row in first], np.int64)
    centroids, simplex = start[:clusters], Simplex(start[:PIVOTS])

    def place(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            apex = simplex.apex(_matrix(batch.column(1), size, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(apex) + 1, dtype=np.int32) * apex.shape[1], pa.array(apex.ravel()))
            yield pa.record_batch([*batch.columns, lists], ["vec_id", "vector", "apex"])

    kind = table.schema["vec_id"].dataType.simpleString()
    placed = scratch.save(vectors.mapInArrow(place, f"vec_id {kind}, vector array<int>, apex array<double>"), "apexes")

    def assigned(rows: Iterator[pa.RecordBatch], centroids: np.ndarray):
        centres = simplex.apex(centroids)
        for batch in rows:
            whole, apexes = _matrix(batch.column(1), size, np.int64), _matrix(batch.column(2), centres.shape[1], float)
            yield batch, whole, *nearest_centroids(whole, apexes, centroids, centres)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def totals(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, whole, nearest, _, _ in assigned(rows, centroids):
                for number in range(len(centroids)):
                    own = whole[nearest == number]
                    total[number] += np.append(own.sum(axis=0), len(own))
            number, part = np.indices(total.shape, np.int32)
            yield pa.record_batch([pa.array(c.ravel()) for c in (number, part, total)], ["cluster", "part", "total"])

        sums = placed.mapInArrow(totals, "cluster int, part int, total long").groupBy("cluster", "part").agg(F.sum("total").alias("total"))
        total = np.zeros((len(centroids), size + 1), np.int64)
        for row in sums.collect():  # clusters x components rows
            total[row.cluster, row.part] = row.total
        filled = total[:, -1] > 0
        after = centroids.copy()
        after[filled] = total[filled, :-1] // total[filled, -1:]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def final(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distance, _ in assigned(rows, centroids):
            yield pa.record_batch([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return scratch.save(placed.mapInArrow(final, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``, its squared distance, and the clusters' totals.

    A total that does not fit a long is null.
    """
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), Scratch(spark, "clusters"))
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    inertia = {row.cluster: int(row.total) for row in sums.collect()}  # one row per cluster
    digest = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    fitting = [(n, *(t if t < 1 << 63 else None for t in (own, sum(inertia.values()))), digest[n]) for n, own in inertia.items()]
    totals = spark.createDataFrame(fitting, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
