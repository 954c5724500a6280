"""Exact k-means over vectors of whole numbers, with geometric drift tightening.

Most vectors stay in their cluster from one round to the next, and bounds prove
it without computing a distance.  A table holds every vector with its cluster
under some reference centroids and its *slack*: how much farther the second
nearest centroid is than the nearest.  When the centroids have moved, the vectors
of a cluster can only have changed sides if their slack is at most the way of
their own centroid plus what the others may have come closer.

That second part is usually taken as the full way of the others.  Here it is
tightened by plane geometry: all vectors of a cluster lie in a sphere around its
centroid, and for a centroid that moves by p, no vector's distance shrinks by
more than p * cos(a), where a is the smallest angle at the old centroid between
its way and any point of the sphere.  Centroids that move sideways or away loosen
the bound little or not at all.

The table is sorted by cluster and slack, so that Parquet's statistics let Spark
skip files and row groups of settled vectors.  The ambiguous rest is compared with
all centroids in exact arithmetic; only what changes sides alters the sums.  Once
most of the table has been read again since it was written, new reference
centroids are taken.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import remove_folder, run_folder, saved

#: Components become multiples of 1 / SCALE.
SCALE = 1024

#: Largest size of a component; beyond it, squared distances may not fit 64 bits.
LARGEST = 2**17

#: Vectors that numpy works on at once.
BLOCK = 4096

#: Covers the rounding of distances in float64.
MARGIN = 1e-3

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Vectors of exactly ``size`` usable components, each as ``floor(SCALE * x)``."""
    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False))
            flat = batch.column(1).flatten()
            x = flat.fill_null(float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = (np.abs(x) < LARGEST).all(axis=1)  # false for NaN too
            whole = np.floor(SCALE * x[usable]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array([v.tobytes() for v in whole], pa.binary())], names=["vec_id", "vector"])

    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, "vec_id long, vector binary")


def unpack(column: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as a matrix of 64-bit whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (row) to every centroid (column)."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 2**22:
        vectors, centroids = vectors.astype(float), centroids.astype(float)  # BLAS, and exact below 2**53
    return ((vectors * vectors).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids * centroids).sum(axis=1)).astype(np.int64)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's nearest centroid, its squared distance and its slack."""
    size = centroids.shape[1]

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(low, BLOCK)
                squares = squared_distances(unpack(rows.column(1), size), centroids)
                nearest = squares.argmin(axis=1)
                distance = squares[np.arange(len(nearest)), nearest]
                roots = np.sqrt(squares.astype(np.float64))
                roots[np.arange(len(nearest)), nearest] = np.inf
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(nearest, pa.int32()), pa.array(distance),
                     pa.array(roots.min(axis=1) - np.sqrt(distance))], names=["vec_id", "vector", "cluster", "distance", "slack"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector binary, cluster int, distance long, slack double")


def gains(rows: DataFrame, clusters: int, size: int, centroids: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number and componentwise sum of the vectors in each cluster.

    With ``centroids``, what these change when every one of ``rows`` goes to its nearest centroid.
    """
    def run(batches):
        n, total = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                vectors, old = unpack(part.column(0), size), part.column(1).to_numpy()
                if centroids is None:
                    moves = [(old, 1)]
                else:
                    new = squared_distances(vectors, centroids).argmin(axis=1)
                    moved = new != old
                    vectors, moves = vectors[moved], [(new[moved], 1), (old[moved], -1)]
                for cluster, sign in moves:
                    np.add.at(n, cluster, sign)
                    np.add.at(total, cluster, sign * vectors)
        yield pa.RecordBatch.from_arrays([pa.array(range(clusters), pa.int32()), pa.array(n), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])

    parts = rows.select("vector", "cluster").mapInArrow(run, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)]
    n, total = np.zeros(clusters, object), np.zeros((clusters, size), object)
    for cluster, count, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        n[cluster], total[cluster] = count, [int(x) for x in sums]
    return n, total


class Reference:
    """All vectors with their cluster and slack under some centroids, stored and summed up by cluster."""

    def __init__(self, vectors: DataFrame, centroids: np.ndarray):
        self.spark, self.centroids = vectors.sparkSession, centroids
        self.path = run_folder(self.spark, "clusters")
        # Small row groups let statistics tell more of them apart.
        (assigned(vectors, centroids).sortWithinPartitions("cluster", "slack")
         .write.option("parquet.block.size", 16 << 20).parquet(self.path))
        self.table = self.spark.read.parquet(self.path)
        self.n, self.total = gains(self.table, *centroids.shape)
        farthest = dict(self.table.groupBy("cluster").agg(F.max("distance")).collect())
        self.radius = [farthest.get(c, 0) ** 0.5 for c in range(len(centroids))]


def approach(old: np.ndarray, new: np.ndarray, sphere: np.ndarray, radius: float) -> float:
    """How much closer to a moving centroid any point of a sphere can have come; negative if all are farther.

    For a point x, the distance to the centroid shrinks fastest at the start of
    its way, at a rate of the cosine of the angle between the way and x.
    """
    way, apart = new - old, sphere - old
    p, d = np.linalg.norm(way), np.linalg.norm(apart)
    if p == 0 or d <= radius:
        return p
    cosine, sine = np.clip(way @ apart / (p * d), -1, 1), radius / d
    if cosine >= np.sqrt(1 - sine * sine):  # the way leads into the sphere
        return p
    return p * (cosine * np.sqrt(1 - sine * sine) + np.sqrt(1 - cosine * cosine) * sine)


def needed_slack(reference: Reference, centroids: np.ndarray) -> list[float]:
    """For each cluster, the slack above which its vectors are sure to stay."""
    old, new = reference.centroids.astype(float), centroids.astype(float)
    needed = []
    for a, radius in enumerate(reference.radius):
        others = [approach(old[j], new[j], old[a], radius) for j in range(len(old)) if j != a]
        needed.append(float(np.linalg.norm(new[a] - old[a]) + max(others, default=0.0) + MARGIN))
    return needed


def ambiguous(needed: list[float]) -> Column:
    """Vectors that may have changed sides."""
    found = F.lit(False)
    for cluster, slack in enumerate(needed):
        found = found | ((F.col("cluster") == cluster) & (F.col("slack") <= slack))
    return found


def moved_centroids(centroids: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty one keeps its centroid."""
    return np.array([[int(x) // int(count) for x in sums] if count else old for old, count, sums in zip(centroids, n, total)], np.int64)


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """Cluster and squared distance of every vector after ``rounds`` of k-means, with the sums of these distances.

    Works on ``floor(1024 * x)`` of each component and is exact, so the result does
    not depend on how Spark splits the rows.  The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``.  Equal distances go to the
    smaller cluster number, means are rounded down, and a cluster without vectors
    keeps its centroid.

    Vectors that are null, of another length, with a null or non-finite component
    or one of 2**17 or more in size take no part.  Repeated rows count each time.
    A null ``vec_id`` stays null.  Other columns are ignored.  With fewer vectors
    than clusters, each vector starts one; without any, the result is empty.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)

    reference = Reference(vectors, centroids)
    n, total, every = reference.n, reference.total, sum(reference.n)
    for done in range(1, rounds + 1):
        before, centroids = centroids, moved_centroids(centroids, n, total)
        if done == rounds or (centroids == before).all():  # once none moves, none ever will
            break
        unsure = reference.table.where(ambiguous(needed_slack(reference, centroids)))
        if 2 * unsure.count() > every:
            replaced, reference = reference, Reference(reference.table, centroids)
            remove_folder(spark, replaced.path)
            n, total = reference.n, reference.total
        else:
            more, changed = gains(unsure, *centroids.shape, centroids)
            n, total = reference.n + more, reference.total + changed

    final = saved(assigned(reference.table, centroids).select("vec_id", "cluster", "distance"))
    remove_folder(spark, reference.path)
    sums = {c: int(d) for c, d in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, d, sum(sums.values()), digest[c]) for c, d in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
