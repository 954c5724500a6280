"""Nearest vectors by inner product over a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector descends to a leaf.  A
search walks the tree best bin first: a priority queue holds the open branches,
ordered by the inner product of query and branch centre, and yields leaves one
by one.  How many leaves to visit is not guessed: a few queries are answered
exactly over all vectors, and visits widen until those answers are found again.

Leaves are stored in groups of neighbouring leaves.  A group with many vectors
or many queries is split over several tasks, so a vector that fills a third of
the table does not fill one task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import saved


#: Vectors, and queries, that one search task holds at most, about.
VECTORS, QUERIES = 20_000, 5_000


@dataclass
class Tree:
    """Centres of all nodes, each node's children, and each leaf's number."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: dict[int, int] = field(default_factory=dict)

    def grow(self, rows: np.ndarray, branches: int, leaf_rows: int, random: np.random.Generator) -> int:
        """Add a node for ``rows`` and, by k-means, the nodes below it."""
        node = len(self.centres)
        self.centres.append(rows.mean(axis=0))
        self.children.append([])
        if len(rows) > leaf_rows:
            centres = rows[random.choice(len(rows), branches, replace=False)]
            for _ in range(8):
                near = _closest(rows, centres)
                centres = np.array([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(branches)])
            near = _closest(rows, centres)
            parts = [rows[near == k] for k in range(branches) if (near == k).any()]
            if len(parts) > 1:
                self.children[node] = [self.grow(p, branches, leaf_rows, random) for p in parts]
        if not self.children[node]:
            self.leaf[node] = len(self.leaf)
        return node

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each row descends to."""
        out = np.zeros(len(rows), np.int32)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if not self.children[node]:
                out[own] = self.leaf[node]
                continue
            near = _closest(rows[own], np.array([self.centres[c] for c in self.children[node]]))
            waiting += [(c, own[near == k]) for k, c in enumerate(self.children[node]) if (near == k).any()]
        return out

    def best_first(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that a best-bin-first walk reaches."""
        open_nodes, found = [(0.0, 0)], []
        while open_nodes and len(found) < most:
            _, node = heapq.heappop(open_nodes)
            if not self.children[node]:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(open_nodes, (-float(query @ self.centres[child]), child))
        return found


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors packed as bytes, as the rows of a matrix."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, np.float64).reshape(len(column), -1)


def top_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None,
                 own: np.ndarray, count: int) -> list[tuple[int, int, float]]:
    """``(query row, id, product)`` of each query's best vectors, ties to the smaller id, without the query's own id."""
    out = []
    for low in range(0, len(queries), 256):
        block = queries[low:low + 256]
        products = block @ vectors.T
        products[own[low:low + 256, None] == ids[None, :]] = -np.inf
        if allowed is not None:
            products[~allowed[low:low + 256]] = -np.inf
        least = np.partition(products, -count, axis=1)[:, -count] if len(ids) > count else np.full(len(block), -np.inf)
        for i, row in enumerate(products):
            near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf)) if np.isfinite(least[i]) else np.flatnonzero(row > -np.inf)
            # Summed in one fixed order, so that equal vectors tie exactly.
            exact = np.add.accumulate(vectors[near] * block[i], axis=1)[:, -1]
            best = np.lexsort((ids[near], -exact))[:count]
            out += [(low + i, int(ids[near[k]]), float(exact[k])) for k in best]
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the packed vector of rows that can be compared.

    Leaves out vectors that are null, empty, zero, of another length than most,
    or that hold a null or non-finite component.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).where(
        "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    usual = whole.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()

    def pack(batches):
        for rows in batches:
            v = rows.column(1)
            flat = v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1) if len(v) else np.empty((0, 1))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([r.tobytes() for r in flat], pa.binary())], names=["vec_id", "v"])

    return whole.where(F.size("v") == (usual["size"] if usual else 0)).mapInArrow(pack, "vec_id long, v binary")


def nearest(vectors: DataFrame, every: int = 20, count: int = 20, recall: float = 0.97,
            sample: int = 20_000, leaf_rows: int = 60, trials: int = 64) -> DataFrame:
    """The ``count`` nearest vectors, by largest inner product, of each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all other
    rows are candidates, and so are other queries.  The tree is fitted on about
    ``sample`` vectors; ``trials`` queries are answered exactly to set the
    number of leaf visits for the wanted ``recall``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision on the original vectors; ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double, leaf int"
    packed = saved(usable(vectors))
    total = packed.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = packed.sample(min(1.0, sample / total), 5).limit(2 * sample).collect() or packed.limit(1).collect()
    tree = Tree()
    tree.grow(np.array([np.frombuffer(r.v) for r in sorted(rows)]), 8, leaf_rows, np.random.default_rng(3))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            if len(batch):
                leaf = shared.value.leaves_of(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "v", "leaf"])

    placed = saved(packed.mapInArrow(place, "vec_id long, v binary, leaf int"))
    queries = placed.where(F.col("vec_id") % every == 0)

    # Exact answers to a few queries show how far the walk has to go.
    tried = queries.orderBy(F.xxhash64("vec_id")).limit(trials).collect()
    if not tried:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    trial_ids, trial = np.array([r.vec_id for r in tried]), np.array([np.frombuffer(r.v) for r in tried])

    def exact(batches):
        for batch in batches:
            if len(batch):
                ids, leaf = batch.column(0).to_numpy(), dict(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
                found = top_products(trial, _matrix(batch.column(1)), ids, None, trial_ids, count)
                yield pa.RecordBatch.from_pylist([{"query_id": int(trial_ids[q]), "vec_id": i, "score": s, "leaf": leaf[i]} for q, i, s in found],
                                                 pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int32())]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = placed.mapInArrow(exact, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).collect()
    leaves = len(tree.leaf)
    walks = {int(i): {leaf: k for k, leaf in enumerate(tree.best_first(v, leaves))} for i, v in zip(trial_ids, trial)}
    needed = sorted(walks[r.query_id][r.leaf] + 1 for r in truth)
    visits = needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else leaves

    # Neighbouring leaves make up a group of about VECTORS rows.
    width = max(1, leaves * VECTORS // max(total, 1))

    def walk(batches):
        for batch in batches:
            out = []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found: dict[int, list[int]] = {}
                for leaf in shared.value.best_first(np.frombuffer(v), visits):
                    found.setdefault(leaf // width, []).append(leaf)
                out += [{"vec_id": i, "v": v, "part": g, "leaves": own} for g, own in found.items()]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("vec_id", pa.int64()), ("v", pa.binary()), ("part", pa.int32()), ("leaves", pa.list_(pa.int32()))]))

    visiting = queries.select("vec_id", "v").mapInArrow(walk, "vec_id long, v binary, part int, leaves array<int>")
    stored = placed.withColumn("part", F.floor(F.col("leaf") / width).cast("int"))
    rows_of = stored.groupBy("part").agg(F.ceil(F.count("*") / VECTORS).alias("row_parts"))
    queries_of = visiting.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts"))
    sizes = saved(rows_of.join(queries_of, "part"))
    left = (stored.join(sizes, "part").withColumn("r", F.pmod(F.xxhash64("vec_id"), "row_parts"))
            .withColumn("q", F.explode(F.expr("sequence(0L, query_parts - 1)"))).select("part", "r", "q", "vec_id", "v", "leaf"))
    right = (visiting.join(sizes, "part").withColumn("q", F.pmod(F.xxhash64("vec_id"), "query_parts"))
             .withColumn("r", F.explode(F.expr("sequence(0L, row_parts - 1)"))).select("part", "r", "q", "vec_id", "v", "leaves"))

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(asked):
            own, leaf = asked.column("vec_id").to_numpy(), members.column("leaf").to_numpy()
            first = int(leaf.min())
            allowed = np.zeros((len(asked), int(leaf.max()) - first + 1), bool)
            for i, leaves_asked in enumerate(asked.column("leaves").to_pylist()):
                inside = np.array(leaves_asked) - first
                allowed[i, inside[(inside >= 0) & (inside < allowed.shape[1])]] = True
            for low in range(0, len(own), 256):
                part = slice(low, low + 256)
                found += [(int(own[low + q]), i, s) for q, i, s in top_products(
                    _matrix(asked.column("v").slice(low, 256)), _matrix(members.column("v")), members.column("vec_id").to_numpy(),
                    allowed[part][:, leaf - first], own[part], count)]
        q, i, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(s, pa.float64())})

    keys = ("part", "r", "q")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
