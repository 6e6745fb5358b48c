"""Centroid clustering that rescans only those vectors whose nearest centroid may have changed.

Vectors lie in blocks, as many as fit an Arrow batch.  A block keeps one heap per cluster.  An entry is a
vector's gap, the distance to the closest other centroid less that to its own, raised by what the
cluster had drifted when the entry was made.  Each round adds to a cluster's drift how far its own centroid and the
fastest other one have moved.  Entries at or below the drift have expired: they are popped and their vectors are
compared with all centroids.  All others keep their cluster unseen.

Components are integers, so distances and means are exact and results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from blockframe.llm.shared import stored
from blockframe.session import ship_package

#: Distances between vectors of smaller components are exact in 64-bit integers, also those of many components.
LARGEST = 1 << 26
#: How far rounding may shift a gap, as a share of the distances that it is made of.
_ROUNDING = 1e-9
_STATE = "members binary, gaps binary, sizes array<long>, changes array<long>"


def integer_vectors(vectors: DataFrame, vector: str, components: int, scale: float) -> DataFrame:
    """Rows whose ``vector`` has exactly ``components`` finite numbers, each as ``floor(scale * x)``.

    Null vectors, and those with a null, infinite or undefined component, are left out.
    """
    x = F.col(f"`{vector}`")
    whole = (F.size(x) == components) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(whole).withColumn(vector, F.transform(x, lambda c: F.floor(F.lit(scale) * c.cast("double"))))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # small enough numbers stay exact in doubles, which multiply faster
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


class Block:
    """Vectors of one block with their clusters and heaps."""

    def __init__(self, vectors: np.ndarray, clusters: int):
        self.vectors, self.member = vectors, np.full(len(vectors), -1, np.int32)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]

    def _scan(self, rows: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        squares = _distances(self.vectors[rows], centroids)
        self.member[rows] = nearest = squares.argmin(1)  # of equal ones the first
        roots = np.sqrt(squares.astype(np.float64))
        own = roots[np.arange(len(rows)), nearest]
        roots[np.arange(len(rows)), nearest] = np.inf
        other = roots.min(1)
        gaps = other - own - _ROUNDING * (1 + own + np.where(np.isinf(other), 0, other)) + drift[nearest]
        for gap, row, cluster in zip(gaps.tolist(), rows.tolist(), nearest.tolist()):
            heappush(self.heaps[cluster], (gap, row))

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Give every vector its nearest centroid; how many vectors each cluster won, and the sums of their components."""
        before, expired = self.member.copy(), []
        if before.size and before[0] < 0:
            expired = range(len(before))
        for heap, limit in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= limit:
                expired.append(heappop(heap)[1])
        self._scan(np.array(expired, np.int64), centroids, drift)
        moved = np.flatnonzero(before != self.member)
        counted = np.column_stack([np.ones(len(moved), np.int64), self.vectors[moved]])
        changes = np.zeros((len(centroids), counted.shape[1]), np.int64)
        np.add.at(changes, self.member[moved], counted)
        left = before[moved] >= 0
        np.subtract.at(changes, before[moved][left], counted[left])
        return changes

    def packed(self) -> tuple[bytes, bytes, list[int]]:
        entries = np.array([e for heap in self.heaps for e in heap], [("gap", "<f8"), ("row", "<i4")])
        return self.member.tobytes(), entries.tobytes(), [len(heap) for heap in self.heaps]

    def restore(self, member: bytes, gaps: bytes, sizes: list[int]) -> Block:
        self.member = np.frombuffer(member, np.int32).copy()
        entries, start = np.frombuffer(gaps, [("gap", "<f8"), ("row", "<i4")]).tolist(), 0
        for cluster, size in enumerate(sizes):
            self.heaps[cluster], start = entries[start:start + size], start + size
        return self


def _first_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ids and vectors as one row per batch."""
    for batch in batches:
        values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
        if np.abs(values).max(initial=0) >= LARGEST:
            raise ValueError(f"a component reaches {LARGEST} once scaled; use a smaller scale")
        kind = np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1)
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["id"])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([values.astype(kind).tobytes()], pa.binary()), pa.array([kind.str])], ["ids", "vectors", "kind"])


def _numbers(row: dict, components: int) -> np.ndarray:
    return np.frombuffer(row["vectors"], row["kind"]).astype(np.int64).reshape(-1, components)


def _round(centroids: np.ndarray, drift: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rest = batch.slice(i, 1)
                row = rest.drop_columns(["ids"]).to_pylist()[0]
                block = Block(_numbers(row, centroids.shape[1]), len(centroids))
                if "members" in row:
                    block.restore(row["members"], row["gaps"], row["sizes"])
                changes = block.assign(centroids, drift)
                state = [[x] for x in (*block.packed(), changes.ravel().tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rest["ids"], rest["vectors"], rest["kind"], pa.array(state[0], pa.binary()), pa.array(state[1], pa.binary()),
                     pa.array(state[2], pa.list_(pa.int64())), pa.array(state[3], pa.list_(pa.int64()))],
                    ["ids", "vectors", "kind", "members", "gaps", "sizes", "changes"])
    return run


def _members(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks as one row per vector with its cluster and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).drop_columns(["ids"]).to_pylist()[0]
                member = np.frombuffer(row["members"], np.int32)
                away = _numbers(row, centroids.shape[1]) - centroids[member]
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"].slice(i, 1).flatten(), pa.array(member), pa.array((away * away).sum(1))], ["id", "cluster", "distance"])
    return run


def _summed(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """By how much each cluster's number of vectors and sums of components changed in all blocks."""
    sums = dict(state.select(F.posexplode("changes")).groupBy("pos").agg(F.sum("col")).collect())
    return np.array([sums[i] for i in range(len(sums))], np.int64).reshape(len(centroids), -1)


def _pick(values: list, at: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), at)


def cluster(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3,
            components: int = 64, scale: float = 64.0, seed: int = 1) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving centroids: ``id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distances summed over the cluster and over all) and ``centroid``, the
    cluster's final integer components.

    Vectors are first made integers, see ``integer_vectors``.  The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256 (a null id counts as no digits); with fewer vectors than ``clusters`` there are
    fewer clusters, and without any the result is empty.  Of equally near centroids the first wins, and a centroid that
    lost all its vectors stays where it is.  Repeated rows each count.

    Vectors never move between tasks.  Only sums per cluster leave the blocks, which are written once per round.
    """
    ship_package(vectors.sparkSession)
    kept = integer_vectors(vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").alias("vector")), "vector", components, scale)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()
    id_type = kept.schema["id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, "
                                                        "centroid array<long>")
    centroids = np.array([r["vector"] for r in first], np.int64)
    packed = f"ids array<{id_type}>, vectors binary, kind string"
    blocks = kept.mapInArrow(_first_blocks, packed)
    drift, totals = np.zeros(len(centroids)), 0
    for turn in range(rounds + 1):
        state = stored(blocks.mapInArrow(_round(centroids, drift), f"{packed}, {_STATE}"), "clusters")
        blocks = state.drop("changes")
        if turn == rounds:
            break
        totals = totals + _summed(state, centroids)
        counts, before = totals[:, :1], centroids
        centroids = np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), before)
        moved = np.sqrt(((centroids - before).astype(np.float64) ** 2).sum(1))
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        drift = drift + (moved + others) * (1 + _ROUNDING)
    found = stored(blocks.mapInArrow(_members(centroids), f"id {id_type}, cluster int, distance long"), "cluster_members")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    each = [inertia.get(i, 0) for i in range(len(centroids))]
    return found.select("*", _pick(each, F.col("cluster")).alias("cluster_inertia"), F.lit(sum(each)).cast("long").alias("inertia"),
                        F.get(F.array(*[F.array(*map(F.lit, c)) for c in centroids.tolist()]), "cluster").alias("centroid"))
