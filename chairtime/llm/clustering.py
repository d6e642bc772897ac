"""k-means on whole-number vectors, exact and with few distances computed.

Distances to a few pivots place each vector as the apex of a simplex above the
pivots (n-simplex projection). Between two apexes lies a lower bound of the
vectors' distance, and with one apex mirrored an upper bound. Apexes are
computed once and stored with the vectors. In each round, a centroid is compared
exactly only with vectors for which its lower bound exceeds neither an upper
bound nor the distance to the centroid that looked nearest. Sums, counts and distances are whole numbers, so results don't depend on
how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.session import checkpoint_root

#: Centroids that serve as pivots.
PIVOTS = 12
#: Greatest magnitude of a component; larger ones could overflow a squared distance.
LARGEST = 1 << 26
ROWS_AT_ONCE = 4_096


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(1)


@dataclass(frozen=True)
class Simplex:
    """Pivots (whole numbers) and ``base``, the coordinates of all but the first with that one as the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> Simplex:
        """The simplex of those ``points`` that stand clear of the ones before them."""
        simplex = cls(points[:1], np.zeros((0, 0)))
        for point in points[1:]:
            apex = simplex.apexes(point[None])[0]
            if apex[-1] > 1e-3 * np.sqrt((apex**2).sum()):
                n = len(simplex.base)
                base = np.zeros((n + 1, n + 1))
                base[:n, :n], base[n] = simplex.base, apex
                simplex = cls(np.vstack([simplex.pivots, point]), base)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """The apex above the pivots for each vector, its height last."""
        far = np.stack([_squared(vectors, p) for p in self.pivots], 1).astype(float)
        above = np.zeros((len(vectors), 0))
        if len(self.base):
            inner = (far[:, :1] + (self.base**2).sum(1) - far[:, 1:]) / 2
            above = np.linalg.solve(self.base, inner.T).T
        height = np.sqrt(np.maximum(far[:, 0] - (above**2).sum(1), 0))
        return np.column_stack([above, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equals), its squared distance, and how many distances were computed."""
    tops = simplex.apexes(centroids)
    flat = ((apexes[:, None, :-1] - tops[:, :-1]) ** 2).sum(2)
    lower, upper = (flat + (apexes[:, None, -1] - sign * tops[:, -1]) ** 2 for sign in (1, -1))
    # Room for the rounding of heights; distances themselves are exact.
    room = 1e-6 * (1 + (apexes**2).sum(1) + (tops**2).sum(1).max())
    likely = _squared(vectors, centroids[lower.argmin(1)])
    near = lower <= (np.minimum(upper.min(1), likely) + room)[:, None]
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for n, centroid in enumerate(centroids):
        rows = np.flatnonzero(near[:, n])
        found = _squared(vectors[rows], centroid)
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = n, found[closer]
    return cluster, distance, int(near.sum())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(n, ROWS_AT_ONCE) for n in range(0, batch.num_rows, ROWS_AT_ONCE))


def _with_apexes(points: DataFrame, simplex: Simplex) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            vectors = _matrix(batch.column("vector"), np.int64)
            if np.abs(vectors).max() > LARGEST:
                raise ArithmeticError(f"components beyond {LARGEST} can't be clustered exactly")
            yield batch.append_column("apex", pa.array(list(simplex.apexes(vectors)), pa.list_(pa.float64())))

    return points.mapInArrow(project, f"id {points.schema['id'].dataType.simpleString()}, vector array<bigint>, apex array<double>")


def _sums(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    """For each cluster the number of vectors, their sum and their squared distances, added up per task first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, inertia = np.zeros(len(centroids), np.int64), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in _slices(batches):
            vectors = _matrix(batch.column("vector"), np.int64)
            cluster, distance, _ = nearest(vectors, _matrix(batch.column("apex"), float), centroids, simplex)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
            np.add.at(inertia, cluster, distance)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64())), pa.array(inertia[used])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sum", "inertia"])

    part = points.mapInArrow(add_up, "cluster long, count long, sum array<bigint>, inertia long")
    exact = lambda expression: F.sum(F.expr(expression).cast("decimal(20,0)"))
    places = [exact(f"get(sum, {n})").alias(f"s{n}") for n in range(centroids.shape[1])]
    return part.groupBy("cluster").agg(exact("count").alias("count"), exact("inertia").alias("inertia"), F.array(*places).alias("sum"))


def k_means(df: DataFrame, id_col: str, vector_col: str, clusters: int, order: str, rounds: int = 5) -> DataFrame:
    """The cluster of every vector after ``rounds`` of k-means.

    Centroids start as the first ``clusters`` vectors by ``order``, an SQL
    expression over ``df``; ties go to smaller ids, then vectors. Every round gives each
    vector to its nearest centroid, of equals to the first, and moves centroids
    to the mean of their vectors, rounded down. Centroids without vectors stay.

    Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (the sum of distances in the cluster and in all), and ``centroid``.
    Vectors are whole numbers of one length; NULL vectors take no part, repeated
    rows and NULL ids do, other columns are left out. Fewer vectors than
    ``clusters`` make fewer clusters, an empty table has no rows. The driver
    handles only the centroids.
    """
    checkpoint_root(df.sparkSession)
    points = df.where(F.col(vector_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), F.expr(order).alias("order")
    )
    first = points.orderBy(F.asc_nulls_last("order"), "id", "vector").limit(clusters).collect()
    if not first:
        return points.selectExpr(
            f"id as `{id_col}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "vector as centroid"
        )
    centroids = np.array([r.vector for r in first], np.int64)
    simplex = Simplex.over(centroids[:PIVOTS])
    placed = _with_apexes(points.select("id", "vector"), simplex).checkpoint()
    for _ in range(rounds):
        moved = centroids.copy()
        for r in _sums(placed, centroids, simplex).collect():
            moved[r.cluster] = [int(s) // int(r["count"]) for s in r["sum"]]
        centroids = moved
    inertia = {r.cluster: int(r.inertia) for r in _sums(placed, centroids, simplex).collect()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = nearest(_matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), float), centroids, simplex)
            columns = [batch.column("id"), pa.array(found[0], pa.int32()), pa.array(found[1])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = placed.mapInArrow(assign, f"id {placed.schema['id'].dataType.simpleString()}, cluster int, distance long")
    facts = [(n, inertia.get(n, 0), sum(inertia.values()), c.tolist()) for n, c in enumerate(centroids)]
    final = df.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return assigned.join(F.broadcast(final), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
