"""Exact top-k by inner product with vector-approximation files.

The approximation file holds one byte per component: which of 256 steps
between the component's extremes it lies in. That bounds a candidate's product
with any query from both sides. Every query scans the cells of all candidates,
which are dealt into blocks, and keeps those whose upper bound reaches the kth
best lower one. Exact vectors are read only for what is left, the best bounds
first; the kth score found there rules out most of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chairtime.session import checkpoint_root

STEPS = 256
#: Cells of a block and queries of a set that one task holds: some 10 MB each at 64 components.
BLOCK_ROWS, QUERY_ROWS = 131_072, 16_384
QUERIES_AT_ONCE = 16


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class Grid:
    """The steps of vectors of one length: their lowest components and a step's width in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.width = low, (high - low) / STEPS
        self.largest = np.maximum(np.abs(low), np.abs(high))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        steps = np.divide(vectors - self.low, self.width, out=np.zeros(vectors.shape), where=self.width > 0)
        return np.minimum(steps, STEPS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that each query can have with what lies in each cell."""
        per_step = queries * self.width
        lowest = (per_step.astype(np.float32) @ cells.T.astype(np.float32)).astype(float)
        # Room for the rounding of cells and of single precision.
        room = 2.0**-22 * (len(self.low) + 4) * (np.abs(queries) @ self.largest + STEPS * np.abs(per_step).sum(1)) + 1e-9
        lowest += (queries @ self.low + np.minimum(per_step, 0).sum(1) - room)[:, None]
        return lowest, lowest + (np.abs(per_step).sum(1) + 2 * room)[:, None]


def _grids(rows: DataFrame) -> dict[int, Grid]:
    """A grid for each length of vector; every task sends on its extremes alone."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sizes = batch.column(0), batch.column(0).value_lengths()
            for size in sizes.unique().to_pylist():
                found = _matrix(vectors.filter(pa.array(sizes.to_numpy() == size)))
                yield pa.RecordBatch.from_arrays([pa.array([list(found.min(0))]), pa.array([list(found.max(0))])], ["low", "high"])

    part = rows.select("vector").mapInArrow(extremes, "low array<double>, high array<double>")
    place = part.select(F.size("low").alias("size"), F.posexplode(F.arrays_zip("low", "high")).alias("n", "ends"))
    ends = place.groupBy("size", "n").agg(F.min("ends.low").alias("low"), F.max("ends.high").alias("high"))
    by_size: dict[int, list] = {}
    for r in ends.orderBy("size", "n").collect():
        by_size.setdefault(r.size, []).append((r.low, r.high))
    return {size: Grid(*np.array(found).T) for size, found in by_size.items()}


def near_cells(queries: np.ndarray, own: np.ndarray, cells: np.ndarray, ids: np.ndarray, grid: Grid, k: int) -> Iterator[tuple]:
    """(query's place, places of the cells that can hold one of its k best, their upper bounds)."""
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        lower, upper = grid.bounds(queries[start : start + QUERIES_AT_ONCE], cells)
        for n, (least, most) in enumerate(zip(lower, upper), start):
            least[ids == own[n]] = most[ids == own[n]] = -np.inf
            border = np.partition(least, -k)[-k] if len(least) > k else -np.inf
            near = np.flatnonzero((most >= border) & np.isfinite(most))
            yield n, near, most[near]


def _scores(pairs: DataFrame, asked: DataFrame, offered: DataFrame) -> DataFrame:
    """``pairs`` (query_id, key) with the candidate's id, its copies and the exact ``score``."""
    wanted = asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    met = pairs.join(offered.select("key", "id", "copies", "vector"), "key").join(wanted, "query_id")
    product = F.aggregate(F.zip_with("vector", "query", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return met.select("query_id", "id", "copies", product.alias("score"))


def top_k(queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Columns: ``query_id``, ``rank`` (from 1), the candidate's id and ``score``.
    Ids are integers; candidates with the query's id are left out, ties go to
    smaller ids, and fewer than k rows come back only if there are fewer
    candidates. Vectors are compared with those of their own length. NULL ids
    and vectors, and vectors with NULL or non-finite components, take no part; of
    queries that repeat an id one is kept, repeated candidates all count. Scores
    of whole numbers are exact below 2**53.
    """
    spark = candidates.sparkSession
    checkpoint_root(spark)
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    plain = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(usable & (F.size("vector") > 0))
    asked = plain(queries).dropDuplicates(["id"]).checkpoint()
    # However many rows share a vector, only the smallest ids can win: k of them and the query's own.
    first = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    offered = plain(candidates).groupBy("vector", "id").agg(F.least(F.count("*"), F.lit(k)).cast("int").alias("copies"))
    offered = offered.withColumn("first", first).where(F.col("first") <= k + 1).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    grids = _grids(offered)
    sets = max(1, -(-asked.count() // QUERY_ROWS))
    blocks = max(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // sets), -(-offered.count() // BLOCK_ROWS))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grids[len(v)].cells(v.values.to_numpy()).tobytes() for v in batch.column("vector")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(found, pa.binary())], ["key", "id", "cells"])

    dealt = lambda n, by: F.pmod(F.xxhash64(by), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = offered.select("key", "id", "vector").mapInArrow(approximate, "key long, id long, cells binary")
    cells = cells.select("*", F.octet_length("cells").alias("length"), dealt(blocks, "key").alias("block"), every(sets).alias("set"))
    spread = asked.select("*", F.size("vector").alias("length"), dealt(sets, "id").alias("set"), every(blocks).alias("block"))

    def scan(key, block: pa.Table, query_set: pa.Table) -> pa.Table:
        out = {"query_id": [], "key": [], "bound": []}
        if len(block) and len(query_set):
            held = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(len(block), -1)
            keys, ids, own = block.column("key").to_numpy(), block.column("id").to_numpy(), query_set.column("id").to_numpy()
            wanted = _matrix(query_set.column("vector").combine_chunks())
            for n, near, bounds in near_cells(wanted, own, held, ids, grids[held.shape[1]], k):
                out["query_id"].append(np.full(len(near), own[n]))
                out["key"].append(keys[near])
                out["bound"].append(bounds)
        kinds = {"query_id": np.int64, "key": np.int64, "bound": float}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *parts]).astype(kinds[name]) for name, parts in out.items()})

    by = ["block", "set", "length"]
    near = cells.groupBy(*by).cogroup(spread.groupBy(*by)).applyInArrow(scan, "query_id long, key long, bound double")
    near = near.checkpoint()
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("bound"), "key"))
    best = _scores(near.withColumn("place", place).where(F.col("place") <= k), asked, offered)
    reached = best.groupBy("query_id").agg(F.min("score").alias("reached"))
    found = _scores(near.join(reached, "query_id").where(F.col("bound") >= F.col("reached")), asked, offered)
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
