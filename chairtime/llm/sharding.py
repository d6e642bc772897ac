"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their id, so equal texts are
neighbours. The driver proposes key boundaries, the executors count the exact
bytes between them, and boundaries that miss their share are proposed again
inside the gap until each meets the tolerance. Only these counts travel; the
rows are exchanged once, into ranges that are known to be equal. A text with
more copies than a range holds is cut between ids; smaller groups stay whole
unless that would miss the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chairtime.session import checkpoint_root

HALF = 1 << 63
MASK = (1 << 64) - 1


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' for v in values)})")


def _position(points: list[int], text_key: str, id_key: str) -> Column:
    """How many of the sorted ``points`` are at or below the row's key, by binary search."""
    if not points:
        return F.lit(0)
    heads, tails = _longs([(p >> 64) - HALF for p in points]), _longs([(p & MASK) - HALF for p in points])
    steps = [1 << n for n in reversed(range(len(points).bit_length()))]

    def step(at: Column, width: Column) -> Column:
        head, tail = F.get(heads, at + width - 1), F.get(tails, at + width - 1)
        reached = (head < F.col(text_key)) | ((head == F.col(text_key)) & (tail <= F.col(id_key)))
        return F.when(reached, at + width).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _probes(first: int, last: int, count: int) -> set[int]:
    """Keys above ``first`` and up to ``last``; whole texts as long as several are left."""
    several = first >> 64 != last >> 64
    keys = {first + (last - first) * n // count for n in range(1, count + 1)}
    return {k for k in ((k >> 64 << 64 if several else k) for k in keys) if k > first}


def split_points(keys: DataFrame, parts: int, tolerance: float, probes: int = 8) -> list[int]:
    """Boundaries that cut ``keys`` (text_key, id_key, size) into ranges of near-equal size."""
    ends = [F.min(F.struct("text_key", "id_key")).alias("low"), F.max(F.struct("text_key", "id_key")).alias("high")]
    whole = lambda key: (key.text_key + HALF << 64) + key.id_key + HALF
    points: set[int] = set()
    known: dict[int, int] = {}
    found: dict[int, int] = {}
    while len(found) < parts - 1:
        ordered = sorted(points)
        ranges = keys.groupBy(_position(ordered, "text_key", "id_key").alias("range")).agg(F.sum("size").alias("size"), *ends)
        below = 0
        for r in sorted(ranges.collect(), key=lambda r: r.range):
            known[whole(r.low)] = below
            below += r["size"]
            known[whole(r.high) + 1] = below
        if not below:
            return []
        edges, points = sorted(known.items()), set()
        at = 0
        for n in range(1, parts):
            target = below * n / parts
            while edges[at + 1][1] < target:
                at += 1
            (low, less), (high, more) = edges[at], edges[at + 1]
            nearest = (low, less) if target - less <= more - target else (high, more)
            if abs(nearest[1] - target) <= tolerance * below / parts or high - low <= 1:
                found[n] = nearest[0]
            elif n not in found:
                points |= _probes(low, high - 1, probes)
    return sorted(found.values())


def shard(df: DataFrame, id_col: str, text_col: str, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps).

    A row weighs its text's UTF-8 bytes plus 8; a NULL text weighs 8. A shard
    misses its equal share by at most ``tolerance`` of it, or by one row if rows
    are that large. Each shard is sorted in several ranges, one task each.
    Repeated rows are neighbours and all kept; columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keyed = df.withColumns({"_text_key": F.xxhash64(text_col), "_id_key": F.xxhash64(id_col)})
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    keys = keyed.select(F.col("_text_key").alias("text_key"), F.col("_id_key").alias("id_key"), size.alias("size")).checkpoint()
    ranges = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    points = split_points(keys, shards * ranges, tolerance)
    counts = {r.range: r["count"] for r in keys.groupBy(_position(points, "text_key", "id_key").alias("range")).count().collect()}
    starts = []
    for n in range(shards * ranges):
        starts.append(0 if n % ranges == 0 else starts[-1] + counts.get(n - 1, 0))
    order = W.partitionBy("_range").orderBy("_text_key", "_id_key", id_col)
    placed = keyed.withColumn("_range", _position(points, "_text_key", "_id_key"))
    slot = F.get(_longs(starts), F.col("_range")) + F.row_number().over(order) - 1
    return placed.withColumns({"slot": slot, "shard": F.floor(F.col("_range") / ranges).cast("int")}).drop(
        "_text_key", "_id_key", "_range"
    )
