"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two 64-bit fingerprints at most ``radius`` bits apart have a value between them
that is at most half the radius away from each. Every distinct fingerprint
emits all values within half the radius (itself and 64 others for a radius of
2); fingerprints that emit the same value meet there. At most 65 distinct
fingerprints can meet at a value, however many rows share them, and all that
meet are within the radius of each other, so linking each to the smallest one
loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chairtime.functions.components import connected_components
from chairtime.llm.batches import parts
from chairtime.session import checkpoint_root

SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[n:] for n in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash (``long``) over every run of ``shingle`` words, repeats included.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer words
    is one run; NULL and texts without words give 0.
    """

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in parts(batches):
            yield pa.array([fingerprint_of(t.as_py(), shingle) for t in batch], pa.int64())

    return hashed(text)


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``fingerprint`` values at most ``radius`` bits apart."""
    if radius % 2:
        raise ValueError("the radius must be even")
    balls = fingerprints.select("fingerprint", F.col("fingerprint").alias("value"))
    for _ in range(radius // 2):
        flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda n: F.col("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), n)))
        balls = balls.select("fingerprint", F.explode(F.concat(F.array("value"), flipped)).alias("value"))
    met = balls.withColumn("a", F.min("fingerprint").over(W.partitionBy("value")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= radius
    return met.where(F.col("a") < F.col("fingerprint")).select("a", F.col("fingerprint").alias("b")).distinct().where(near)


def near_duplicates(df: DataFrame, id_col: str, text_col: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own
    included. Repeated rows stay; NULL ids count as larger than any other; other
    columns are left out.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(id_col), fingerprint(text_col, shingle).alias("fingerprint")).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    found = connected_components(links(first, radius)).withColumnRenamed("node", "fingerprint")
    linked = first.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.select("fingerprint", "component").checkpoint().join(smallest.checkpoint(), "component")
    return rows.join(named.select("fingerprint", "component_id").checkpoint(), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )
