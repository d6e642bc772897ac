"""Deterministic row ids.

Writes derive new ids from a hash of a namespace and a source key, so a rerun
of the same job produces the same ids (``uuid()`` would not) and an
insert-if-missing merge makes retries safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(namespace: str, *key_cols: Column | str) -> Column:
    """A UUID-shaped id from ``sha2(namespace || key)``; NULL keys hash as ''."""
    parts = [F.lit(namespace)] + [
        F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit(""))
        for k in key_cols
    ]
    h = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
