"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_join_nullable_key(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """``big`` left-joined to ``small`` on ``key``, with NULL-key rows kept out of the join.

    A left join keeps rows whose key is NULL, and a hash shuffle sends all of
    them to one partition. They can never match, so they skip the join and
    get NULL columns from ``small`` directly.
    """
    extra = [f for f in small.schema.fields if f.name != key]
    matched = big.filter(F.col(key).isNotNull()).join(small, key, "left")
    unmatched = big.filter(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)


def without_matches(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` is not in ``small``, with NULL-key rows kept out of the join for the same reason."""
    unmatched = big.filter(F.col(key).isNotNull()).join(small, key, "left_anti")
    return unmatched.select(*big.columns).unionByName(big.filter(F.col(key).isNull()))
