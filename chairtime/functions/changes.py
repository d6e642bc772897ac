"""Which of several changes to one row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_change(changes: DataFrame, value: str, where: Column | None = None) -> Column:
    """An aggregate for grouped ``changes``: the latest one as a struct that ends in ``value``; NULL if there is none.

    The latest has the highest ``sequence``. Without that column, or among equal
    ones, the greatest value counts, so that a rerun never decides otherwise.
    """
    order = ["sequence"] if "sequence" in changes.columns else []
    change = F.struct(*order, F.col(value).isNotNull().alias("known"), F.col(value).alias("value"))
    return F.max(change if where is None else F.when(where, change))
