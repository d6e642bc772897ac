"""A whole catalogue delivered at once: categories, services, add-ons and business hours.

Children name parents that are as new as they are, so parents are looked up
among the delivered entries. New ids are hashed from entry ids, which lets a
child know its parent's id before either is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.functions.ids import stable_id
from chairtime.operators.integrity import apply_defaults
from chairtime.schema import RAW

#: Each table's parent, and the column that holds its id.
PARENTS = {"services": ("service_categories", "category_id"), "service_addons": ("services", "service_id")}


def _with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """``children`` with ``parent_entry_id`` and the ``reason`` that rejects them, by the exact ``parent_name``.

    A name that no parent has leaves the child without one. Parents are
    counted per name first, so a name that many children share stays one row there.
    """
    named = parents.groupBy(F.col("name").alias("parent_name")).agg(
        F.count(F.lit(1)).alias("_named"), F.min("entry_id").alias("parent_entry_id"), F.max("reason").alias("_lost")
    )
    reason = F.when(F.col("_named") > 1, F.concat(F.lit("several parents are named "), "parent_name")).when(
        F.col("_lost").isNotNull(), F.concat(F.lit("rejected parent: "), "parent_name")
    )
    found = children.join(named, "parent_name", "left").withColumn("reason", reason)
    return found.withColumn("parent_entry_id", F.when(F.col("reason").isNull(), F.col("parent_entry_id"))).drop("_named", "_lost")


def _open_days(hours: DataFrame) -> DataFrame:
    """``hours`` with the ``reason`` that rejects a day: it is closed, or an earlier profile opens it."""
    is_open = F.col("open_time").isNotNull() & F.col("close_time").isNotNull()
    order = F.struct(F.col("submitted_at").isNull().alias("undated"), "submitted_at", "profile_id")
    firsts = hours.where(is_open).groupBy("day_of_week").agg(F.min(order).alias("_first"))
    reason = F.when(~is_open, F.lit("closed")).when(order != F.col("_first"), F.lit("another profile opens that day"))
    return hours.join(firsts, "day_of_week", "left").withColumn("reason", reason).drop("_first")


def _clock(seconds: str) -> Column:
    part = lambda size, of: F.floor(F.col(seconds) % of / size).cast("int")
    return F.format_string("%02d:%02d:%02d", part(3600, 86400), part(60, 3600), part(1, 60))


def judge_delivery(delivered: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The delivered entries of each table with ``parent_entry_id`` and ``reason`` (NULL for accepted ones).

    ``service_categories``, ``services`` and ``service_addons`` hold entry_id,
    name and any columns of their table; the last two also ``parent_name``.
    ``business_hours`` hold entry_id, profile_id, submitted_at, day_of_week and
    both times in seconds, NULL for closed days. A parent's name that several
    entries share, or whose entry is rejected, rejects its children.
    """
    none = F.lit(None).cast("string")
    judged = {"service_categories": delivered["service_categories"].withColumns({"parent_entry_id": none, "reason": none})}
    for table, (parent, _) in PARENTS.items():
        judged[table] = _with_parents(delivered[table], judged[parent])
    judged["business_hours"] = _open_days(delivered["business_hours"]).withColumn("parent_entry_id", none)
    return judged


def new_rows(judged: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Whole rows of ``table`` for its accepted entries: new ids, parents' ids and the schema's defaults."""
    rows = judged.where("reason is null")
    if table in PARENTS:
        parent, column = PARENTS[table]
        rows = rows.withColumn(column, F.when(F.col("parent_entry_id").isNotNull(), stable_id(f"{parent}.id", "parent_entry_id")))
    if table == "business_hours":
        rows = rows.withColumns({c: _clock(c) for c in ("open_time", "close_time")})
    return apply_defaults(rows, table, now, "entry_id").select(*(F.col(f.name).cast(f.dataType) for f in RAW[table].fields))
