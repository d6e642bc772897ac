"""Stock promised to orders, first come, first served."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.operators.stock import LEDGER_PARTS, with_generated


def free_units(inventory: DataFrame) -> DataFrame:
    """Units per product that nobody has reserved; may be negative."""
    unreserved = F.col("current_stock").cast("long") - F.coalesce("reserved_stock", F.lit(0))
    return inventory.where("product_id is not null").groupBy("product_id").agg(F.coalesce(F.sum(unreserved), F.lit(0)).alias("free"))


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The orders that get their units; rows come by product, then in order of the queue."""
    product, free = None, 0
    for batch in batches:
        served = []
        for r in batch.select(["product_id", "units", "free"]).to_pylist():
            if r["product_id"] != product:
                product, free = r["product_id"], r["free"]
            served.append(r["units"] <= free)
            if served[-1]:
                free -= r["units"]
        yield batch.filter(pa.array(served, pa.bool_()))


def reserve(orders: DataFrame, free: DataFrame) -> DataFrame:
    """Decide orders (order_id, product_id, units, created_at) against the ``free`` units of their product.

    An order gets all its units or none. Free units only fall, so once an order
    of some size fails, all later ones of that size do. Of orders for u units
    only the first free / u can succeed, and only those are put in one order per
    product: their number is bounded by the stock, not by the orders. Orders for
    no units take nothing and need no turn. ``orders`` are read several times, so
    they should be stored rows with one per order_id.
    """
    queue = [F.col("created_at").asc_nulls_last(), F.col("order_id")]
    # A product can hold much of the orders, so they meet its row in parts.
    parts = free.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LEDGER_PARTS - 1))))
    part = F.pmod(F.hash("order_id"), F.lit(LEDGER_PARTS))
    stocked = orders.where("product_id is not null").withColumn("part", part).join(parts, ["product_id", "part"])
    place = lambda *keys: F.row_number().over(Window.partitionBy("product_id", *keys, "units").orderBy(*queue))
    able = stocked.where("units > 0 and units <= free")
    for keys in (["part"], []):
        able = able.withColumn("place", place(*keys)).where("place * units <= free")
    turns = able.select("product_id", "order_id", "units", "free", "created_at").repartition("product_id")
    served = turns.sortWithinPartitions("product_id", *queue).mapInArrow(_serve, turns.schema)
    # An order that is served stands in the queue twice: first with the units it takes, then like all others.
    lines = stocked.select(*turns.columns, F.lit(0).cast("long").alias("taken")).unionByName(served.withColumn("taken", F.col("units")))
    lines = lines.withColumn("day", F.coalesce(F.to_date("created_at"), F.lit(dt.date(9999, 12, 31))))
    # What is left after each order: sums within (product, day), plus one row per earlier day.
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "day").agg(F.sum("taken").alias("of_day"))
    days = days.select("product_id", "day", F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("before"))
    in_day = Window.partitionBy("product_id", "day").orderBy(*queue, F.col("taken").desc())
    so_far = F.sum("taken").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    is_served = F.when(F.lag("order_id").over(in_day) == F.col("order_id"), F.lit(True))
    handled = lines.join(days, ["product_id", "day"]).withColumns({"so_far": so_far, "served": is_served}).where("taken = 0").select(
        "order_id", "product_id", "units",
        F.coalesce("served", (F.col("units") == 0) & (F.col("free") >= 0)).alias("is_reserved"),
        (F.col("free") - F.col("before") - F.col("so_far")).alias("free_after"),
    )
    unstocked = orders.join(free, "product_id", "left_anti").select(
        "order_id", "product_id", "units", F.lit(False).alias("is_reserved"), F.lit(None).cast("long").alias("free_after")
    )
    return handled.unionByName(unstocked)


def with_reservations(inventory: DataFrame, reservations: DataFrame, now: dt.datetime) -> DataFrame:
    """``inventory`` with the reserved units of all ``reservations``, on a product's first row if it has several."""
    units = reservations.where("is_reserved and units > 0").groupBy("product_id").agg(F.sum("units").alias("newly"))
    first = inventory.where("product_id is not null").groupBy("product_id").agg(F.min("id").alias("id")).join(units, "product_id")
    raised = inventory.join(first.drop("product_id"), "id", "left").withColumns(
        {
            "reserved_stock": F.when(F.col("newly").isNull(), F.col("reserved_stock"))
            .otherwise(F.coalesce("reserved_stock", F.lit(0)) + F.col("newly")).cast("int"),
            "updated_at": F.when(F.col("newly").isNull(), F.col("updated_at")).otherwise(F.lit(now).cast("timestamp")),
        }
    )
    return with_generated(raised.drop("newly"), "inventory")
