"""The history of what products cost in purchase, and catalogues kept current by it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cost_history(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Periods of equal purchase price per product: valid_from, valid_to (NULL for the last) and cost_price.

    Of purchases at one moment the one with the largest id counts. Neighbours in
    time are found within (product, day), and across days from one row per
    product and day, so a product with much of the ledger never fills one task.
    """
    known = products.select(F.col("id").alias("product_id"))
    bought = movements.where("movement_type = 'purchase' and cost_per_unit is not null and created_at is not null")
    prices = (
        bought.join(known, "product_id", "left_semi")
        .groupBy("product_id", F.to_date("created_at").alias("day"), "created_at")
        .agg(F.max(F.struct("id", "cost_per_unit"))["cost_per_unit"].alias("cost_price"))
    )
    within = Window.partitionBy("product_id", "day").orderBy("created_at")
    across = Window.partitionBy("product_id").orderBy("day")
    closing = prices.groupBy("product_id", "day").agg(F.max_by("cost_price", "created_at").alias("closing"))
    opening = closing.select("product_id", "day", F.lag("closing").over(across).alias("opening"))
    before = F.coalesce(F.lag("cost_price").over(within), "opening")
    changes = prices.join(opening, ["product_id", "day"]).withColumn("before", before).where("before is null or before <> cost_price")
    first = changes.groupBy("product_id", "day").agg(F.min("created_at").alias("first"))
    following = first.select("product_id", "day", F.lead("first").over(across).alias("next_first"))
    return changes.join(following, ["product_id", "day"]).select(
        "product_id",
        F.col("created_at").alias("valid_from"),
        F.coalesce(F.lead("created_at").over(within), "next_first").alias("valid_to"),
        F.col("cost_price").cast("decimal(10,2)"),
    )


def with_latest_costs(products: DataFrame, history: DataFrame, now: dt.datetime) -> DataFrame:
    """``products`` at their latest purchase price; ``updated_at`` changes only where the price does."""
    latest = history.where("valid_to is null").select(F.col("product_id").alias("id"), F.col("cost_price").alias("latest_cost"))
    changed = F.col("latest_cost").isNotNull() & ~F.col("latest_cost").eqNullSafe(F.col("cost_price"))
    return products.join(latest, "id", "left").select(
        *(
            F.when(changed, {"cost_price": F.col("latest_cost"), "updated_at": F.lit(now).cast("timestamp")}[c]).otherwise(F.col(c)).alias(c)
            if c in ("cost_price", "updated_at")
            else c
            for c in products.columns
        )
    )


COST_HISTORY_SQL = """
WITH m AS (SELECT product_id, created_at, arg_max(cost_per_unit, id) AS cost FROM stock_movements
           WHERE movement_type = 'purchase' AND cost_per_unit IS NOT NULL AND created_at IS NOT NULL
             AND product_id IN (SELECT id FROM products) GROUP BY 1, 2),
c AS (SELECT *, lag(cost) OVER (PARTITION BY product_id ORDER BY created_at) AS before FROM m)
SELECT product_id, created_at AT TIME ZONE 'UTC' AS valid_from,
       lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AT TIME ZONE 'UTC' AS valid_to, cost AS cost_price
FROM c WHERE before IS NULL OR before <> cost
"""
