"""Supplier orders as the stock ledger shows them.

Orders were never stored, but each purchase in the ledger names the order it
was booked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def supplier_order_lines(movements: DataFrame) -> DataFrame:
    """One line per purchase booked against an order; ``total_cost`` is NULL where the unit cost is."""
    bought = movements.where("movement_type = 'purchase' and reference_type = 'supplier_order' and reference_id is not null")
    lines = bought.select(
        "id", F.col("reference_id").alias("order_id"), "product_id", "quantity", F.col("cost_per_unit").alias("unit_cost"), "created_at"
    )
    return lines.distinct().withColumn("total_cost", (F.col("quantity") * F.col("unit_cost")).cast(MONEY))


def supplier_orders(lines: DataFrame) -> DataFrame:
    """What each order brought in and cost, from its lines."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("units"),
        F.sum("total_cost").cast(MONEY).alias("total_amount"),
        F.count_if(F.col("total_cost").isNull()).alias("uncosted_lines"),
        F.max("created_at").alias("received_date"),
    )


SUPPLIER_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT id, reference_id, product_id, quantity, cost_per_unit, created_at FROM stock_movements
           WHERE movement_type = 'purchase' AND reference_type = 'supplier_order' AND reference_id IS NOT NULL)
SELECT reference_id AS order_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * cost_per_unit) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE cost_per_unit IS NULL) AS uncosted_lines, max(created_at) AT TIME ZONE 'UTC' AS received_date
FROM l GROUP BY 1
"""
