"""Gross profit of retail sales, costed at the purchase price of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.sqltext import utc_date


def sales_margin(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per product and month with a sale.

    A sale costs what the product's latest priced purchase up to its time cost,
    or else the catalogue's cost price. Purchases of the same day are found
    within (product, day); earlier ones come from one price per product and
    day, so a product with much of the ledger never fills one task.
    """
    cost = F.when(F.col("movement_type") == "purchase", F.col("cost_per_unit"))
    rows = (
        movements.filter(F.col("created_at").isNotNull() & F.col("product_id").isNotNull())
        .select("id", "product_id", "created_at", "quantity", "movement_type", cost.alias("cost"))
        .distinct()
        .filter((F.col("movement_type") == "sale") | F.col("cost").isNotNull())
        .select("*", F.to_date("created_at").alias("day"), (F.col("movement_type") == "sale").alias("is_sale"))
    )
    so_far = Window.partitionBy("product_id", "day").orderBy("created_at", "is_sale", "id")
    sold = (
        rows.withColumn("cost", F.last("cost", ignorenulls=True).over(so_far))
        .filter("is_sale")
        .groupBy("product_id", "day", "cost")
        .agg(F.sum(F.abs("quantity")).alias("units"))
    )
    last_of_day = F.max_by("cost", F.when(~F.col("is_sale"), F.struct("created_at", "id")))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("product_id", "day")
        .agg(last_of_day.alias("last_cost"))
        .select("product_id", "day", F.last("last_cost", ignorenulls=True).over(earlier).alias("cost_before"))
    )
    catalogue = products.select(F.col("id").alias("product_id"), "unit_price", "cost_price")
    unit_cost = F.coalesce("cost", "cost_before", "cost_price", F.lit(0))
    months = (
        sold.join(before, ["product_id", "day"])
        .join(catalogue, "product_id")
        .groupBy("product_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.coalesce(F.sum(F.col("units") * F.col("unit_price")), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
            F.coalesce(F.sum(F.col("units") * unit_cost), F.lit(0)).cast("decimal(20,2)").alias("cost"),
        )
    )
    return months.withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(20,2)"))


SALES_MARGIN_SQL = f"""
WITH m AS (SELECT DISTINCT id, product_id, movement_type, quantity, cost_per_unit, created_at
           FROM stock_movements WHERE created_at IS NOT NULL),
s AS (SELECT m.*, p.unit_price, p.cost_price FROM m JOIN products p ON p.id = m.product_id WHERE m.movement_type = 'sale'),
c AS (SELECT s.id, s.product_id, s.quantity, s.created_at, s.unit_price,
             coalesce(arg_max(b.cost_per_unit, (b.created_at, b.id)) FILTER (WHERE b.id IS NOT NULL), s.cost_price, 0) AS cost
      FROM s LEFT JOIN m b ON b.product_id = s.product_id AND b.movement_type = 'purchase'
                          AND b.cost_per_unit IS NOT NULL AND b.created_at <= s.created_at
      GROUP BY s.id, s.product_id, s.quantity, s.created_at, s.unit_price, s.cost_price)
SELECT product_id, CAST(date_trunc('month', {utc_date('created_at')}) AS DATE) AS month,
       CAST(coalesce(sum(abs(quantity)), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(abs(quantity) * unit_price), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(abs(quantity) * cost), 0) AS DECIMAL(20,2)) AS cost,
       CAST(coalesce(sum(abs(quantity) * unit_price), 0) - coalesce(sum(abs(quantity) * cost), 0) AS DECIMAL(20,2)) AS profit
FROM c GROUP BY 1, 2
"""
