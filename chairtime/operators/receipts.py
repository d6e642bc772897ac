"""Receipts of completed appointments, and sales that no receipt bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions.joins import left_join_nullable_key
from chairtime.functions.numeric import TOTAL


def booked_sales(appointments: DataFrame, movements: DataFrame, products: DataFrame) -> DataFrame:
    """Retail sales booked on an appointment, each once, with the ``reason`` why no receipt bills them; NULL if one does."""
    sold = movements.where("movement_type = 'sale' and reference_type = 'appointment' and reference_id is not null")
    sales = sold.select(F.col("reference_id").alias("appointment_id"), "id", "product_id", F.abs(F.col("quantity").cast("long")).alias("units"))
    states = appointments.select(F.col("id").alias("appointment_id"), F.coalesce("status", F.lit("without status")).alias("status"))
    goods = products.select(F.col("id").alias("product_id"), "name", "unit_price").dropDuplicates(["product_id"])
    reason = (
        F.when(F.col("status").isNull(), "unknown appointment")
        .when(F.col("status") != "completed", F.concat(F.lit("appointment is "), "status"))
        .when(F.col("unit_price").isNull(), "unknown product")
    )
    found = sales.distinct().join(states.dropDuplicates(["appointment_id"]), "appointment_id", "left")
    return left_join_nullable_key(found, goods, "product_id").withColumn("reason", reason).drop("status")


def receipt_lines(completed: DataFrame, services: DataFrame, sales: DataFrame) -> DataFrame:
    """One line for the service of every completed appointment and one for each of its retail sales.

    A service costs what the appointment says, or else its catalogue price, or 0
    if it is unknown. ``sales`` are those of ``booked_sales``.
    """
    offered = services.select(F.col("id").alias("service_id"), "name", "price").dropDuplicates(["service_id"])
    price = F.coalesce("total_price", "price", F.lit(0)).cast(TOTAL)
    service = left_join_nullable_key(completed, offered, "service_id").select(
        "appointment_id", F.lit("service").alias("kind"), F.col("service_id").alias("item_id"), "name",
        F.lit(1).cast("long").alias("units"), price.alias("amount"),
    )
    retail = sales.where("reason is null").select(
        "appointment_id", F.lit("product").alias("kind"), F.col("product_id").alias("item_id"), "name",
        "units", (F.col("units") * F.col("unit_price")).cast(TOTAL).alias("amount"),
    )
    return service.unionByName(retail)


def completed_appointments(appointments: DataFrame) -> DataFrame:
    done = appointments.where("status = 'completed'")
    columns = ["appointment_date", "customer_id", "service_id", "total_price"]
    return done.select(F.col("id").alias("appointment_id"), *columns).dropDuplicates(["appointment_id"])


def receipts(completed: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """What each completed appointment comes to, from its lines, with the customer's name and email as stored."""
    of = lambda kind, column: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))
    sums = lines.groupBy("appointment_id").agg(
        of("service", "amount").cast(TOTAL).alias("service_amount"),
        of("product", "units").cast("long").alias("retail_units"),
        of("product", "amount").cast(TOTAL).alias("retail_amount"),
        F.sum("amount").cast(TOTAL).alias("total"),
    )
    people = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    named = left_join_nullable_key(completed, people.dropDuplicates(["customer_id"]), "customer_id")
    return named.join(sums, "appointment_id").select(
        "appointment_id", "appointment_date", "customer_name", "customer_email", "service_amount", "retail_units", "retail_amount", "total"
    )


APPOINTMENT_RECEIPTS_SQL = """
WITH a AS (SELECT DISTINCT id, appointment_date, customer_id, service_id, total_price FROM appointments WHERE status = 'completed'),
m AS (SELECT DISTINCT id, reference_id, product_id, quantity FROM stock_movements WHERE movement_type = 'sale' AND reference_type = 'appointment')
SELECT a.id AS appointment_id, a.appointment_date,
       (SELECT any_value(name) FROM customers c WHERE c.id = a.customer_id) AS customer_name,
       (SELECT any_value(email) FROM customers c WHERE c.id = a.customer_id) AS customer_email,
       CAST(coalesce(a.total_price, (SELECT any_value(price) FROM services s WHERE s.id = a.service_id), 0) AS DECIMAL(20,2)) AS service_amount,
       CAST(coalesce(r.units, 0) AS BIGINT) AS retail_units,
       CAST(coalesce(r.amount, 0) AS DECIMAL(20,2)) AS retail_amount,
       CAST(coalesce(a.total_price, (SELECT any_value(price) FROM services s WHERE s.id = a.service_id), 0) + coalesce(r.amount, 0) AS DECIMAL(20,2)) AS total
FROM a LEFT JOIN (SELECT m.reference_id, sum(abs(m.quantity)) AS units, sum(abs(m.quantity) * p.unit_price) AS amount
                  FROM m JOIN products p ON p.id = m.product_id GROUP BY 1) r ON r.reference_id = a.id
"""
