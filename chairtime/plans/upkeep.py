"""Jobs that put the calendar, the stock and the catalogue in order and store the tables as changed.

New table states go to ``out_dir``, by default a fresh folder; nothing is
changed in place. Every job returns what it decided.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.operators import costs, forecast, receipts, repeats, reservations, settling
from chairtime.plans.defaults import NOW
from chairtime.session import use_utc, work_path
from chairtime.sources.tables import Tables, append_missing, path_exists, write_table

FORECAST_FROM, FORECAST_TO = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def settle_double_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Move clashing open appointments to free colleagues; store the outcomes and the appointments as changed."""
    t = Tables(use_utc(spark), data_dir)
    root = out_dir or work_path(spark, "settled")
    outcomes = write_table(settling.settle_double_bookings(t.appointments, t.staff, t.staff_schedules), f"{root}/outcomes")
    write_table(settling.with_new_staff(t.raw("appointments"), outcomes, now), f"{root}/appointments")
    return outcomes


def appointment_receipts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts of all completed appointments; stores their lines, and booked sales that no receipt bills with the reason."""
    t = Tables(use_utc(spark), data_dir)
    root = out_dir or work_path(spark, "receipts")
    sales = write_table(receipts.booked_sales(t.appointments, t.stock_movements, t.products), f"{root}/booked_sales")
    write_table(sales.where("reason is not null"), f"{root}/unbilled_sales")
    completed = receipts.completed_appointments(t.appointments)
    lines = write_table(receipts.receipt_lines(completed, t.services, sales), f"{root}/receipt_lines")
    return receipts.receipts(completed, lines, t.customers)


def store_reservations(orders: DataFrame, inventory: DataFrame, out_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Reserve stock for the orders that ``out_dir`` has no decision for yet, and return all decisions stored there.

    Decisions count against the free units of later runs, so a rerun reserves
    nothing twice. The stock table with all reservations goes to a new folder
    under ``inventory``, named by a running number.
    """
    spark = orders.sparkSession
    path = f"{out_dir}/reservations"
    free = reservations.free_units(inventory)
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        orders = orders.join(stored.select("order_id"), "order_id", "left_anti")
        promised = stored.where("is_reserved").groupBy("product_id").agg(F.sum("units").alias("promised"))
        free = free.join(promised, "product_id", "left").select("product_id", (F.col("free") - F.coalesce("promised", F.lit(0))).alias("free"))
    # The decision reads the orders several times; stored, they are found once and its steps share their shuffles.
    orders = write_table(orders, work_path(spark, "orders"))
    append_missing(reservations.reserve(orders, free), path, "order_id")
    stored = spark.read.parquet(path)
    version = 0
    while path_exists(spark, f"{out_dir}/inventory/{version}"):
        version += 1
    write_table(reservations.with_reservations(inventory, stored, now), f"{out_dir}/inventory/{version}")
    return stored


def reserve_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve stock for every sale of the ledger as if it were an order still to be met."""
    t = Tables(use_utc(spark), data_dir)
    sold = t.stock_movements.where("movement_type = 'sale'")
    units = F.abs(F.col("quantity").cast("long")).alias("units")
    orders = sold.select(F.col("id").alias("order_id"), "product_id", units, "created_at").dropDuplicates(["order_id"])
    return store_reservations(orders, t.inventory, out_dir or work_path(spark, "reserved"))


def refresh_cost_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """The history of purchase prices; stores it and the products at their latest price."""
    t = Tables(use_utc(spark), data_dir)
    root = out_dir or work_path(spark, "cost-prices")
    history = write_table(costs.cost_history(t.stock_movements, t.products), f"{root}/cost_history")
    write_table(costs.with_latest_costs(t.products, history, now), f"{root}/products")
    return history


def forecast_bookings(spark: SparkSession, data_dir: str, first: dt.date = FORECAST_FROM, last: dt.date = FORECAST_TO) -> DataFrame:
    """Appointments to expect per date and hour of the month ahead."""
    return forecast.forecast_bookings(Tables(use_utc(spark), data_dir).appointments, first, last)


def merge_repeat_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Repeated submissions with their originals; stores them and the requests with repeats cancelled."""
    requests = Tables(use_utc(spark), data_dir).raw("online_booking_requests")
    root = out_dir or work_path(spark, "repeats")
    found = write_table(repeats.repeated_requests(requests), f"{root}/repeats")
    write_table(repeats.without_repeats(requests, found, now), f"{root}/online_booking_requests")
    return found
