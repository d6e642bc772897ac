"""Jobs that store what they compute.

Writes never change a table in place: appends add only rows whose key is
missing (so a retry or rerun adds nothing), and a new table state goes to a
new folder that the caller names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.operators import additions, delivery, integrity, purchasing
from chairtime.operators import bookings as D
from chairtime.operators import stock as B
from chairtime.plans.defaults import IDLE_SINCE
from chairtime.session import checkpoint_root, use_utc, work_path
from chairtime.sources.tables import Tables, append_missing, read_raw, run_together, write_table


def store_confirmations(requests, services, decisions, user: str | None, now: dt.datetime, out_dir: str) -> DataFrame:
    """Confirm requests and store what follows under ``out_dir``; return all confirmations stored there.

    The confirmations are stored first, once per request. ``customers``,
    ``appointments`` and ``online_booking_requests`` (the requests as changed)
    then get the rows that follow from the stored confirmations and that they
    lack. So a run that stopped half-way is completed by the next one, and a
    rerun adds nothing. Rejected requests are stored with their reasons.
    """
    confirmed, rejects = D.decide_confirmations(requests, services, decisions, now)
    path = f"{out_dir}/confirmations"
    append_missing(confirmed, path, "request_id")
    append_missing(rejects, f"{out_dir}/rejects", "request_id")
    stored = requests.sparkSession.read.schema(confirmed.schema).parquet(path)
    visits, appointments, updated = D.confirmation_writes(stored, requests, user)
    append_missing(visits, f"{out_dir}/customers")
    append_missing(appointments, f"{out_dir}/appointments")
    changed = updated.join(stored.select(F.col("request_id").alias("id")), "id", "left_semi")
    append_missing(changed, f"{out_dir}/online_booking_requests")
    return stored.select(*D.CONFIRMATION_COLUMNS)


def with_rejects(accepted: DataFrame, rejects: DataFrame, name: str) -> DataFrame:
    """Store the rejected entries of job ``name``, with their reasons, and return the accepted ones."""
    write_table(rejects, work_path(rejects.sparkSession, f"{name}-rejects"))
    return accepted


def store_registrations(result, products_path: str, inventory_path: str) -> DataFrame:
    """Append accepted products and their stock rows together; return the stock rows."""
    products, stock_rows, rejects = result
    with_rejects(products, rejects, "register-products")
    append_missing(products, products_path, "id")
    append_missing(stock_rows, inventory_path, "product_id")
    return stock_rows


def _stable_folder(spark: SparkSession, name: str, key: str) -> str:
    digest = hashlib.sha256(key.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{digest}"


def ingest_movements(spark: SparkSession, batch_dir: str, data_dir: str, ledger_path: str, out_path: str | None = None) -> DataFrame:
    """Check a delivered batch of stock movements, record it and update balances.

    The batch is read with the ledger's declared schema. Rows with an unknown
    movement type, no product or an unknown product are stored beside the
    ledger, in a folder ending in ``-rejects``, with a reason; redelivered ids
    count once; accepted rows are appended to the ledger only when their id is
    new; the balances (opening snapshot plus the whole ledger) go to a new
    folder. Rerunning the same batch leaves ledger and balances unchanged.
    """
    t = Tables(use_utc(spark), data_dir)
    batch = read_raw(spark, batch_dir, "stock_movements").dropDuplicates(["id"])
    ok, bad = B.validate_movements(batch, t.products)
    append_missing(bad, f"{ledger_path.rstrip('/')}-rejects", "id")
    append_missing(ok, ledger_path, "id")
    ledger = spark.read.schema(ok.schema).parquet(ledger_path)
    balances = B.apply_movements(t.inventory, ledger).select(*B.BALANCE_COLUMNS)
    return write_table(balances, out_path or work_path(spark, "balances"))


def stock_movement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the folder's movements as one delivery into a ledger of their own, which reruns find again."""
    return ingest_movements(spark, data_dir, data_dir, _stable_folder(spark, "ledger", data_dir))


# Reference SQL: the balances a delivery of the whole ledger table leads to.
STOCK_MOVEMENT_INGEST_SQL = B.ACCEPTED_BALANCES_SQL


def append_movements_once(ledger: DataFrame, batch: DataFrame, out_path: str) -> DataFrame:
    """Write ledger plus the batch rows it lacks (each id once) to a new folder."""
    return write_table(B.append_movements_once(ledger, batch), out_path)


def write_all(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each named frame under ``out_dir`` and list (table, path, rows)."""
    spark = next(iter(tables.values())).sparkSession

    def store(name: str, df: DataFrame) -> tuple[str, str, int]:
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    rows = run_together(partial(store, name, df) for name, df in tables.items())
    return spark.createDataFrame(rows, "table_name string, path string, row_count long").withColumn(
        "written_at", F.current_timestamp()
    )


def rebuild_supplier_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the supplier orders and their lines that the ledger's purchases name; return the orders' figures."""
    root = out_dir or work_path(use_utc(spark), "supplier-orders")
    lines = write_table(purchasing.supplier_order_lines(Tables(spark, data_dir).stock_movements), f"{root}/supplier_order_items")
    orders = purchasing.supplier_orders(lines).withColumn("status", F.lit("received"))
    return write_table(orders, f"{root}/supplier_orders").drop("status")


def delete_idle_logins(spark: SparkSession, data_dir: str, idle_since: dt.datetime = IDLE_SINCE, out_dir: str | None = None) -> DataFrame:
    """Delete logins that did not sign in since ``idle_since``, as the first admin, with all they own.

    Stores the remaining rows of every table and returns the outcome per login.
    The admin's own account stays, and so do logins that other rows still need.
    Without an admin nothing is deleted.
    """
    t = Tables(use_utc(spark), data_dir)
    root = out_dir or work_path(spark, "delete-logins")
    store = lambda df: write_table(df, work_path(spark, "delete-logins-round"))
    admin = t.user_roles.where("role = 'admin'").agg(F.min("user_id")).first()[0]
    idle = t.users.where(F.col("last_sign_in_at").isNull() | (F.col("last_sign_in_at") < F.lit(idle_since))).select(F.col("id").alias("login_id"))
    if admin is None:
        none = F.lit(0).cast("long")
        return idle.distinct().select("login_id", F.lit("forbidden").alias("outcome"), none.alias("visits_deleted"), none.alias("appointments_deleted"))
    idle = idle.where(F.col("login_id") != admin).distinct()
    gone = integrity.deletable_together(idle, t.customers, t.appointments, t.stock_movements, store)
    tables = integrity.without_logins(gone, t.user_roles, t.customers, t.appointments, t.online_booking_requests)
    for name, table in zip(("user_roles", "customers", "appointments", "online_booking_requests"), tables):
        write_table(table, f"{root}/{name}")
    write_table(t.users.join(gone.withColumnRenamed("login_id", "id"), "id", "left_anti"), f"{root}/users")
    visits = t.customers.select(F.col("id").alias("customer_id"), F.col("user_id").alias("login_id")).join(gone, "login_id")
    booked = t.appointments.select("id", "customer_id").distinct().join(visits, "customer_id").groupBy("login_id").agg(F.count("*").alias("appointments_deleted"))
    counted = visits.groupBy("login_id").agg(F.count("*").alias("visits_deleted")).join(booked, "login_id", "left")
    outcomes = idle.join(gone.withColumn("outcome", F.lit("deleted")), "login_id", "left").unionByName(
        spark.range(1).select(F.lit(admin).alias("login_id"), F.lit("own account").alias("outcome"))
    )
    return outcomes.join(counted, "login_id", "left").select(
        "login_id",
        F.coalesce("outcome", F.lit("blocked")).alias("outcome"),
        F.coalesce("visits_deleted", F.lit(0)).alias("visits_deleted"),
        F.coalesce("appointments_deleted", F.lit(0)).alias("appointments_deleted"),
    )


def store_new_staff(new: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store new employees, their shifts, their skills and the rejected entries; return the employees with both counts."""
    stored = {name: write_table(rows, f"{out_dir}/{name}") for name, rows in new.items()}
    counted = lambda table, name: stored[table].groupBy(F.col("staff_id").alias("id")).agg(F.count("*").alias(name))
    staff = stored["staff"].join(counted("staff_schedules", "shifts"), "id", "left").join(counted("staff_services", "skills"), "id", "left")
    return staff.fillna(0, ["shifts", "skills"])


def store_catalogue(services, products, now: dt.datetime, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store imported (rows, rejects) of services and products, and an empty stock row per product; return both tables."""
    for name, (_, rejects) in (("services", services), ("products", products)):
        write_table(rejects, f"{out_dir}/rejects/{name}")
    new_products = write_table(products[0], f"{out_dir}/products")
    write_table(additions.empty_stock(new_products, now), f"{out_dir}/inventory")
    return write_table(services[0], f"{out_dir}/services"), new_products


def store_delivery(delivered: dict[str, DataFrame], now: dt.datetime, out_dir: str) -> DataFrame:
    """Load a catalogue delivery into the tables under ``out_dir`` and return the outcome of every entry.

    Rejected entries are stored with their reason. Ids follow from entry ids, so
    a rerun of the same delivery adds nothing. See ``delivery.judge_delivery``
    for the entries.
    """
    judged = {
        table: write_table(entries, work_path(entries.sparkSession, f"judged-{table}"))
        for table, entries in delivery.judge_delivery(delivered).items()
    }
    outcomes = None
    for table, entries in judged.items():
        append_missing(delivery.new_rows(entries, table, now), f"{out_dir}/{table}")
        append_missing(entries.where("reason is not null").select("entry_id", "reason"), f"{out_dir}/rejects/{table}", "entry_id")
        of = lambda column, kind: F.col(column).cast(kind) if column in entries.columns else F.lit(None).cast(kind).alias(column)
        outcome = entries.select(
            F.lit(table).alias("table_name"), "entry_id", of("name", "string"), "parent_entry_id",
            of("open_time", "int"), of("close_time", "int"), F.col("reason").isNull().alias("is_loaded"),
        )
        outcomes = outcome if outcomes is None else outcomes.unionByName(outcome)
    return outcomes
