"""Jobs over the stored tables: scheduling, stock, catalogue, access and checks.

Each job takes ``(spark, data_dir)`` and optional parameters and returns a
lazy DataFrame. Jobs that store results write to fresh folders under the
session's shared checkpoint root and return what they stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairtime.operators import access as A
from chairtime.operators import bookings as D
from chairtime.operators import catalog as E
from chairtime.operators import integrity as I
from chairtime.operators import demand, margins, people, planning
from chairtime.operators import scheduling as C
from chairtime.operators import stock as B
from chairtime.functions.sqltext import tod
from chairtime.plans.defaults import AS_OF, SPAN_END, SPAN_START
from chairtime.schema import typed_schema
from chairtime.session import use_utc, work_path
from chairtime.sources.tables import Tables, read_table, run_together, write_table


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(use_utc(spark), data_dir)


# ---------------------------------------------------------------- sources


def load_raw_tables(spark, data_dir) -> DataFrame:
    """The appointment export with its declared schema and times as seconds."""
    df = read_table(use_utc(spark), data_dir, "appointments")
    return df.select([F.col(f.name).cast(f.dataType) for f in typed_schema("appointments").fields])


# The raw appointment export as stored, duplicates kept, times in seconds.
LOAD_RAW_TABLES_SQL = f"""
SELECT id, customer_id, staff_id, service_id, appointment_date, {tod('start_time')} AS start_time,
       {tod('end_time')} AS end_time, status, notes, total_price, created_by,
       cancelled_at AT TIME ZONE 'UTC' AS cancelled_at, cancellation_reason,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM appointments
"""


# ---------------------------------------------------------------- catalogue


def category_pickers(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return E.category_pickers(t.service_categories, t.product_categories)


def staff_listing(spark, data_dir) -> DataFrame:
    return E.staff_listing(_t(spark, data_dir).staff)


def service_catalog(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return E.service_catalog(t.services, t.service_categories)


def services_by_category(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return E.services_by_category(t.services, t.service_categories)


def opening_hours(spark, data_dir) -> DataFrame:
    return E.opening_hours(_t(spark, data_dir).business_info)


def customer_visits(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return E.customer_visits(t.customers, t.user_roles)


# ---------------------------------------------------------------- scheduling


def check_availability(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return C.request_availability(t.online_booking_requests, t.services, t.appointments)


def double_bookings(spark, data_dir) -> DataFrame:
    return C.double_bookings(_t(spark, data_dir).appointments)


def available_slots(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return C.available_slots(t.online_booking_requests, t.services, t.staff_schedules, t.appointments)


def free_slots_all_staff(spark, data_dir, start=SPAN_START, end=SPAN_END, minutes=30) -> DataFrame:
    t = _t(spark, data_dir)
    return C.free_slots_all_staff(t.staff_schedules, t.appointments, start, end, minutes)


def shift_utilisation(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    t = _t(spark, data_dir)
    return C.shift_utilisation(t.staff_schedules, t.appointments, start, end)


def calendar_events(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return C.calendar_events(t.appointments, t.customers, t.staff, t.services)


def expand_schedules(spark, data_dir) -> DataFrame:
    return C.expand_schedules(_t(spark, data_dir).staff)


def assign_skills(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return C.assign_skills(t.staff, t.services)


# ---------------------------------------------------------------- booking requests


def request_queue(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return D.request_queue(t.online_booking_requests, t.services, t.staff)


def confirmable_requests(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return D.confirmable_requests(t.online_booking_requests, t.services, t.staff_schedules, t.appointments)


def request_conversion(spark, data_dir) -> DataFrame:
    return D.request_conversion(_t(spark, data_dir).online_booking_requests)


# ---------------------------------------------------------------- stock


def apply_movements(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.apply_movements(t.inventory, t.stock_movements)


def stock_balance_history(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.stock_balance_history(t.inventory, t.stock_movements)


def lost_movements(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.lost_movements(t.inventory, t.stock_movements)


def month_end_stock_value(spark, data_dir, first_month_end=None, last_month_end=AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    first = first_month_end or SPAN_START.replace(day=31)
    return B.month_end_stock_value(t.inventory, t.stock_movements, t.products, first, last_month_end)


def _balances(t: Tables) -> DataFrame:
    return B.apply_movements(t.inventory, t.stock_movements)


def low_stock_products(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.low_stock_products(t.products, _balances(t), t.product_categories)


def product_stock_status(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.product_stock_status(t.products, t.product_categories, _balances(t))


def stock_overview(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return B.stock_overview(t.products, t.product_categories, _balances(t))


def recent_movements(spark, data_dir, limit=10) -> DataFrame:
    t = _t(spark, data_dir)
    return B.recent_movements(t.stock_movements, t.products, limit)


def reorder_suggestions(spark, data_dir, as_of=AS_OF, days=30, cover_days=14) -> DataFrame:
    t = _t(spark, data_dir)
    return B.reorder_suggestions(t.products, _balances(t), t.stock_movements, as_of, days, cover_days)


def sales_margin(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return margins.sales_margin(t.stock_movements, t.products)


def unify_customers(spark, data_dir) -> DataFrame:
    return people.unify_customers(_t(spark, data_dir).customers)


def plan_requests(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return planning.plan_requests(t.online_booking_requests, t.services, t.staff, t.staff_schedules, t.appointments)


def hours_against_demand(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return demand.hours_against_demand(t.business_info, t.online_booking_requests)


def open_inventory(spark, data_dir, quantity=50) -> DataFrame:
    return B.open_inventory(_t(spark, data_dir).products, quantity)


# ---------------------------------------------------------------- access and integrity


def visible_rows(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.visible_rows(t.user_roles, t.customers, t.appointments, t.online_booking_requests, t.stock_movements)


def admin_users(spark, data_dir) -> DataFrame:
    return A.admin_users(_t(spark, data_dir).user_roles)


def user_directory(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.user_directory(t.users, t.user_roles)


def validate_catalog(spark, data_dir, out_dir: str | None = None) -> DataFrame:
    """Every constraint violation of the master tables, which are split like the fact tables."""
    return validate_tables(spark, data_dir, out_dir, I.CATALOG_TABLES)


def validate_tables(spark, data_dir, out_dir: str | None = None, tables=I.CHECKED_TABLES) -> DataFrame:
    """Every constraint violation of ``tables``, the fact tables by default.

    Each checked table is also stored under ``out_dir`` (a fresh folder by
    default), identical copies once, with the ``rules`` that a row breaks. Valid
    rows are in ``<table>/is_valid=true``, the others in ``<table>/is_valid=false``.
    """
    t = _t(spark, data_dir)
    root = out_dir or work_path(spark, "validated")
    stored = write_table(I.validate_tables(t, tables), f"{root}/violations")

    def store(name: str) -> None:
        judged = I.with_rules(getattr(t, name), stored.filter(F.col("table_name") == name))
        judged.write.partitionBy("is_valid").parquet(f"{root}/{name}")

    run_together(partial(store, name) for name in tables)
    return stored
