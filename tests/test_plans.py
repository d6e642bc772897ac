"""Plan checks: what the physical plans of the batch jobs must and must not contain."""

import re

import pytest

from chairtime.operators import reservations
from chairtime.plans import dashboard as DB
from chairtime.plans import operations as O
from chairtime.plans import reports as P

BATCH_JOBS = {
    "revenue_by_period": P.revenue_by_period,
    "revenue_growth": P.revenue_growth,
    "top_services": P.top_services,
    "staff_performance": P.staff_performance,
    "customer_summary": P.customer_summary,
    "customer_summary_by_email": P.customer_summary_by_email,
    "customer_profiles": P.customer_profiles,
    "appointment_summary": P.appointment_summary,
    "inventory_summary": P.inventory_summary,
    "no_show_rate_by_customer": P.no_show_rate_by_customer,
    "dashboard_kpis": DB.dashboard_kpis_job,
    "dashboard_kpis_backfill": DB.dashboard_kpis_backfill_job,
    "check_availability": O.check_availability,
    "double_bookings": O.double_bookings,
    "available_slots": O.available_slots,
    "free_slots_all_staff": O.free_slots_all_staff,
    "confirmable_requests": O.confirmable_requests,
    "calendar_events": O.calendar_events,
    "apply_movements": O.apply_movements,
    "stock_balance_history": O.stock_balance_history,
    "month_end_stock_value": O.month_end_stock_value,
    "visible_rows": O.visible_rows,
    "shift_utilisation": O.shift_utilisation,
}

INTERVAL_JOBS = ["check_availability", "double_bookings", "available_slots", "free_slots_all_staff", "confirmable_requests"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they look when no side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plans_run_no_python(spark, data_root, name):
    plan = plan_of(BATCH_JOBS[name](spark, f"{data_root}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, name


@pytest.mark.parametrize("name", INTERVAL_JOBS)
def test_interval_joins_are_keyed_not_nested_loops(no_broadcast, data_root, name):
    plan = plan_of(BATCH_JOBS[name](no_broadcast, f"{data_root}/sf0.01"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan, name


def test_window_filters_and_columns_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(P.revenue_by_period(spark, f"{data_root}/sf0.01"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    appts = next(s for s in scans if "appointments.parquet" in s)
    moves = next(s for s in scans if "stock_movements.parquet" in s)
    assert "GreaterThanOrEqual(appointment_date" in appts and "LessThanOrEqual(appointment_date" in appts
    assert "EqualTo(status,completed)" in appts
    assert "GreaterThanOrEqual(created_at" in moves and "EqualTo(movement_type,sale)" in moves
    # Column pruning: only the columns the report uses are read.
    assert appts.split("ReadSchema: ")[1].startswith(
        "struct<id:string,service_id:string,appointment_date:date,status:string>")
    assert "notes" not in moves.split("ReadSchema")[1]


def test_double_bookings_pair_only_wrapped_appointments(no_broadcast, data_root):
    plan = plan_of(O.double_bookings(no_broadcast, f"{data_root}/sf0.01"))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line and "Reused" not in line]
    # Appointments are dealt by (staff_id, appointment_date) once for the time line and once for each join side; no further shuffle.
    assert len(exchanges) <= 3 and all("REPARTITION_BY_COL" in e for e in exchanges)
    assert plan.count("SortMergeJoin") == 1


def test_double_bookings_sort_appointments_without_a_table_of_them(no_broadcast, data_root):
    """Copies are told on the sorted time line, so no task holds all its appointments once more to tell them."""
    plan = plan_of(O.double_bookings(no_broadcast, f"{data_root}/sf0.01"))
    before_window = plan[plan.rindex("+- Window") :].split("Exchange")[0]
    assert "Sort" in before_window and "Generate" in before_window and "HashAggregate" not in before_window


def test_orders_are_not_shuffled_back_to_their_reservations(no_broadcast):
    """Served orders join the queue as further rows of their product and day, so no join by order is needed."""
    orders = no_broadcast.createDataFrame([("o", "p", 1, None)], "order_id string, product_id string, units bigint, created_at timestamp")
    free = no_broadcast.createDataFrame([("p", 1)], "product_id string, free bigint")
    plan = plan_of(reservations.reserve(orders, free))
    assert "hashpartitioning(product_id#" in plan and "hashpartitioning(order_id#" not in plan
