"""A small salon, worked out by hand, against the operators.

All rows are made up for the test. 2024-03-04 is a Monday; the window is
2024-03-01 to 2024-03-31 unless stated.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairtime.operators import reports as R
from chairtime.operators import scheduling as C
from chairtime.operators import stock as B
from chairtime.schema import typed_schema

D = dt.date
T = dt.datetime
S, E = "2024-03-01", "2024-03-31"


def hm(h, m=0):
    return h * 3600 + m * 60


def make(spark, table, rows):
    schema = typed_schema(table)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def salon(spark):
    staff = make(spark, "staff", [
        {"id": "t1", "name": "t1", "is_active": True},
        {"id": "t2", "name": "t2", "is_active": True},
        {"id": "t3", "name": "t3", "is_active": True},
        {"id": "t4", "name": "t4", "is_active": False},
    ])
    schedules = make(spark, "staff_schedules", [
        {"id": "w1", "staff_id": "t1", "day_of_week": 1, "start_time": hm(9), "end_time": hm(12), "is_available": True},
    ])
    categories = make(spark, "service_categories", [{"id": "k1", "name": "Hands", "is_active": True}])
    services = make(spark, "services", [
        {"id": "v1", "category_id": "k1", "name": "v1", "duration_minutes": 30, "price": Decimal("20.00"), "is_active": True},
        {"id": "v2", "category_id": "k1", "name": "v2", "duration_minutes": 60, "price": Decimal("50.00"), "is_active": True},
        {"id": "v3", "category_id": "k1", "name": "v3", "duration_minutes": 45, "price": Decimal("70.00"), "is_active": True},
        {"id": "v4", "category_id": None, "name": "v4", "duration_minutes": 30, "price": Decimal("10.00"), "is_active": True},
    ])
    appts = [
        ("a1", "t1", "v1", D(2024, 3, 4), hm(9), hm(9, 30), "completed"),
        ("a2", "t1", "v2", D(2024, 3, 4), hm(10), hm(11), "completed"),
        ("a3", "t1", "v1", D(2024, 3, 11), hm(9), hm(9, 30), "completed"),
        ("a4", "t2", "v1", D(2024, 3, 4), hm(9), hm(9, 30), "cancelled"),
        ("a5", "t1", "v4", D(2024, 3, 5), hm(14), hm(14, 30), "completed"),
        ("a6", "t1", "v2", D(2024, 3, 6), hm(9), hm(10), "no_show"),
    ]
    appointments = make(spark, "appointments", [
        dict(zip(["id", "staff_id", "service_id", "appointment_date", "start_time", "end_time", "status"], a)) for a in appts
    ] + [{"id": "a1", "staff_id": "t1", "service_id": "v1", "appointment_date": D(2024, 3, 4),
          "start_time": hm(9), "end_time": hm(9, 30), "status": "completed"}])  # a redelivered copy
    products = make(spark, "products", [
        {"id": "p1", "name": "p1", "unit_price": Decimal("10.00"), "cost_price": Decimal("4.00"), "low_stock_threshold": 5, "is_active": True},
        {"id": "p2", "name": "p2", "unit_price": Decimal("8.00"), "cost_price": None, "low_stock_threshold": 5, "is_active": True},
        {"id": "p3", "name": "p3", "unit_price": Decimal("5.00"), "cost_price": Decimal("2.00"), "low_stock_threshold": 5, "is_active": True},
        {"id": "p4", "name": "p4", "unit_price": Decimal("3.00"), "cost_price": Decimal("1.00"), "low_stock_threshold": 5, "is_active": True},
    ])
    inventory = make(spark, "inventory", [
        {"id": "i1", "product_id": "p1", "current_stock": 6, "reserved_stock": 0, "available_stock": 6},
        {"id": "i3", "product_id": "p3", "current_stock": 1, "reserved_stock": 0, "available_stock": 1},
    ])
    movements = make(spark, "stock_movements", [
        {"id": "m1", "product_id": "p1", "movement_type": "sale", "quantity": -2, "created_at": T(2024, 3, 4, 12)},
        {"id": "m2", "product_id": "p2", "movement_type": "sale", "quantity": -1, "created_at": T(2024, 3, 7, 12)},
        {"id": "m3", "product_id": "p3", "movement_type": "sale", "quantity": -3, "created_at": T(2024, 3, 7, 13)},
        {"id": "m4", "product_id": "p2", "movement_type": "purchase", "quantity": 9, "created_at": T(2024, 3, 8, 12)},
        {"id": "m5", "product_id": "p1", "movement_type": "purchase", "quantity": 1, "created_at": T(2024, 3, 9, 12)},
    ])
    customers = make(spark, "customers", [
        {"id": "c0", "email": "y@example.com", "created_at": T(2023, 12, 20, 10), "service_price": Decimal("10")},
        {"id": "c1", "email": "x@example.com", "created_at": T(2024, 1, 5, 10), "service_price": Decimal("20")},
        {"id": "c2", "email": "y@example.com", "created_at": T(2024, 1, 31, 10), "service_price": Decimal("30")},
        {"id": "c3", "email": "x@example.com", "created_at": T(2024, 2, 10, 10), "service_price": Decimal("40")},
        {"id": "c4", "email": "x@example.com", "created_at": T(2024, 2, 20, 10), "service_price": Decimal("50")},
    ])
    return dict(staff=staff, schedules=schedules, categories=categories, services=services, appointments=appointments,
                products=products, inventory=inventory, movements=movements, customers=customers)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_daily_revenue_total_and_growth(salon):
    s = salon
    daily = R.revenue_by_period(s["appointments"], s["services"], s["movements"], s["products"], S, E)
    got = sorted(rows(daily, "date", "revenue", "appointment_count", "service_revenue", "product_revenue"))
    assert got == [
        (D(2024, 3, 4), Decimal("90.00"), 2, Decimal("70.00"), Decimal("20.00")),
        (D(2024, 3, 5), Decimal("10.00"), 1, Decimal("10.00"), Decimal("0.00")),
        (D(2024, 3, 7), Decimal("23.00"), 0, Decimal("0.00"), Decimal("23.00")),
        (D(2024, 3, 11), Decimal("20.00"), 1, Decimal("20.00"), Decimal("0.00")),
    ]
    assert rows(R.revenue_total(daily), "total_revenue") == [(Decimal("143.00"),)]
    assert rows(R.revenue_growth(daily), "first_half", "second_half", "growth_pct") == [
        (Decimal("100.00"), Decimal("43.00"), -57.0)
    ]


def test_top_services_keep_unbooked_and_drop_uncategorised(salon):
    s = salon
    top = R.top_services(s["services"], s["categories"], s["appointments"], S, E)
    assert rows(top, "service_id", "booking_count", "total_revenue", "rank") == [
        ("v1", 2, Decimal("40.00"), 1), ("v2", 1, Decimal("50.00"), 2), ("v3", 0, Decimal("70.00"), 3)
    ]


def test_staff_performance(salon):
    s = salon
    got = {r["staff_id"]: r for r in R.staff_performance(s["staff"], s["appointments"], s["services"], S, E).collect()}
    assert set(got) == {"t1", "t2", "t3"}
    assert (got["t2"]["appointments_completed"], got["t2"]["utilization_rate"]) == (0, None)
    assert (got["t3"]["appointments_completed"], got["t3"]["utilization_rate"]) == (0, Decimal("0.00"))
    t1 = got["t1"]
    assert (t1["appointments_completed"], t1["total_revenue"], t1["avg_service_seconds"], t1["utilization_rate"]) == (
        4, Decimal("100.00"), 2250.0, Decimal("7.81"))


def test_customer_summary_and_retention(salon):
    c = salon["customers"]
    summary = R.customer_summary(c, "2024-01-01", E).collect()[0]
    assert (summary["new_customers"], summary["returning_customers"], summary["total_visits"]) == (4, 0, 4)
    assert summary["avg_ticket_size"] == Decimal("35.00")
    ret = R.customer_retention(c, "2024-01-01", E).collect()[0]
    assert (ret["cohort_visits"], ret["returned_visits"], ret["retention_rate"]) == (2, 3, Decimal("150.00"))
    by_email = R.customer_retention_by_email(c, "2024-01-01", E).collect()[0]
    # The by-email cohort days are [start, start + 30): the visit on 01-31 is not in it.
    assert (by_email["cohort_people"], by_email["returned_people"]) == (1, 1)


def test_appointment_summary_and_empty_peak(salon):
    a = salon["appointments"]
    got = R.appointment_summary(a, S, E).collect()
    assert [tuple(got[0])] == [(6, 4, 1, 1, Decimal("66.67"), Decimal("1.50"), 9, 1)]
    assert R.appointment_summary(a, "2024-03-06", "2024-03-06").count() == 0


def test_fold_and_stock_reports(salon):
    s = salon
    bal = B.apply_movements(s["inventory"], s["movements"])
    got = {r["product_id"]: r for r in bal.collect()}
    assert set(got) == {"p1", "p2", "p3"}
    assert (got["p1"]["current_stock"], got["p1"]["last_restock_date"], got["p1"]["last_sale_date"]) == (
        5, T(2024, 3, 9, 12), T(2024, 3, 4, 12))
    assert (got["p2"]["current_stock"], got["p2"]["last_restock_date"], got["p2"]["last_sale_date"]) == (9, None, None)
    assert (got["p3"]["current_stock"], got["p3"]["last_sale_date"]) == (-2, T(2024, 3, 7, 13))
    assert rows(B.lost_movements(s["inventory"], s["movements"]), "movement_id") == [("m2",)]
    summary = B.inventory_summary(s["products"], bal, s["movements"], D(2024, 3, 31)).collect()[0]
    assert tuple(summary)[:6] == (3, 1, 0, Decimal("16.00"), Decimal("112.00"), Decimal("96.00"))
    assert [(m["name"], m["quantity_sold"]) for m in summary["top_moving_products"]] == [("p3", 3), ("p1", 2), ("p2", 1)]
    low = B.low_stock_products(s["products"], bal, s["categories"])
    assert rows(low, "product_id") == [("p3",), ("p1",)]
    status = dict(rows(B.product_stock_status(s["products"], s["categories"], bal), "product_id", "status"))
    assert status == {"p1": "Low Stock", "p2": "In Stock", "p3": "Low Stock", "p4": "Out of Stock"}
    overview = B.stock_overview(s["products"], s["categories"], bal).collect()[0]
    assert (overview["total_products"], overview["low_stock_items"], overview["total_value"]) == (4, 3, Decimal("112.00"))
    history = dict(rows(B.stock_balance_history(s["inventory"], s["movements"]), "movement_id", "balance_after"))
    assert history == {"m1": 4, "m3": -2, "m4": 9, "m5": 5}


def test_availability_probes(spark, salon):
    probes = spark.createDataFrame(
        [("q1", "t1", D(2024, 3, 4), hm(9, 30), hm(10), None),
         ("q2", "t1", D(2024, 3, 4), hm(9, 15), hm(9, 45), None),
         ("q3", "t1", D(2024, 3, 4), hm(9, 15), hm(9, 45), "a1"),
         ("q4", "t2", D(2024, 3, 4), hm(9), hm(9, 30), None),
         ("q5", None, D(2024, 3, 4), hm(9), hm(9, 30), None)],
        "probe_id string, staff_id string, appointment_date date, start_time int, end_time int, exclude string",
    )
    got = dict(rows(C.check_availability(probes, salon["appointments"], "exclude"), "probe_id", "is_available"))
    assert got == {"q1": True, "q2": False, "q3": True, "q4": True, "q5": True}


def test_free_slots(spark, salon):
    days = spark.createDataFrame(
        [("r1", "t1", D(2024, 3, 4), 1800), ("r2", "t1", D(2024, 3, 4), 14400), ("r3", "t1", D(2024, 3, 3), 1800)],
        "request_id string, staff_id string, appointment_date date, duration_s int",
    )
    slots = C.free_slots(days, salon["schedules"], salon["appointments"], ["request_id"])
    assert sorted(rows(slots, "request_id", "start_time")) == [
        ("r1", hm(9, 30)), ("r1", hm(11)), ("r1", hm(11, 15)), ("r1", hm(11, 30))
    ]


def test_double_bookings_count_each_conflict_once(spark, salon):
    extra = make(spark, "appointments", [
        {"id": "a7", "staff_id": "t1", "service_id": "v1", "appointment_date": D(2024, 3, 4),
         "start_time": hm(10, 30), "end_time": hm(11, 30), "status": "scheduled"},
    ])
    got = rows(C.double_bookings(salon["appointments"].unionByName(extra)), "appointment_id", "conflict_count")
    assert sorted(got) == [("a2", 1), ("a7", 1)]


def test_month_end_value_skips_movements_without_time(spark, salon):
    s = salon
    undated = make(spark, "stock_movements", [
        {"id": "m9", "product_id": "p1", "movement_type": "purchase", "quantity": 100, "created_at": None}])
    got = B.month_end_stock_value(s["inventory"], s["movements"].unionByName(undated), s["products"], "2024-02-29", "2024-03-31")
    by_month = {r["month_end"]: (r["units"], r["retail_value"]) for r in got.collect()}
    assert by_month[D(2024, 2, 29)] == (7, Decimal("65.00"))
    assert by_month[D(2024, 3, 31)] == (12, Decimal("112.00"))


def test_empty_inputs_still_give_one_summary_row(spark, salon):
    s = salon
    none = s["customers"].filter(F.lit(False))
    summary = R.customer_summary(none, S, E).collect()
    assert len(summary) == 1 and summary[0]["total_visits"] is None and summary[0]["avg_ticket_size"] is None
    bal = B.apply_movements(s["inventory"].filter(F.lit(False)), s["movements"].filter(F.lit(False)))
    inv = B.inventory_summary(s["products"], bal, s["movements"].filter(F.lit(False)), D(2024, 3, 31)).collect()
    assert len(inv) == 1 and inv[0]["total_products"] == 0 and inv[0]["top_moving_products"] is None
    daily = R.revenue_by_period(s["appointments"], s["services"], s["movements"], s["products"], "2030-01-01", "2030-01-31")
    assert rows(R.revenue_total(daily), "total_revenue") == [(Decimal("0.00"),)]
    assert rows(R.revenue_growth(daily), "growth_pct") == [(0.0,)]
