"""Receipts, cost prices, repeats, reservations, settled calendars and forecasts against plain versions."""

import datetime as dt
from collections import defaultdict

import pytest

from chairtime.operators import costs, receipts, repeats, reservations
from chairtime.plans import upkeep
from tests.reference import assert_same, duck, spark_rows, sql_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]
CASES = [
    ("receipts", upkeep.appointment_receipts, receipts.APPOINTMENT_RECEIPTS_SQL),
    ("cost history", upkeep.refresh_cost_prices, costs.COST_HISTORY_SQL),
    ("repeats", upkeep.merge_repeat_requests, repeats.REPEATED_REQUESTS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    want = sql_rows(duck(f"{data_root}/{folder}"), sql)
    assert want
    assert_same(spark_rows(job(spark, f"{data_root}/{folder}")), want, name)


def late(created):
    return created is None, created


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_is_reserved_in_order_and_once(spark, data_root, folder, tmp_path):
    con, free = duck(f"{data_root}/{folder}"), {}
    for product, units in con.execute("SELECT product_id, sum(current_stock - coalesce(reserved_stock, 0)) FROM inventory GROUP BY 1").fetchall():
        free[product] = int(units)
    free.pop(None, None)
    start, want = dict(free), []
    orders = con.execute("SELECT DISTINCT id, product_id, abs(quantity), created_at FROM stock_movements WHERE movement_type = 'sale'").fetchall()
    for order, product, units, _ in sorted(orders, key=lambda o: (*late(o[3]), o[0])):
        served = product in free and free[product] >= units
        if served:
            free[product] -= units
        want.append((order, product, units, served, free.get(product)))
    for version in (0, 1):
        got = upkeep.reserve_stock(spark, f"{data_root}/{folder}", str(tmp_path))
        assert_same(spark_rows(got.select("order_id", "product_id", "units", "is_reserved", "free_after")), want)
        stock = spark.read.parquet(f"{tmp_path}/inventory/{version}")
        left = {r[0]: r[1] for r in stock.where("product_id is not null").groupBy("product_id").agg({"available_stock": "sum"}).collect()}
        assert all(left[p] == free[p] for p in free if free[p] != start[p])


def test_reservations_of_odd_orders(spark):
    """Ties, missing times, products and units, orders for nothing, and stock below zero; all made up."""
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    orders = spark.createDataFrame([
        ("a", "p", 3, day(2)), ("b", "p", 3, day(2)), ("c", "p", 2, day(2)), ("d", "p", 1, None), ("e", "p", 0, day(1)), ("f", "p", None, day(3)),
        ("g", "p", 1, day(1, 9)), ("h", "low", 0, day(1)), ("i", "low", 1, day(1)), ("j", "low", None, day(1)), ("k", None, 1, day(1)),
        ("l", "none", 0, day(1)), ("m", "p", 9, day(1))], "order_id string, product_id string, units bigint, created_at timestamp")
    free = spark.createDataFrame([("p", 7), ("low", -2), ("idle", 5)], "product_id string, free bigint")
    got = {r.order_id: (r.is_reserved, r.free_after) for r in reservations.reserve(orders, free).collect()}
    assert got == {
        "m": (False, 7), "e": (True, 7), "g": (True, 6), "a": (True, 3), "b": (True, 0), "c": (False, 0), "f": (None, 0), "d": (False, 0),
        "h": (False, -2), "i": (False, -2), "j": (False, -2), "k": (False, None), "l": (False, None)}


def blocks(s, e, ps, pe):
    return s <= ps < e or s < pe <= e or (s >= ps and e <= pe)


@pytest.mark.parametrize("folder", FOLDERS)
def test_settled_calendar_follows_the_queue(spark, data_root, folder, tmp_path):
    con, taken = duck(f"{data_root}/{folder}"), defaultdict(list)
    live = con.execute(
        "SELECT DISTINCT id, staff_id, appointment_date, start_time, end_time, status, created_at FROM appointments "
        "WHERE status NOT IN ('cancelled', 'no_show') AND staff_id IS NOT NULL"
    ).fetchall()
    shifts = con.execute(
        "SELECT DISTINCT staff_id, day_of_week, start_time, end_time FROM staff_schedules "
        "WHERE is_available AND staff_id IN (SELECT id FROM staff WHERE is_active) ORDER BY staff_id"
    ).fetchall()
    is_open = lambda a: a[5] in ("scheduled", "confirmed")
    for _, who, day, s, e, *_ in (a for a in live if not is_open(a)):
        taken[who, day].append((s, e))
    want = []
    for a, who, day, s, e, _, _ in sorted(filter(is_open, live), key=lambda a: (*late(a[6]), a[0])):
        free = lambda p: not any(blocks(*t, s, e) for t in taken[p, day])
        fitting = [p for p, weekday, opens, closes in shifts if weekday == day.isoweekday() % 7 and opens <= s and closes >= e]
        new = who if free(who) else next(filter(free, fitting), None)
        if new:
            taken[new, day].append((s, e))
        want.append((a, day, who, new, "rebook" if new is None else "kept" if new == who else "moved"))
    assert {"kept", "moved"} <= {w[4] for w in want}
    assert_same(spark_rows(upkeep.settle_double_bookings(spark, f"{data_root}/{folder}", str(tmp_path))), want)
    now_with = {r.id: r.staff_id for r in spark.read.parquet(f"{tmp_path}/appointments").select("id", "staff_id").collect()}
    assert all(now_with[w[0]] == w[3] for w in want)


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_forecast_beats_the_mean_of_recent_weeks(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    seen = defaultdict(int)
    for day, hour, n in con.execute(
        "SELECT appointment_date, CAST(substr(start_time, 1, 2) AS INT), count(DISTINCT id) FROM appointments WHERE appointment_date >= '2025-04-06' GROUP BY 1, 2"
    ).fetchall():
        seen[day, hour] = n
    plain = defaultdict(float)
    for (day, hour), n in list(seen.items()):
        if day < upkeep.FORECAST_FROM:
            plain[day.weekday(), hour] += n / 8
    rows = upkeep.forecast_bookings(spark, f"{data_root}/{folder}").collect()
    assert len({(r.date, r.hour) for r in rows}) == len(rows) == 720 and all(r.expected >= 0 for r in rows)
    error = lambda guess: sum((seen[r.date, r.hour] - guess(r)) ** 2 for r in rows)
    assert error(lambda r: r.expected) <= error(lambda r: plain[r.date.weekday(), r.hour])


def test_unbilled_sales_name_their_reason(spark, data_root, tmp_path):
    bills = upkeep.appointment_receipts(spark, f"{data_root}/sf0.01", str(tmp_path))
    unbilled = spark.read.parquet(f"{tmp_path}/unbilled_sales")
    lines = spark.read.parquet(f"{tmp_path}/receipt_lines")
    booked = duck(f"{data_root}/sf0.01").execute(
        "SELECT count(DISTINCT id) FROM stock_movements WHERE movement_type = 'sale' AND reference_type = 'appointment' AND reference_id IS NOT NULL"
    ).fetchone()[0]
    assert unbilled.where("reason is null").isEmpty() and unbilled.count() + lines.where("kind = 'product'").count() == booked
    assert lines.where("kind = 'service'").count() == bills.count()
