"""Write operators on small made-up entries: checks, rejects with reasons, repeatable ids."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairtime.operators import access as A
from chairtime.operators import additions
from chairtime.operators import catalog as E
from chairtime.operators import scheduling as C
from chairtime.operators import stock as B
from chairtime.plans import writes
from chairtime.schema import typed_schema

NOW = dt.datetime(2025, 6, 30, 12, 0)


def make(spark, table, rows):
    schema = typed_schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_quick_book_wraps_past_midnight_and_checks_hours(spark):
    services = make(spark, "services", [
        {"id": "v1", "name": "Long", "duration_minutes": 360, "price": Decimal("90.00"), "is_active": True},
        {"id": "v2", "name": "Old", "duration_minutes": 30, "price": Decimal("10.00"), "is_active": False},
    ])
    entries = spark.createDataFrame(
        [("e1", "t1", "v1", dt.date(2025, 7, 1), 68400, dt.date(2025, 6, 30)),
         ("e2", "t1", "v2", dt.date(2025, 7, 1), 36000, dt.date(2025, 6, 30)),
         ("e3", "t1", "v1", dt.date(2025, 7, 1), 30600, dt.date(2025, 6, 30)),
         ("e4", None, "v1", dt.date(2025, 6, 29), 36000, dt.date(2025, 6, 30))],
        "entry_id string, staff_id string, service_id string, appointment_date date, start_time int, submitted_on date",
    )
    booked, rejected = C.quick_book(entries, services)
    got = {r["entry_id"]: r for r in booked.collect()}
    assert set(got) == {"e1"}
    assert (got["e1"]["end_time"], got["e1"]["total_price"]) == (68400 + 21600 - 86400, Decimal("90.00"))
    reasons = {r["entry_id"]: r["reasons"] for r in rejected.collect()}
    assert reasons["e2"] == ["service is not an active service"]
    assert reasons["e3"] == ["start time outside booking hours"]
    assert reasons["e4"] == ["staff_id is required", "date is in the past"]


def test_stored_confirmations_survive_reruns_and_stops(spark, tmp_path, monkeypatch):
    requests = make(spark, "online_booking_requests", [
        {"id": r, "customer_name": r, "service_id": "v1", "preferred_date": dt.date(2025, 7, 1), "preferred_time": at, "status": "pending"}
        for r, at in (("r1", 36000), ("r2", 40000), ("late", 86000))
    ])
    services = make(spark, "services", [{"id": "v1", "name": "Cut", "duration_minutes": 30, "price": Decimal("20.00")}])
    decisions = requests.selectExpr("id as request_id", "cast(null as date) date", "cast(null as int) time", "cast(null as string) staff")
    out = str(tmp_path / "confirmed")
    run = lambda: writes.store_confirmations(requests, services, decisions, "u1", NOW, out).collect()
    append = writes.append_missing

    def stop_at_appointments(rows, path, key="id"):
        if path.endswith("/appointments"):
            raise RuntimeError("stopped")
        return append(rows, path, key)

    with monkeypatch.context() as patched:
        patched.setattr(writes, "append_missing", stop_at_appointments)
        with pytest.raises(RuntimeError):
            run()
    assert sorted(run()) == sorted(run())
    stored = {name: spark.read.parquet(f"{out}/{name}").collect() for name in ("customers", "appointments", "online_booking_requests", "rejects")}
    assert {name: len(rows) for name, rows in stored.items()} == {"customers": 2, "appointments": 2, "online_booking_requests": 2, "rejects": 1}
    assert {r.appointment_id for r in stored["online_booking_requests"]} == {a.id for a in stored["appointments"]}
    assert {a.customer_id for a in stored["appointments"]} == {v.id for v in stored["customers"]}


def test_new_staff_and_products_are_checked_against_stored_ones(spark):
    # Made-up entries: one email and one SKU are stored, others are entered twice.
    entries = spark.createDataFrame(
        [("e1", NOW, "Ann", "a@x.org", None), ("e2", NOW, "Bo", "b@x.org", "1"), ("e3", NOW, "Bob", "b@x.org", "2")],
        "entry_id string, submitted_at timestamp, name string, email string, phone string",
    )
    services = make(spark, "services", [{"id": "v1", "is_active": True}, {"id": "v2", "is_active": False}])
    new = additions.onboard_staff(entries, make(spark, "staff", [{"id": "t1", "email": "a@x.org"}]), services, NOW)
    (bo,) = new["staff"].collect()
    assert (bo.entry_id, bo.role, bo.is_active, bo.hire_date, bo.created_at) == ("e2", "Nail Technician", True, NOW.date(), NOW)
    assert new["staff_schedules"].count() == 6 and new["staff_services"].count() == 1
    assert {r.entry_id: r.reasons for r in new["rejects"].collect()} == {"e1": ["email is already stored"], "e3": ["email was entered before"]}

    rows = [("p1", "Twice", "s1"), ("p2", "One", "s1"), ("p3", "None", "s1"), ("p4", None, "old"), ("p5", "Twice", "old"), ("p6", None, " "), ("p7", None, None)]
    entries = spark.createDataFrame(rows, "entry_id string, category_name string, sku string").withColumn("submitted_at", F.lit(NOW))
    categories = make(spark, "product_categories", [{"id": "c1", "name": "Twice"}, {"id": "c2", "name": "Twice"}, {"id": "c3", "name": "One"}])
    accepted, rejects = additions.import_rows(entries, "products", categories, NOW, make(spark, "products", [{"id": "p", "sku": "old"}]))
    assert {r.entry_id: (r.category_id, r.sku, r.low_stock_threshold) for r in accepted.collect()} == {
        "p2": ("c3", "s1", 10), "p6": (None, None, 10), "p7": (None, None, 10)
    }
    assert {r.entry_id: len(r.reasons) for r in rejects.collect()} == {"p1": 1, "p3": 1, "p4": 1, "p5": 2}
    assert additions.empty_stock(accepted, NOW).where("current_stock = 0 and id is not null").count() == 3


def test_register_products_rejects_blank_names_and_later_skus(spark):
    entries = make(spark, "products", [
        {"id": "p1", "name": "A", "sku": "S1", "category_id": " ", "created_at": dt.datetime(2024, 1, 2)},
        {"id": "p2", "name": "B", "sku": "S1", "created_at": dt.datetime(2024, 1, 1)},
        {"id": "p3", "name": " ", "sku": "S2", "created_at": dt.datetime(2023, 1, 1)},
        {"id": "p4", "name": "C", "sku": "S2", "created_at": dt.datetime(2024, 1, 1)},
        {"id": "p5", "name": "D", "sku": "  ", "created_at": dt.datetime(2024, 1, 1)},
        {"id": "p6", "name": "E", "sku": None, "created_at": dt.datetime(2024, 1, 1)},
    ])
    products, stock_rows, rejected = B.register_products(entries)
    assert sorted(r["id"] for r in products.collect()) == ["p2", "p4", "p5", "p6"]
    assert sorted(r["product_id"] for r in stock_rows.collect()) == ["p2", "p4", "p5", "p6"]
    assert {r["entry_id"]: r["reasons"] for r in rejected.collect()} == {
        "p1": ["sku already registered"], "p3": ["name is required"]}


def test_record_movements_negates_outbound_types(spark):
    entries = spark.createDataFrame(
        [("e1", "p1", "purchase", 5), ("e2", "p1", "sale", 2), ("e3", "p1", "adjustment", -3),
         ("e4", "p1", "return", 1), ("e5", "p1", "damage", 1), ("e6", None, "sale", 1), ("e7", "p1", "gift", 1)],
        "entry_id string, product_id string, movement_type string, quantity int",
    )
    accepted, rejected = B.record_movements(entries, "u1", NOW)
    assert dict((r["entry_id"], r["quantity"]) for r in accepted.collect()) == {"e1": 5, "e2": -2, "e3": 3, "e4": 1, "e5": -1}
    assert sorted(r["entry_id"] for r in rejected.collect()) == ["e6", "e7"]


def test_roles_only_admins_change_others(spark):
    roles = make(spark, "user_roles", [
        {"id": "r1", "user_id": "u1", "role": "admin"}, {"id": "r2", "user_id": "u2", "role": "user"}])
    changes = spark.createDataFrame([("u1", "user"), ("u2", "admin"), ("u3", "user")], "user_id string, role string")
    table, rejects = A.upsert_roles(roles, changes, "u1", True, NOW)
    assert dict((r["user_id"], r["role"]) for r in table.collect()) == {"u1": "admin", "u2": "admin", "u3": "user"}
    assert [r["user_id"] for r in rejects.collect()] == ["u1"]
    table, rejects = A.upsert_roles(roles, changes, "u2", False, NOW)
    assert dict((r["user_id"], r["role"]) for r in table.collect()) == {"u1": "admin", "u2": "user"}
    assert rejects.count() == 3


def test_load_catalog_rejects_ambiguous_names(spark):
    categories = make(spark, "service_categories", [{"id": "k1", "name": "Hands"}, {"id": "k2", "name": "Feet"},
                                                    {"id": "k3", "name": "Feet"}])
    entries = spark.createDataFrame([("s1", "A", "Hands"), ("s2", "B", "Feet"), ("s3", "C", "Nails"), ("s4", "D", None)],
                                    "id string, name string, category_name string")
    rows, rejects = E.load_catalog(entries, categories)
    assert dict((r["id"], r["category_id"]) for r in rows.collect()) == {"s1": "k1", "s3": None, "s4": None}
    assert [r["entry_id"] for r in rejects.collect()] == ["s2"]


def test_service_label_uses_shortest_price(spark):
    categories = make(spark, "service_categories", [{"id": "k1", "name": "Hands"}])
    services = make(spark, "services", [
        {"id": "v1", "category_id": "k1", "name": "Mani", "price": Decimal("42.00"), "is_active": True},
        {"id": "v2", "category_id": None, "name": "Tidy ", "price": Decimal("9.50"), "is_active": True},
        {"id": "v3", "category_id": "k9", "name": "Free", "price": Decimal("0.00"), "is_active": True},
        {"id": "v4", "category_id": "k1", "name": "Gone", "price": Decimal("100.00"), "is_active": None},
    ])
    labels = dict((r["id"], r["label"]) for r in E.service_catalog(services, categories).collect())
    assert labels == {"v1": "Hands - Mani ($42)", "v2": " - Tidy  ($9.5)", "v3": " - Free ($0)"}


def test_write_rules_by_table_and_action(spark):
    from chairtime.operators import access as A

    roles = make(spark, "user_roles", [{"id": "r1", "user_id": "boss", "role": "admin"},
                                       {"id": "r2", "user_id": "u1", "role": "user"}])
    customers = make(spark, "customers", [{"id": "c1", "user_id": "u1"}, {"id": "c2", "user_id": "u2"}])
    appt = "struct<created_by:string,customer_id:string>"
    changes = spark.createDataFrame([
        ("k1", "u1", "insert", None, ("u1", "c1")),          # creator who owns the visit
        ("k2", "u1", "insert", None, ("u1", "c2")),          # visit owned by someone else
        ("k3", "boss", "insert", None, ("x", None)),         # admin
        ("k4", None, "insert", None, ("u1", "c1")),          # anonymous
        ("k5", "u1", "update", ("u1", "c2"), ("u1", "c1")),  # created it, so may read it
        ("k6", "u1", "update", ("x", "c2"), ("u1", "c1")),   # old row not readable
        ("k7", "u1", "delete", ("u1", "c1"), None),          # only admins delete
        ("k8", "boss", "delete", ("u1", "c1"), None),
    ], f"change_id string, actor string, action string, old {appt}, new {appt}")
    got = dict((r["change_id"], r["is_allowed"]) for r in A.authorize_changes(changes, "appointments", customers, roles).collect())
    assert got == {"k1": True, "k2": False, "k3": True, "k4": False, "k5": True, "k6": False, "k7": False, "k8": True}
    reqs = spark.createDataFrame([("q1", None, "insert", None, ("a",)), ("q2", None, "update", ("a",), ("b",)),
                                  ("q3", "u1", "update", ("a",), ("b",)), ("q4", "boss", "delete", ("a",), None)],
                                 "change_id string, actor string, action string, old struct<x:string>, new struct<x:string>")
    got = dict((r["change_id"], r["is_allowed"]) for r in A.authorize_changes(reqs, "online_booking_requests", customers, roles).collect())
    assert got == {"q1": True, "q2": False, "q3": True, "q4": False}
    visits = spark.createDataFrame([("v1", "u1", "update", ("u1",), ("u1",)), ("v2", "boss", "update", ("u1",), ("u1",)),
                                    ("v3", "u1", "update", ("u1",), ("u2",))],
                                   "change_id string, actor string, action string, old struct<user_id:string>, new struct<user_id:string>")
    got = dict((r["change_id"], r["is_allowed"]) for r in A.authorize_changes(visits, "customers", customers, roles).collect())
    assert got == {"v1": True, "v2": False, "v3": False}


def test_opening_hours_of_profiles(spark):
    # Made-up business profiles; the second has no hours.
    hours = ("9 to 7", None, None, None, None, "Closed", "10 to 6")
    profiles = make(spark, "business_info", [{"id": "0", "business_name": "Studio", "opening_hours": hours}, {"id": "1"}])
    got = {(r["id"], r["day"]): r["hours"] for r in E.opening_hours(profiles).collect()}
    assert len(got) == 7 and got["0", "Tuesday"] is None
    assert (got["0", "Monday"], got["0", "Saturday"], got["0", "Sunday"]) == ("9 to 7", "Closed", "10 to 6")


def test_directory_takes_the_first_role_row(spark):
    # Made-up logins: two role rows, an empty role, no role row, and a role row of a removed login.
    users = make(spark, "users", [{"id": "u1", "email": "a@example.com"}, {"id": "u2"}, {"id": "u3"}])
    roles = make(spark, "user_roles", [
        {"id": "r2", "user_id": "u1", "role": "user"}, {"id": "r1", "user_id": "u1", "role": "Admin"},
        {"id": "r3", "user_id": "u2", "role": ""}, {"id": "r4", "user_id": "gone", "role": "admin"}])
    got = {r["id"]: (r["email"], r["role"]) for r in A.user_directory(users, roles).collect()}
    assert got == {"u1": ("a@example.com", "Admin"), "u2": (None, "user"), "u3": (None, "user")}
