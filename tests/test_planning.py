"""Plans, people and deletions against row-by-row versions of their rules."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from chairtime.functions.components import connected_components
from chairtime.operators import people
from chairtime.plans import operations, writes
from chairtime.sources.tables import Tables
from tests.reference import duck

FOLDERS = ["sf0.01", "odd"]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {n: 1 for n in range(1, 61)} | {100: 100, 101: 100}


def _people(visits):
    """Join visits one by one: the smallest visit id of everyone reachable by email or phone."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for visit, email, phone in visits:
        email = (email or "").strip(" ")
        email = "".join(c.lower() if "A" <= c <= "Z" else c for c in email)
        digits = "".join(c for c in phone or "" if c in "0123456789")
        keys = [("e", email)] * (email not in ("", people.PLACEHOLDER_EMAIL)) + [("p", digits[-10:])] * (len(digits) >= 10)
        for key in keys:
            parent[root(key)] = root(("v", visit))
    groups = defaultdict(list)
    for visit, *_ in visits:
        groups[root(("v", visit))].append(visit)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_behind_visits(spark, data_root, folder):
    visits = duck(f"{data_root}/{folder}").execute("SELECT id, email, phone FROM customers").fetchall()
    found = operations.unify_customers(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(visits)
    assert {r.visit_id: (r.person_id, r.person_visits) for r in found} == _people(visits)


def _plan(t):
    """Plan one request after the other."""
    rows = lambda df: [r.asDict() for r in df.distinct().collect()]
    services = {s["id"]: s["duration_minutes"] for s in rows(t.services) if s["is_active"] and s["duration_minutes"] > 0}
    active = sorted(s["id"] for s in rows(t.staff) if s["is_active"])
    shifts, busy = defaultdict(list), defaultdict(list)
    for s in rows(t.staff_schedules):
        if s["is_available"]:
            shifts[s["staff_id"], s["day_of_week"]].append((s["start_time"], s["end_time"]))
    for a in rows(t.appointments.select("id", "staff_id", "appointment_date", "start_time", "end_time", "status")):
        if a["status"] not in (None, "cancelled", "no_show") and None not in (a["start_time"], a["end_time"]):
            busy[a["staff_id"], a["appointment_date"]].append((a["start_time"], a["end_time"]))
    pending = [r for r in rows(t.online_booking_requests) if r["status"] == "pending"]
    pending.sort(key=lambda r: (r["created_at"] is None, r["created_at"] or dt.datetime.min, r["id"]))
    plan = {}
    for r in pending:
        plan[r["id"]] = (False, None, None, None, None)
        start, day = r["preferred_time"], r["preferred_date"]
        if r["service_id"] not in services or start is None:
            continue
        end = start + 60 * services[r["service_id"]]
        for person in [r["staff_id"]] if r["staff_id"] else active:
            works = any(a <= start and end <= b for a, b in shifts[person, day.isoweekday() % 7])
            clash = any((s <= start < e) or (s < end <= e) or (s >= start and e <= end) for s, e in busy[person, day])
            if works and not clash:
                busy[person, day].append((start, end))
                plan[r["id"]] = (True, person, day, start, end)
                break
    return plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_is_first_come_first_served(spark, data_root, folder):
    expected = _plan(Tables(spark, f"{data_root}/{folder}"))
    found = operations.plan_requests(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected
    assert any(planned for planned, *_ in expected.values())


def _deletable(con):
    admin = con.execute("SELECT min(user_id) FROM user_roles WHERE role = 'admin'").fetchone()[0]
    idle = {r[0] for r in con.execute(
        "SELECT id FROM users WHERE last_sign_in_at IS NULL OR last_sign_in_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'").fetchall()}
    ledger = {r[0] for r in con.execute("SELECT DISTINCT created_by FROM stock_movements").fetchall()}
    owners = dict(con.execute("SELECT id, user_id FROM customers").fetchall())
    booked = con.execute("SELECT DISTINCT id, customer_id, created_by FROM appointments").fetchall()
    going = idle - {admin} - ledger
    while blocked := {by for _, visit, by in booked if by in going and owners.get(visit) not in going}:
        going -= blocked
    visits, appointments = Counter(owners.values()), Counter(owners.get(visit) for _, visit, _ in booked)
    result = {login: ("deleted", visits[login], appointments[login]) if login in going else ("blocked", 0, 0) for login in idle}
    return result | {admin: ("own account", 0, 0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_idle_logins_go_together(spark, data_root, folder):
    found = writes.delete_idle_logins(spark, f"{data_root}/{folder}").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _deletable(duck(f"{data_root}/{folder}"))
