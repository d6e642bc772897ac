"""A small catalogue delivery, worked out by hand; names and hours are made up."""

import datetime as dt

from chairtime.plans.writes import store_delivery

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_children_find_parents_of_the_same_delivery(spark, tmp_path):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    delivered = {
        "service_categories": table([("c1", "Nails"), ("c2", "Hair"), ("c3", "Hair")], "entry_id string, name string"),
        "services": table(
            [("s1", "Manicure", "Nails", 30), ("s2", "Cut", "Hair", 20), ("s3", "Advice", None, 0), ("s4", "Wax", "Skin", 9)],
            "entry_id string, name string, parent_name string, duration_minutes int",
        ),
        "service_addons": table(
            [("a1", "Gel", "Manicure", 5), ("a2", "Foam", "Cut", 1), ("a3", "Tea", "Massage", 2), ("a4", "Mask", "Wax", 3)],
            "entry_id string, name string, parent_name string, price int",
        ),
        "business_hours": table(
            [("x:1", "x", None, 1, 36000, 61200), ("y:1", "y", NOW, 1, 32400, 68400), ("y:2", "y", NOW, 2, None, None), ("x:2", "x", None, 2, 36000, 61230)],
            "entry_id string, profile_id string, submitted_at timestamp, day_of_week int, open_time int, close_time int",
        ),
    }
    out = str(tmp_path / "catalogue")
    outcome = {r.entry_id: (r.parent_entry_id, r.is_loaded) for r in store_delivery(delivered, NOW, out).collect()}
    assert outcome == {
        "c1": (None, True), "c2": (None, True), "c3": (None, True),
        "s1": ("c1", True), "s2": (None, False), "s3": (None, True), "s4": (None, True),
        "a1": ("s1", True), "a2": (None, False), "a3": (None, True), "a4": ("s4", True),
        "x:1": (None, False), "y:1": (None, True), "y:2": (None, False), "x:2": (None, True),
    }
    read = lambda name: {r[0]: r for r in spark.read.parquet(f"{out}/{name}").collect()}
    categories, services, addons = ({r.name: r for r in read(n).values()} for n in ("service_categories", "services", "service_addons"))
    assert services["Manicure"].category_id == categories["Nails"].id and services["Wax"].category_id is None
    assert addons["Gel"].service_id == services["Manicure"].id and addons["Tea"].service_id is None and addons["Gel"].is_active
    assert {(r.day_of_week, r.open_time, r.close_time) for r in read("business_hours").values()} == {(1, "09:00:00", "19:00:00"), (2, "10:00:00", "17:00:30")}
    assert read("rejects/service_addons")["a2"].reason == "rejected parent: Cut"
    before = {n: len(spark.read.parquet(f"{out}/{n}").collect()) for n in delivered}
    store_delivery(delivered, NOW, out)
    assert before == {n: len(spark.read.parquet(f"{out}/{n}").collect()) for n in delivered} == {
        "service_categories": 3, "services": 3, "service_addons": 3, "business_hours": 2
    }
