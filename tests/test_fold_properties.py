"""The stock fold against a row-by-row simulation of the trigger, and the stream against the batch fold.

Ledgers here are random and made up for the test.
"""

import datetime as dt
import random
import tempfile

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from chairtime.operators import stock as B
from chairtime.schema import typed_schema

TYPES = ["purchase", "sale", "adjustment", "return", "damage"]
PRODUCTS = ["p1", "p2", "p3", "p4"]
BASE = dt.datetime(2024, 1, 1)


def trigger_fold(snapshot: dict, movements: list) -> dict:
    """Apply movements one by one in (created_at, id) order, as the database trigger does."""
    rows = {p: dict(v) for p, v in snapshot.items()}
    for m in sorted(movements, key=lambda m: (m["created_at"], m["id"])):
        p, kind, q = m["product_id"], m["movement_type"], m["quantity"]
        if p not in rows:
            if kind in ("purchase", "return"):
                rows[p] = {"current_stock": q, "reserved_stock": 0, "last_restock_date": None, "last_sale_date": None}
            continue
        r = rows[p]
        r["current_stock"] += q
        if kind == "purchase":
            r["last_restock_date"] = m["created_at"]
        if kind == "sale":
            r["last_sale_date"] = m["created_at"]
    return rows


movement = st.fixed_dictionaries({
    "product_id": st.sampled_from(PRODUCTS),
    "movement_type": st.sampled_from(TYPES),
    "quantity": st.integers(-5, 9),
    "minute": st.integers(0, 30),
})


def _frames(spark, snapshot, moves):
    inv = spark.createDataFrame(
        [(f"i{p}", p, v["current_stock"], v["reserved_stock"],
          None if v["reserved_stock"] is None else v["current_stock"] - v["reserved_stock"], None, None, None)
         for p, v in snapshot.items()],
        typed_schema("inventory"),
    )
    mv = spark.createDataFrame(
        [(m["id"], m["product_id"], m["movement_type"], m["quantity"], None, None, None, None, None, m["created_at"])
         for m in moves],
        typed_schema("stock_movements"),
    )
    return inv, mv


def _numbered(raw):
    # Equal minutes give ties on created_at, broken by id.
    return [dict(m, id=f"m{i:03d}", created_at=BASE + dt.timedelta(minutes=m["minute"])) for i, m in enumerate(raw)]


@settings(max_examples=12, deadline=None)
@given(st.lists(movement, min_size=1, max_size=25), st.sets(st.sampled_from(PRODUCTS), max_size=3))
def test_fold_equals_row_by_row_trigger(spark, raw, in_snapshot):
    moves = _numbered(raw)
    snapshot = {p: {"current_stock": 5, "reserved_stock": 1, "last_restock_date": None, "last_sale_date": None}
                for p in sorted(in_snapshot)}
    inv, mv = _frames(spark, snapshot, moves)
    got = {r["product_id"]: r for r in B.apply_movements(inv, mv).collect()}
    want = trigger_fold(snapshot, moves)
    assert set(got) == set(want)
    for p, w in want.items():
        g = got[p]
        assert (g["current_stock"], g["reserved_stock"], g["last_restock_date"], g["last_sale_date"]) == (
            w["current_stock"], w["reserved_stock"], w["last_restock_date"], w["last_sale_date"])
    history = B.stock_balance_history(inv, mv).collect()
    last = {}
    for r in sorted(history, key=lambda r: (r["created_at"], r["movement_id"])):
        last[r["product_id"]] = r["balance_after"]
    assert all(last[p] == got[p]["current_stock"] for p in last)
