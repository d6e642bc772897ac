import pytest

from chairtime.operators import stock as B
from chairtime.plans import operations as O
from chairtime.plans import reports as P
from tests.reference import assert_same, duck, spark_rows, sql_rows

CASES = [
    ("apply_movements", O.apply_movements, B.APPLY_MOVEMENTS_SQL),
    ("lost_movements", O.lost_movements, B.LOST_MOVEMENTS_SQL),
    ("stock_balance_history", O.stock_balance_history, B.STOCK_BALANCE_HISTORY_SQL),
    ("month_end_stock_value", O.month_end_stock_value, B.MONTH_END_STOCK_VALUE_SQL),
    ("low_stock_products", O.low_stock_products, B.LOW_STOCK_PRODUCTS_SQL),
    ("product_stock_status", O.product_stock_status, B.PRODUCT_STOCK_STATUS_SQL),
    ("stock_overview", O.stock_overview, B.STOCK_OVERVIEW_SQL),
    ("top_moving_products", P.top_moving_products, B.TOP_MOVING_PRODUCTS_SQL),
    ("inventory_summary", P.inventory_summary, B.INVENTORY_SUMMARY_SQL),
    ("recent_movements", O.recent_movements, B.RECENT_MOVEMENTS_SQL),
    ("open_inventory", O.open_inventory, B.OPEN_INVENTORY_SQL),
    ("reorder_suggestions", O.reorder_suggestions, B.REORDER_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stock_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(spark_rows(job(spark, d)), sql_rows(duck(d), sql), f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_balances_match_accepted_fold(spark, data_root, folder):
    from chairtime.plans.writes import STOCK_MOVEMENT_INGEST_SQL, stock_movement_ingest

    d = f"{data_root}/{folder}"
    first = spark_rows(stock_movement_ingest(spark, d))
    assert_same(first, sql_rows(duck(d), STOCK_MOVEMENT_INGEST_SQL), f"ingest@{folder}")
    # A rerun of the same delivery leaves the balances unchanged.
    assert_same(spark_rows(stock_movement_ingest(spark, d)), first, f"ingest rerun@{folder}")


def test_margin_uses_the_purchase_price_of_its_time(spark):
    from datetime import date, datetime
    from decimal import Decimal

    from chairtime.operators.margins import sales_margin

    # Made-up ledger: a price change on a day with sales before and after it, an unpriced purchase, a repeated row.
    rows = [("s0", "sale", -1, None, 1, 8), ("p1", "purchase", 9, "4.00", 1, 9), ("s1", "sale", -2, None, 1, 9),
            ("p2", "purchase", 9, None, 2, 9), ("s2", "sale", -1, None, 3, 8), ("p3", "purchase", 9, "6.00", 3, 9),
            ("s3", "sale", -3, None, 3, 10), ("s3", "sale", -3, None, 3, 10)]
    movements = spark.createDataFrame(
        [(i, "a", kind, n, cost and Decimal(cost), datetime(2025, 1, day, hour)) for i, kind, n, cost, day, hour in rows],
        "id string, product_id string, movement_type string, quantity int, cost_per_unit decimal(10,2), created_at timestamp",
    )
    products = spark.createDataFrame([("a", Decimal("10.00"), Decimal("3.00"))], "id string, unit_price decimal(10,2), cost_price decimal(10,2)")
    # 1 at the catalogue's 3, 2 + 1 at 4, 3 at 6
    assert [tuple(r) for r in sales_margin(movements, products).collect()] == [("a", date(2025, 1, 1), 7, Decimal(70), Decimal(33), Decimal(37))]
