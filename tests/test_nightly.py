"""The nightly batch writes every report, each equal to the report computed directly."""

import datetime as dt
import tempfile

from chairtime.operators import reports as R
from chairtime.operators import stock as B
from chairtime.plans.nightly import nightly_reports
from chairtime.sources.tables import Tables
from tests.reference import assert_same, spark_rows


def test_nightly_tables_equal_direct_reports(spark, data_root):
    d = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="nightly-test-") + "/run"
    listing = {r["table_name"]: r for r in nightly_reports(spark, d, out).collect()}
    t = Tables(spark, d)
    as_of = dt.date(2025, 6, 30)
    start = as_of - dt.timedelta(days=30)
    balances = B.apply_movements(t.inventory, t.stock_movements)
    direct = {
        "revenue_by_period": R.revenue_by_period(t.appointments, t.services, t.stock_movements, t.products, start, as_of),
        "top_services": R.top_services(t.services, t.service_categories, t.appointments, start, as_of),
        "staff_performance": R.staff_performance(t.staff, t.appointments, t.services, start, as_of),
        "appointment_summary": R.appointment_summary(t.appointments, start, as_of),
        "low_stock_products": B.low_stock_products(t.products, balances, t.product_categories),
        "stock_overview": B.stock_overview(t.products, t.product_categories, balances),
    }
    for name, df in direct.items():
        stored = spark.read.parquet(listing[name]["path"])
        assert stored.count() == listing[name]["row_count"]
        assert_same(spark_rows(stored), spark_rows(df), name)
    assert len(listing) == 19
