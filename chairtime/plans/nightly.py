"""The nightly batch: every dashboard and stock report, written as tables.

The stock balances are computed once, written, and read back, so every
stock report reads the stored balance table instead of re-folding the
ledger (this also cuts the plans' lineage).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chairtime.operators import reports as R
from chairtime.operators import stock as B
from chairtime.plans.dashboard import dashboard_kpis
from chairtime.plans.defaults import AS_OF, LOOKBACK_DAYS, SPAN_START
from chairtime.plans.writes import write_all
from chairtime.session import use_utc, work_path
from chairtime.sources.tables import Tables, write_table


def nightly_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute the reports for the lookback ending at ``as_of`` and store each one.

    Returns one row per written table: name, folder and row count.
    """
    t = Tables(use_utc(spark), data_dir)
    out_dir = out_dir or work_path(spark, "nightly")
    start = as_of - dt.timedelta(days=days)
    balances = write_table(B.apply_movements(t.inventory, t.stock_movements), f"{out_dir}/stock_balances")
    daily = R.revenue_by_period(t.appointments, t.services, t.stock_movements, t.products, start, as_of)
    daily = write_table(daily, f"{out_dir}/daily_revenue")
    reports = {
        "revenue_by_period": daily,
        "revenue_total": R.revenue_total(daily),
        "revenue_growth": R.revenue_growth(daily),
        "top_services": R.top_services(t.services, t.service_categories, t.appointments, start, as_of),
        "staff_performance": R.staff_performance(t.staff, t.appointments, t.services, start, as_of),
        "customer_summary": R.customer_summary(t.customers, start, as_of),
        "customer_retention": R.customer_retention(t.customers, start, as_of, min(30, days)),
        "appointment_summary": R.appointment_summary(t.appointments, start, as_of),
        "peak_slots": R.peak_slots(t.appointments, start, as_of, 1),
        "dashboard_kpis": dashboard_kpis(t, as_of, days),
        "inventory_summary": B.inventory_summary(t.products, balances, t.stock_movements, as_of),
        "low_stock_products": B.low_stock_products(t.products, balances, t.product_categories),
        "product_stock_status": B.product_stock_status(t.products, t.product_categories, balances),
        "stock_overview": B.stock_overview(t.products, t.product_categories, balances),
        "recent_movements": B.recent_movements(t.stock_movements, t.products),
        "top_moving_products": B.top_moving_products(t.stock_movements, t.products, as_of, days, 5),
        "lost_movements": B.lost_movements(t.inventory, t.stock_movements),
        "stock_balance_history": B.stock_balance_history(t.inventory, t.stock_movements),
        "month_end_stock_value": B.month_end_stock_value(
            t.inventory, t.stock_movements, t.products, SPAN_START.replace(day=31), as_of
        ),
    }
    return write_all(reports, out_dir)
