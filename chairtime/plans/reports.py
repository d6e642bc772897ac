"""Report jobs: read the tables under a folder and run one report.

Each job takes ``(spark, data_dir)`` plus optional parameters, pins the
session clock to UTC and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chairtime.operators import reports as R
from chairtime.operators import stock as B
from chairtime.plans.defaults import AS_OF, LOOKBACK_DAYS, SPAN_END, SPAN_START
from chairtime.session import use_utc
from chairtime.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(use_utc(spark), data_dir)


def daily_revenue(t: Tables, start, end) -> DataFrame:
    return R.revenue_by_period(t.appointments, t.services, t.stock_movements, t.products, start, end)


def revenue_by_period(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return daily_revenue(_t(spark, data_dir), start, end)


def revenue_total(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return R.revenue_total(daily_revenue(_t(spark, data_dir), start, end))


def revenue_growth(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return R.revenue_growth(daily_revenue(_t(spark, data_dir), start, end))


def top_services(spark, data_dir, start=SPAN_START, end=SPAN_END, limit=10) -> DataFrame:
    t = _t(spark, data_dir)
    return R.top_services(t.services, t.service_categories, t.appointments, start, end, limit)


def staff_performance(spark, data_dir, start=SPAN_START, end=SPAN_END, day_hours=8) -> DataFrame:
    t = _t(spark, data_dir)
    return R.staff_performance(t.staff, t.appointments, t.services, start, end, day_hours)


def customer_summary(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return R.customer_summary(_t(spark, data_dir).customers, start, end)


def customer_retention(spark, data_dir, start=SPAN_START, end=SPAN_END, cohort_days=30) -> DataFrame:
    return R.customer_retention(_t(spark, data_dir).customers, start, end, cohort_days)


def customer_summary_by_email(spark, data_dir, start=dt.date(2025, 1, 1), end=SPAN_END) -> DataFrame:
    return R.customer_summary_by_email(_t(spark, data_dir).customers, start, end)


def customer_retention_by_email(spark, data_dir, start=SPAN_START, end=SPAN_END, cohort_days=30) -> DataFrame:
    return R.customer_retention_by_email(_t(spark, data_dir).customers, start, end, cohort_days)


def customer_profiles(spark, data_dir) -> DataFrame:
    return R.customer_profiles(_t(spark, data_dir).customers)


def approx_distinct_customers_by_month(spark, data_dir) -> DataFrame:
    return R.approx_distinct_customers_by_month(_t(spark, data_dir).customers)


def appointment_summary(spark, data_dir, start=SPAN_START, end=SPAN_END) -> DataFrame:
    return R.appointment_summary(_t(spark, data_dir).appointments, start, end)


def repeat_booking_interval(spark, data_dir) -> DataFrame:
    return R.repeat_booking_interval(_t(spark, data_dir).customers)


def peak_slots(spark, data_dir, start=SPAN_START, end=SPAN_END, limit=1) -> DataFrame:
    return R.peak_slots(_t(spark, data_dir).appointments, start, end, limit)


def top_moving_products(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, limit=5) -> DataFrame:
    t = _t(spark, data_dir)
    return B.top_moving_products(t.stock_movements, t.products, as_of, days, limit)


def inventory_summary(spark, data_dir, as_of=AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    balances = B.apply_movements(t.inventory, t.stock_movements)
    return B.inventory_summary(t.products, balances, t.stock_movements, as_of)


def no_show_rate_by_customer(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return R.no_show_rate_by_customer(t.appointments, t.customers)
