"""The per-login dashboard and its daily history against direct computation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chairtime.operators import reports as R
from chairtime.plans import dashboard as DB
from chairtime.sources.tables import Tables

KPIS = DB.KPI_COLUMNS


def direct(t, appointments, customers, as_of, days=30):
    """The headline figures computed report by report over the given rows."""
    start = as_of - dt.timedelta(days=days)
    daily = R.revenue_by_period(appointments, t.services, t.stock_movements, t.products, start, as_of)
    total = R.revenue_total(daily).collect()[0]["total_revenue"]
    growth = R.revenue_growth(daily).collect()[0]["growth_pct"]
    appt = R.appointment_summary(appointments, start, as_of).collect()
    cust = R.customer_summary(customers, start, as_of).collect()[0]
    a = appt[0] if appt else None
    return (
        total,
        growth,
        a["total_appointments"] if a else 0,
        a["completion_rate"] if a else 0,
        cust["new_customers"] or 0,
        cust["retention_rate"] or 0,
        cust["avg_ticket_size"] or 0,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_rows_equal_direct_reports(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    hist = {r["as_of"]: tuple(r[c] for c in KPIS) for r in DB.dashboard_kpis_backfill(t, dt.date(2024, 1, 31)).collect()}
    assert len(hist) == (dt.date(2025, 6, 30) - dt.date(2024, 1, 31)).days + 1
    for day in [dt.date(2024, 1, 31), dt.date(2024, 7, 14), dt.date(2025, 6, 30)]:
        want = direct(t, t.appointments, t.customers, day)
        assert tuple(float(x) for x in hist[day]) == tuple(float(x) for x in want), day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_per_login_equals_reports_over_visible_rows(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    as_of = dt.date(2025, 6, 30)
    got = {r["user_id"]: tuple(r[c] for c in KPIS) for r in DB.dashboard_kpis(t, as_of).collect()}
    roles = t.user_roles.filter(F.col("user_id").isNotNull()).collect()
    assert set(got) == {r["user_id"] for r in roles}
    for r in roles:
        login = r["user_id"]
        admin = any(x["role"] == "admin" for x in roles if x["user_id"] == login)
        if admin:
            appts, visits = t.appointments, t.customers
        else:
            visits = t.customers.filter(F.col("user_id") == login)
            mine = visits.select(F.col("id").alias("customer_id"))
            appts = t.appointments.filter(F.col("created_by") == login).unionByName(
                t.appointments.join(mine, "customer_id", "left_semi")).distinct()
        want = direct(t, appts, visits, as_of)
        assert tuple(float(x) for x in got[login]) == tuple(float(x) for x in want), login


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_reference_sql(spark, data_root, folder):
    from tests.reference import assert_same, duck, spark_rows, sql_rows

    d = f"{data_root}/{folder}"
    got = spark_rows(DB.dashboard_kpis_backfill_job(spark, d))
    assert_same(got, sql_rows(duck(d), DB.DASHBOARD_KPIS_BACKFILL_SQL), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_matches_reference_sql(spark, data_root, folder):
    from tests.reference import assert_same, duck, spark_rows, sql_rows

    d = f"{data_root}/{folder}"
    assert_same(spark_rows(DB.dashboard_kpis_job(spark, d)), sql_rows(duck(d), DB.DASHBOARD_KPIS_SQL), folder)


def test_lookbacks_agree_with_the_dashboard(spark, data_root):
    from chairtime.plans.dashboard import dashboard_kpis_job, dashboard_lookbacks

    d = f"{data_root}/sf0.01"
    rows = dashboard_lookbacks(spark, d).collect()
    month = sorted(tuple(r)[:1] + tuple(r)[2:] for r in rows if r["days"] == 30)
    assert month == sorted(tuple(r) for r in dashboard_kpis_job(spark, d).collect())
    assert {r["days"] for r in rows} == {7, 30, 90} and len(rows) == 3 * len(month)
    assert all(r["retention_rate"] == 0 for r in rows if r["days"] == 7)
