import pytest

from chairtime.operators import catalog as C
from chairtime.operators import reports as R
from chairtime.plans import operations as O
from chairtime.plans import reports as P
from tests.reference import assert_same, duck, spark_rows, sql_rows

CASES = [
    ("revenue_by_period", P.revenue_by_period, R.REVENUE_BY_PERIOD_SQL),
    ("revenue_total", P.revenue_total, R.REVENUE_TOTAL_SQL),
    ("revenue_growth", P.revenue_growth, R.REVENUE_GROWTH_SQL),
    ("top_services", P.top_services, R.TOP_SERVICES_SQL),
    ("staff_performance", P.staff_performance, R.STAFF_PERFORMANCE_SQL),
    ("customer_retention", P.customer_retention, R.CUSTOMER_RETENTION_SQL),
    ("customer_summary", P.customer_summary, R.CUSTOMER_SUMMARY_SQL),
    ("customer_summary_by_email", P.customer_summary_by_email, R.CUSTOMER_SUMMARY_BY_EMAIL_SQL),
    ("customer_retention_by_email", P.customer_retention_by_email, R.CUSTOMER_RETENTION_BY_EMAIL_SQL),
    ("customer_profiles", P.customer_profiles, R.CUSTOMER_PROFILES_SQL),
    ("repeat_booking_interval", P.repeat_booking_interval, R.REPEAT_BOOKING_INTERVAL_SQL),
    ("category_pickers", O.category_pickers, C.CATEGORY_PICKERS_SQL),
    ("peak_slots", P.peak_slots, R.PEAK_SLOTS_SQL),
    ("appointment_summary", P.appointment_summary, R.APPOINTMENT_SUMMARY_SQL),
    ("no_show_rate_by_customer", P.no_show_rate_by_customer, R.NO_SHOW_RATE_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(spark_rows(job(spark, d)), sql_rows(duck(d), sql), f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_emails_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = dict(sql_rows(duck(d), """
        SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE), count(DISTINCT email)
        FROM customers WHERE created_at IS NOT NULL GROUP BY 1"""))
    visits = dict(sql_rows(duck(d), """
        SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE), count(*)
        FROM customers WHERE created_at IS NOT NULL GROUP BY 1"""))
    got = {r["month"]: (r["estimate"], r["visits"]) for r in P.approx_distinct_customers_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, (estimate, n) in got.items():
        assert abs(estimate - exact[m]) <= 0.05 * exact[m], m
        assert n == visits[m]
