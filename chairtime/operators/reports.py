"""Dashboard reports over appointments, visits and the stock ledger.

Every report is a lazy DataFrame plan. Each takes typed tables (times of day
already in seconds) and an optional ``scope``: a list of key columns that
split the computation into independent groups (one login's visible rows, one
day's lookback window), so that many dashboards are computed in one pass
instead of a driver-side loop.

Appointments and ledger rows may be delivered twice; duplicates are identical
in every column, so each report removes them by id after its filters (which
reach the Parquet scan) and before it aggregates. Aggregates run before joins
to the small catalogue tables wherever the semantics allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.numeric import TOTAL, exact_ratio, nonzero, ratio_pct
from chairtime.functions.sqltext import half_up, hundredths, pct, tod, utc_date, utc_ts
from chairtime.functions.timeofday import weekday_sunday0

DateLike = dt.date | str


def _d(x: DateLike) -> Column:
    return F.lit(x if isinstance(x, dt.date) else dt.date.fromisoformat(x))


def _date(x: DateLike) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(x)


def _ts_range(col: str, start: DateLike, end: DateLike) -> Column:
    """``to_date(col)`` in [start, end], written as a timestamp range the scan can prune."""
    lo = dt.datetime.combine(_date(start), dt.time())
    hi = dt.datetime.combine(_date(end) + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= F.lit(lo).cast("timestamp")) & (F.col(col) < F.lit(hi).cast("timestamp"))


APPOINTMENT_FIELDS = ("appointment_date", "staff_id", "service_id", "start_time", "end_time")


def completed_appointments(appointments: DataFrame, start: DateLike, end: DateLike, scope=(), cluster=None, fields=APPOINTMENT_FIELDS) -> DataFrame:
    """Completed appointments with a date in the window, each id once.

    Copies of an appointment are identical rows, so ``distinct`` over the id
    and the ``fields`` a caller needs removes them as a hash aggregate (and
    the scan reads only those columns). ``cluster`` hash-partitions first by
    keys that the caller groups by next, so the de-duplication and that
    grouping share one shuffle.
    """
    df = appointments.filter(
        (F.col("status") == "completed") & F.col("appointment_date").between(_d(start), _d(end))
    ).select(*scope, "id", *dict.fromkeys(["appointment_date", *fields]))
    if cluster:
        df = df.repartition(*cluster)
    return df.distinct()


def sales(movements: DataFrame, start: DateLike | None = None, end: DateLike | None = None, scope=()) -> DataFrame:
    """Sale movements, each id once, optionally limited to UTC dates [start, end]."""
    cond = F.col("movement_type") == "sale"
    if start is not None and end is not None:
        cond = cond & _ts_range("created_at", start, end)
    elif start is not None:
        cond = cond & (F.col("created_at") >= F.lit(dt.datetime.combine(_date(start), dt.time())).cast("timestamp"))
    return (
        movements.filter(cond)
        .select(*scope, "id", "product_id", "quantity", "created_at")
        .distinct()
    )


# ---------------------------------------------------------------- revenue


def service_revenue_daily(appointments, services, start, end, scope=()) -> DataFrame:
    """Per (scope, date): completed appointments and their catalogue revenue.

    An appointment with a NULL or unknown service counts but earns nothing.
    Counting by (date, service) before the join keeps the join to the
    catalogue small.
    """
    scope = list(scope)
    per_service = (
        completed_appointments(
            appointments, start, end, scope, cluster=[*scope, "appointment_date", "service_id"], fields=("service_id",)
        )
        .groupBy(*scope, F.col("appointment_date").alias("date"), "service_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_service.join(services.select(F.col("id").alias("service_id"), "price"), "service_id", "left")
        .groupBy(*scope, "date")
        .agg(
            F.sum("n").alias("appointment_count"),
            F.sum(F.coalesce(F.col("price") * F.col("n"), F.lit(0))).alias("service_revenue"),
        )
    )


def product_revenue_daily(movements, products, start, end, scope=()) -> DataFrame:
    """Per (scope, UTC date): retail revenue of sales of known products."""
    scope = list(scope)
    per_product = (
        sales(movements, start, end, scope)
        .groupBy(*scope, F.to_date("created_at").alias("date"), "product_id")
        .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"))
    )
    return (
        per_product.join(products.select(F.col("id").alias("product_id"), "unit_price"), "product_id", "inner")
        .groupBy(*scope, "date")
        .agg(F.sum(F.col("unit_price") * F.col("units")).alias("product_revenue"))
    )


def combine_daily(service_side: DataFrame, product_side: DataFrame, scope=()) -> DataFrame:
    """Full join of the two daily sides; a missing side is 0."""
    scope = list(scope)
    both = service_side.join(product_side, [*scope, "date"], "full")
    svc = F.coalesce(F.col("service_revenue"), F.lit(0)).cast(TOTAL)
    prd = F.coalesce(F.col("product_revenue"), F.lit(0)).cast(TOTAL)
    return both.select(
        *scope,
        F.col("date").cast("date").alias("date"),
        (svc + prd).cast(TOTAL).alias("revenue"),
        F.coalesce(F.col("appointment_count"), F.lit(0)).cast("long").alias("appointment_count"),
        svc.alias("service_revenue"),
        prd.alias("product_revenue"),
    )


def revenue_by_period(appointments, services, movements, products, start, end, scope=()) -> DataFrame:
    """Daily revenue: completed appointments at catalogue price plus retail sales.

    One row per (scope, date) that has a completed appointment or a sale.
    An appointment with a NULL or unknown service counts but earns nothing;
    a sale needs a known product. A missing side is 0.
    """
    return combine_daily(
        service_revenue_daily(appointments, services, start, end, scope),
        product_revenue_daily(movements, products, start, end, scope),
        scope,
    )


def revenue_total(daily: DataFrame, scope=()) -> DataFrame:
    """Sum of daily revenue; 0 (not NULL) when there is none."""
    return daily.groupBy(*scope).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue")
    )


def growth_pct(first: Column, second: Column, days: Column) -> Column:
    """Growth between two halves of the active days: 0 for fewer than two days, 100 from nothing."""
    growth = F.round(((second - first) * F.lit(100).cast("decimal(3,0)")) / nonzero(first).cast("decimal(20,2)"), 1)
    return F.when(F.coalesce(days, F.lit(0)) < 2, F.lit(0.0)).when(first == 0, F.lit(100.0)).otherwise(growth.cast("double"))


def revenue_growth(daily: DataFrame, scope=()) -> DataFrame:
    """Growth between the first and second half of the active days.

    The n days (rows of ``daily``) are split after the first floor(n/2); an
    odd middle day goes to the second half. growth_pct is 0 when n < 2 and
    100 when the first half is 0. Rows are one per active day, so the
    per-scope window is small.
    """
    scope = list(scope)
    w = Window.partitionBy(*scope).orderBy("date") if scope else Window.orderBy("date")
    wall = Window.partitionBy(*scope) if scope else Window.partitionBy()
    ranked = daily.select(
        *scope,
        "revenue",
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(wall).alias("n"),
    )
    halves = ranked.groupBy(*scope).agg(
        F.max("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("rn") <= F.floor(F.col("n") / 2), F.col("revenue"))), F.lit(0))
        .cast(TOTAL)
        .alias("first_half"),
        F.coalesce(F.sum(F.when(F.col("rn") > F.floor(F.col("n") / 2), F.col("revenue"))), F.lit(0))
        .cast(TOTAL)
        .alias("second_half"),
    )
    return halves.select(*scope, "first_half", "second_half", growth_pct(F.col("first_half"), F.col("second_half"), F.col("n")).alias("growth_pct"))


# ---------------------------------------------------------------- services and staff


def top_services(services, categories, appointments, start, end, limit: int = 10, zero_unbooked: bool = False) -> DataFrame:
    """Services by completed bookings, with category, revenue and rank.

    Candidates are services whose category exists (active or not); inactive and
    unbooked services stay, and an unbooked one shows its price once as revenue
    unless ``zero_unbooked``. Ties go to the smaller service id.
    """
    counts = (
        completed_appointments(appointments, start, end, fields=("service_id",))
        .filter(F.col("service_id").isNotNull())
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("booking_count"))
    )
    candidates = services.select(
        F.col("id").alias("service_id"), F.col("name").alias("service_name"), "category_id", "price"
    ).join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")),
        "category_id",
        "inner",
    )
    booked = candidates.join(counts, "service_id", "left").withColumn(
        "booking_count", F.coalesce(F.col("booking_count"), F.lit(0)).cast("long")
    )
    mult = F.col("booking_count") if zero_unbooked else F.greatest(F.col("booking_count"), F.lit(1))
    top = booked.orderBy(F.col("booking_count").desc(), F.col("service_id").asc()).limit(limit)
    return top.select(
        "service_id",
        "service_name",
        "category_name",
        "booking_count",
        (F.col("price") * mult).cast(TOTAL).alias("total_revenue"),
        F.col("price").cast("decimal(10,2)").alias("avg_price"),
        F.row_number()
        .over(Window.orderBy(F.col("booking_count").desc(), F.col("service_id").asc()))
        .cast("int")
        .alias("rank"),
    )


def staff_performance(staff, appointments, services, start, end, day_hours: int = 8) -> DataFrame:
    """Per active employee: completed work, catalogue revenue and utilisation.

    Utilisation is completed hours over ``day_hours`` times the days with any
    appointment, as a percentage (uncapped); 0 without worked days and NULL
    with worked days but nothing completed.
    """
    # Partitioned by staff-day: de-duplication and the first two groupings
    # share this one shuffle.
    appts = (
        appointments.filter(
            F.col("appointment_date").between(_d(start), _d(end)) & F.col("staff_id").isNotNull()
        )
        .select("id", "staff_id", "appointment_date", "service_id", "status", "start_time", "end_time")
        .repartition("staff_id", "appointment_date")
        .distinct()
    )
    done = F.col("status") == "completed"
    # Hours and worked days: per staff-day (no new shuffle), then per employee.
    per_day = appts.groupBy("staff_id", "appointment_date").agg(
        F.count(F.when(done, 1)).alias("n"),
        F.sum(F.when(done, (F.col("end_time") - F.col("start_time")).cast("long"))).alias("secs"),
    )
    work = per_day.groupBy("staff_id").agg(
        F.sum("n").alias("n"), F.sum("secs").alias("secs"), F.count(F.lit(1)).alias("worked_days")
    )
    # Revenue: completed counts per (employee, service) are small, so the
    # catalogue join happens after the aggregation, never on the fact rows.
    per_service = appts.filter(done).groupBy("staff_id", "service_id").agg(F.count(F.lit(1)).alias("k"))
    revenue = (
        per_service.join(services.select(F.col("id").alias("service_id"), "price"), "service_id", "left")
        .groupBy("staff_id")
        .agg(F.sum(F.col("price") * F.col("k")).alias("revenue"))
    )
    per_staff = work.join(revenue, "staff_id", "left")
    active = staff.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("staff_id"), F.col("name").alias("staff_name")
    )
    j = active.join(per_staff, "staff_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    worked = F.coalesce(F.col("worked_days"), F.lit(0))
    util = F.round(
        F.col("secs").cast("decimal(20,0)") / (F.lit(36 * day_hours) * nonzero(worked)).cast("decimal(20,0)"), 2
    )
    return j.select(
        "staff_id",
        "staff_name",
        n.alias("appointments_completed"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
        F.when(n > 0, F.col("secs").cast("double") / n).alias("avg_service_seconds"),
        F.when(worked == 0, F.lit(0).cast(TOTAL))
        .when(n == 0, F.lit(None).cast(TOTAL))
        .otherwise(util)
        .cast(TOTAL)
        .alias("utilization_rate"),
    )


# ---------------------------------------------------------------- customers


def customer_retention(customers, start, end, cohort_days: int = 30, scope=()) -> DataFrame:
    """Visits after the cohort period whose email also appears in the cohort.

    Counted in visits, as the dashboard does: the cohort is the visits of days
    [start, start+cohort_days]; returned visits are those of days
    [start+cohort_days, end] whose email (exact) has a cohort visit. A visit on
    the boundary day is in both sets. One aggregation by email (partial
    aggregation absorbs hot emails such as a front-desk placeholder), then a
    sum.
    """
    scope = list(scope)
    s, e = _date(start), _date(end)
    pivot = s + dt.timedelta(days=cohort_days)
    day = F.to_date("created_at")
    per_email = (
        customers.filter(_ts_range("created_at", s, max(e, pivot)))
        .select(*scope, "email", day.alias("day"))
        .groupBy(*scope, "email")
        .agg(
            F.count(F.when(F.col("day").between(_d(s), _d(pivot)), 1)).alias("cohort"),
            F.count(F.when(F.col("day").between(_d(pivot), _d(e)), 1)).alias("later"),
        )
    )
    sums = per_email.groupBy(*scope).agg(
        F.sum("cohort").alias("cohort_visits"),
        F.sum(F.when(F.col("cohort") > 0, F.col("later")).otherwise(0)).alias("returned_visits"),
    )
    cohort = F.coalesce(F.col("cohort_visits"), F.lit(0)).cast("long")
    returned = F.coalesce(F.col("returned_visits"), F.lit(0)).cast("long")
    return sums.select(
        *scope,
        cohort.alias("cohort_visits"),
        returned.alias("returned_visits"),
        F.coalesce(ratio_pct(returned, cohort), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("retention_rate"),
    )


def customer_summary(customers, start, end, cohort_days: int = 30, scope=()) -> DataFrame:
    """Visit counts, mean ticket and retention of a window.

    Each visit row is its own customer (grouped by id, as the dashboard
    function does), so every visit is new and returning is always 0.
    """
    scope = list(scope)
    visits = customers.filter(_ts_range("created_at", start, end)).select(*scope, "id", "service_price")
    agg = visits.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("service_price").alias("spend"),
    )
    ret = customer_retention(customers, start, end, cohort_days, scope)
    # Both sides have one row per scope (a global aggregate has exactly one).
    joined = ret.join(agg, scope, "left") if scope else ret.crossJoin(agg)
    n = F.coalesce(F.col("visits"), F.lit(0)).cast("long")
    return joined.select(
        *scope,
        n.alias("new_customers"),
        F.lit(0).cast("long").alias("returning_customers"),
        F.when(n > 0, n).cast("long").alias("total_visits"),
        exact_ratio(F.col("spend"), n).alias("avg_ticket_size"),
        F.col("retention_rate"),
    )


def customer_summary_by_email(customers, start, end) -> DataFrame:
    """New and returning people of a window, a person being an email value.

    A person's first visit is taken from all history. total_visits sums the
    distinct visit dates per person in the window.
    """
    day = F.to_date("created_at")
    per_day = customers.groupBy("email", day.alias("day")).agg(
        F.min("created_at").alias("first_at"),
        F.count(F.lit(1)).alias("n"),
        F.sum("service_price").alias("spend"),
    )
    per_person = per_day.groupBy("email").agg(
        F.min("day").alias("first_day"),
        F.count(F.when(F.col("day").between(_d(start), _d(end)), 1)).alias("days_in_window"),
        F.sum(F.when(F.col("day").between(_d(start), _d(end)), F.col("n"))).alias("visits"),
        F.sum(F.when(F.col("day").between(_d(start), _d(end)), F.col("spend"))).alias("spend"),
    )
    seen = per_person.filter(F.col("days_in_window") > 0)
    out = seen.agg(
        F.count(F.when(F.col("first_day") >= _d(start), 1)).alias("new_customers"),
        F.count(F.when(F.col("first_day") < _d(start), 1)).alias("returning_customers"),
        F.sum("days_in_window").alias("total_visits"),
        F.sum("visits").alias("visits"),
        F.sum("spend").alias("spend"),
    )
    return out.select(
        F.col("new_customers").cast("long"),
        F.col("returning_customers").cast("long"),
        F.coalesce(F.col("total_visits"), F.lit(0)).cast("long").alias("total_visits"),
        exact_ratio(F.col("spend"), F.coalesce(F.col("visits"), F.lit(0))).alias("avg_ticket_size"),
    )


def customer_retention_by_email(customers, start, end, cohort_days: int = 30) -> DataFrame:
    """Share of people of a cohort period who come back later in the window.

    Cohort days are [start, start+cohort_days), later days
    [start+cohort_days, end]; the ranges do not overlap, so the rate never
    exceeds 100.
    """
    s, e = _date(start), _date(end)
    pivot = s + dt.timedelta(days=cohort_days)
    day = F.to_date("created_at")
    per_person = (
        customers.filter(_ts_range("created_at", s, max(e, pivot)))
        .groupBy("email")
        .agg(
            F.max((day >= _d(s)) & (day < _d(pivot))).alias("in_cohort"),
            F.max((day >= _d(pivot)) & (day <= _d(e))).alias("came_back"),
        )
    )
    sums = per_person.agg(
        F.count(F.when(F.col("in_cohort"), 1)).alias("cohort_people"),
        F.count(F.when(F.col("in_cohort") & F.col("came_back"), 1)).alias("returned_people"),
    )
    c, r = F.col("cohort_people").cast("long"), F.col("returned_people").cast("long")
    return sums.select(
        c.alias("cohort_people"),
        r.alias("returned_people"),
        F.coalesce(ratio_pct(r, c), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("retention_rate"),
    )


def repeat_booking_interval(customers: DataFrame) -> DataFrame:
    """Per email seen on two or more days, the median number of days between one visit day and the next.

    Visits are reduced to days before the window, so even an email that many
    people share has no more rows there than the calendar has days.
    """
    days = customers.filter(F.col("created_at").isNotNull()).select("email", F.to_date("created_at").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("email").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", before))
    return (
        gaps.groupBy("email")
        .agg(F.count("*").alias("visit_days"), F.max("day").alias("last_visit"), F.percentile("gap", F.lit(0.5)).alias("median_days"))
        .filter("visit_days > 1")
    )


def customer_profiles(customers) -> DataFrame:
    """One profile per exact email value: visits, first/last visit, spend."""
    return customers.groupBy("email").agg(
        F.count(F.lit(1)).cast("long").alias("visits"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
        F.sum("service_price").cast("decimal(28,4)").alias("total_spend"),
        F.count_distinct("service").cast("long").alias("distinct_services"),
    )


def approx_distinct_customers_by_month(customers, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails per calendar month of visits."""
    month = F.trunc(F.to_date("created_at"), "month")
    return customers.filter(F.col("created_at").isNotNull()).groupBy(month.alias("month")).agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("estimate"),
        F.count(F.lit(1)).cast("long").alias("visits"),
    )


# ---------------------------------------------------------------- appointments


def peak_counts(appointments, start, end, scope=()) -> DataFrame:
    """Completed appointments per (scope, date, start hour, weekday)."""
    scope = list(scope)
    return (
        completed_appointments(appointments, start, end, scope, fields=("start_time",))
        .filter(F.col("start_time").isNotNull())
        .groupBy(
            *scope,
            F.col("appointment_date").alias("date"),
            F.floor(F.col("start_time") / 3600).cast("int").alias("hour"),
            weekday_sunday0("appointment_date").alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).cast("long").alias("appointment_count"))
    )


def top_peaks(counts: DataFrame, limit: int = 1, scope=()) -> DataFrame:
    """Busiest (hour, weekday) pairs from per-date peak counts."""
    scope = list(scope)
    pairs = counts.groupBy(*scope, "hour", "day_of_week").agg(
        F.sum("appointment_count").cast("long").alias("appointment_count")
    )
    order = [F.col("appointment_count").desc(), F.col("hour").asc(), F.col("day_of_week").asc()]
    if not scope:
        return pairs.orderBy(*order).limit(limit)
    w = Window.partitionBy(*scope).orderBy(*order)
    return pairs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def peak_slots(appointments, start, end, limit: int = 1, scope=()) -> DataFrame:
    """Busiest (start hour, weekday) pairs among completed appointments.

    Ties go to the lower hour, then the lower weekday (Sunday is 0).
    """
    return top_peaks(peak_counts(appointments, start, end, scope), limit, scope)


def appointment_daily(appointments, start, end, scope=()) -> DataFrame:
    """Per (scope, date): appointments (each id once) by status."""
    scope = list(scope)
    appts = (
        appointments.filter(F.col("appointment_date").between(_d(start), _d(end)))
        .select(*scope, "id", "appointment_date", "status")
        .distinct()
    )
    return appts.groupBy(*scope, F.col("appointment_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(F.col("status") == "no_show", 1)).alias("no_show"),
    )


def summarize_appointments(daily: DataFrame, peaks: DataFrame, scope=()) -> DataFrame:
    """The appointment summary from daily counts and per-date peak counts."""
    scope = list(scope)
    totals = daily.groupBy(*scope).agg(
        F.sum("n").cast("long").alias("total_appointments"),
        F.sum("completed").cast("long").alias("completed_appointments"),
        F.sum("cancelled").cast("long").alias("cancelled_appointments"),
        F.sum("no_show").cast("long").alias("no_show_appointments"),
        F.count(F.lit(1)).alias("days"),
    )
    peak = top_peaks(peaks, 1, scope).select(
        *scope, F.col("hour").alias("peak_hour"), F.col("day_of_week").alias("peak_day_of_week")
    )
    # Without scope both sides have at most one row; no peak means no row.
    joined = totals.join(peak, scope, "inner") if scope else totals.crossJoin(peak)
    return joined.select(
        *scope,
        "total_appointments",
        "completed_appointments",
        "cancelled_appointments",
        "no_show_appointments",
        ratio_pct(F.col("completed_appointments"), F.col("total_appointments")).alias("completion_rate"),
        exact_ratio(F.col("total_appointments"), F.col("days")).alias("avg_appointments_per_day"),
        F.col("peak_hour").cast("int"),
        F.col("peak_day_of_week").cast("int"),
    )


def appointment_summary(appointments, start, end, scope=()) -> DataFrame:
    """Status counts, completion rate, daily average and the peak pair.

    No row when nothing in the window is completed (the summary is joined to
    the peak, which then has no row).
    """
    return summarize_appointments(
        appointment_daily(appointments, start, end, scope), peak_counts(appointments, start, end, scope), scope
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating what the reports return for the whole
# activity span (2024-01-01 to 2025-06-30), used to check the plans above.

_S, _E = "DATE '2024-01-01'", "DATE '2025-06-30'"

REVENUE_BY_PERIOD_SQL = f"""
WITH a AS (
  SELECT DISTINCT id, appointment_date, service_id FROM appointments
  WHERE status = 'completed' AND appointment_date BETWEEN {_S} AND {_E}),
svc AS (
  SELECT a.appointment_date AS date, count(*) AS appointment_count,
         sum(coalesce(s.price, 0)) AS service_revenue
  FROM a LEFT JOIN services s ON s.id = a.service_id GROUP BY 1),
m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements WHERE movement_type = 'sale'),
prd AS (
  SELECT {utc_date('m.created_at')} AS date, sum(abs(m.quantity) * p.unit_price) AS product_revenue
  FROM m JOIN products p ON p.id = m.product_id
  WHERE {utc_date('m.created_at')} BETWEEN {_S} AND {_E} GROUP BY 1)
SELECT coalesce(svc.date, prd.date) AS date,
       CAST(coalesce(service_revenue, 0) + coalesce(product_revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(appointment_count, 0) AS BIGINT) AS appointment_count,
       CAST(coalesce(service_revenue, 0) AS DECIMAL(20,2)) AS service_revenue,
       CAST(coalesce(product_revenue, 0) AS DECIMAL(20,2)) AS product_revenue
FROM svc FULL JOIN prd ON svc.date = prd.date
"""

REVENUE_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS total_revenue FROM ({REVENUE_BY_PERIOD_SQL}) d
"""

REVENUE_GROWTH_SQL = f"""
WITH r AS (
  SELECT revenue, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n FROM ({REVENUE_BY_PERIOD_SQL}) d),
h AS (
  SELECT CAST(coalesce(sum(CASE WHEN rn <= n // 2 THEN revenue END), 0) AS DECIMAL(20,2)) AS f,
         CAST(coalesce(sum(CASE WHEN rn > n // 2 THEN revenue END), 0) AS DECIMAL(20,2)) AS s,
         coalesce(max(n), 0) AS n
  FROM r)
SELECT f AS first_half, s AS second_half,
       CASE WHEN n < 2 THEN 0.0 WHEN f = 0 THEN 100.0
            ELSE CAST({half_up('1000 * CAST((s - f) * 100 AS HUGEINT)', 'CAST(f * 100 AS HUGEINT)')} AS DOUBLE) / 10 END
         AS growth_pct
FROM h
"""

TOP_SERVICES_SQL = f"""
WITH a AS (
  SELECT DISTINCT id, service_id FROM appointments
  WHERE status = 'completed' AND appointment_date BETWEEN {_S} AND {_E}),
c AS (SELECT service_id, count(*) AS n FROM a GROUP BY 1),
x AS (
  SELECT s.id AS service_id, s.name AS service_name, k.name AS category_name,
         CAST(coalesce(c.n, 0) AS BIGINT) AS booking_count, s.price
  FROM services s JOIN service_categories k ON k.id = s.category_id LEFT JOIN c ON c.service_id = s.id)
SELECT service_id, service_name, category_name, booking_count,
       CAST(price * greatest(booking_count, 1) AS DECIMAL(20,2)) AS total_revenue,
       CAST(price AS DECIMAL(10,2)) AS avg_price,
       CAST(row_number() OVER (ORDER BY booking_count DESC, service_id) AS INTEGER) AS rank
FROM x ORDER BY booking_count DESC, service_id LIMIT 10
"""

STAFF_PERFORMANCE_SQL = f"""
WITH a AS (
  SELECT DISTINCT id, staff_id, service_id, appointment_date, status,
         {tod('start_time')} AS s, {tod('end_time')} AS e
  FROM appointments WHERE appointment_date BETWEEN {_S} AND {_E}),
comp AS (
  SELECT a.staff_id, count(*) AS n, sum(sv.price) AS rev, sum(e - s) AS secs
  FROM a LEFT JOIN services sv ON sv.id = a.service_id WHERE status = 'completed' GROUP BY 1),
w AS (SELECT staff_id, count(DISTINCT appointment_date) AS days FROM a GROUP BY 1)
SELECT st.id AS staff_id, st.name AS staff_name,
       CAST(coalesce(comp.n, 0) AS BIGINT) AS appointments_completed,
       CAST(coalesce(comp.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN coalesce(comp.n, 0) > 0 THEN CAST(comp.secs AS DOUBLE) / comp.n END AS avg_service_seconds,
       CASE WHEN coalesce(w.days, 0) = 0 THEN CAST(0 AS DECIMAL(20,2))
            WHEN coalesce(comp.n, 0) = 0 THEN NULL
            ELSE {hundredths(half_up('10000 * comp.secs', '28800 * w.days'))} END AS utilization_rate
FROM staff st LEFT JOIN comp ON comp.staff_id = st.id LEFT JOIN w ON w.staff_id = st.id
WHERE st.is_active
"""

_VISITS = f"SELECT id, email, service_price, {utc_date('created_at')} AS d FROM customers"

CUSTOMER_RETENTION_SQL = f"""
WITH v AS ({_VISITS}),
cohort AS (SELECT * FROM v WHERE d BETWEEN {_S} AND DATE '2024-01-31'),
later AS (SELECT * FROM v WHERE d BETWEEN DATE '2024-01-31' AND {_E}),
n AS (
  SELECT (SELECT count(*) FROM cohort) AS c,
         (SELECT count(*) FROM later l WHERE EXISTS (SELECT 1 FROM cohort k WHERE k.email = l.email)) AS r)
SELECT CAST(c AS BIGINT) AS cohort_visits, CAST(r AS BIGINT) AS returned_visits,
       CASE WHEN c = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE {pct('r', 'c')} END AS retention_rate
FROM n
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH v AS ({_VISITS}),
w AS (SELECT count(*) AS n, sum(service_price) AS spend FROM v WHERE d BETWEEN {_S} AND {_E}),
r AS ({CUSTOMER_RETENTION_SQL})
SELECT CAST(n AS BIGINT) AS new_customers, CAST(0 AS BIGINT) AS returning_customers,
       CAST(CASE WHEN n > 0 THEN n END AS BIGINT) AS total_visits,
       CASE WHEN n > 0 THEN {hundredths(half_up('CAST(spend * 10000 AS HUGEINT)', '100 * n'))} END AS avg_ticket_size,
       r.retention_rate
FROM w, r
"""

CUSTOMER_SUMMARY_BY_EMAIL_SQL = f"""
WITH v AS ({_VISITS}),
first_visit AS (SELECT email, min(d) AS first_day FROM v GROUP BY 1),
w AS (SELECT * FROM v WHERE d BETWEEN DATE '2025-01-01' AND {_E}),
people AS (SELECT email, count(DISTINCT d) AS days FROM w GROUP BY 1),
spend AS (SELECT count(*) AS n, sum(service_price) AS s FROM w)
SELECT CAST(count(*) FILTER (WHERE f.first_day >= DATE '2025-01-01') AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE f.first_day < DATE '2025-01-01') AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(p.days), 0) AS BIGINT) AS total_visits,
       (SELECT CASE WHEN n > 0 THEN {hundredths(half_up('CAST(s * 10000 AS HUGEINT)', '100 * n'))} END FROM spend)
         AS avg_ticket_size
FROM people p JOIN first_visit f ON f.email = p.email
"""

CUSTOMER_RETENTION_BY_EMAIL_SQL = f"""
WITH v AS ({_VISITS}),
cohort AS (SELECT DISTINCT email FROM v WHERE d >= {_S} AND d < DATE '2024-01-31'),
back AS (SELECT DISTINCT email FROM v WHERE d BETWEEN DATE '2024-01-31' AND {_E}),
n AS (SELECT (SELECT count(*) FROM cohort) AS c,
             (SELECT count(*) FROM cohort WHERE email IN (SELECT email FROM back)) AS r)
SELECT CAST(c AS BIGINT) AS cohort_people, CAST(r AS BIGINT) AS returned_people,
       CASE WHEN c = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE {pct('r', 'c')} END AS retention_rate
FROM n
"""

REPEAT_BOOKING_INTERVAL_SQL = f"""
WITH days AS (SELECT DISTINCT email, CAST({utc_ts('created_at')} AS DATE) AS day FROM customers WHERE created_at IS NOT NULL),
gaps AS (SELECT email, day, day - lag(day) OVER (PARTITION BY email ORDER BY day) AS gap FROM days)
SELECT email, count(*) AS visit_days, max(day) AS last_visit, median(gap) AS median_days
FROM gaps GROUP BY email HAVING count(*) > 1
"""

CUSTOMER_PROFILES_SQL = f"""
SELECT email, CAST(count(*) AS BIGINT) AS visits, min({utc_ts('created_at')}) AS first_visit,
       max({utc_ts('created_at')}) AS last_visit, CAST(sum(service_price) AS DECIMAL(28,4)) AS total_spend,
       CAST(count(DISTINCT service) AS BIGINT) AS distinct_services
FROM customers GROUP BY email
"""

_COMPLETED = f"""
  SELECT DISTINCT id, appointment_date, {tod('start_time')} AS s FROM appointments
  WHERE status = 'completed' AND appointment_date BETWEEN {_S} AND {_E}"""

PEAK_SLOTS_SQL = f"""
WITH c AS ({_COMPLETED})
SELECT CAST(s // 3600 AS INTEGER) AS hour, CAST(dayofweek(appointment_date) AS INTEGER) AS day_of_week,
       CAST(count(*) AS BIGINT) AS appointment_count
FROM c WHERE s IS NOT NULL GROUP BY 1, 2 ORDER BY appointment_count DESC, hour, day_of_week LIMIT 1
"""

APPOINTMENT_SUMMARY_SQL = f"""
WITH a AS (SELECT DISTINCT id, appointment_date, status FROM appointments WHERE appointment_date BETWEEN {_S} AND {_E}),
t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS done,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'no_show') AS no_show,
         count(DISTINCT appointment_date) AS days
  FROM a),
p AS ({PEAK_SLOTS_SQL})
SELECT CAST(total AS BIGINT) AS total_appointments, CAST(done AS BIGINT) AS completed_appointments,
       CAST(cancelled AS BIGINT) AS cancelled_appointments, CAST(no_show AS BIGINT) AS no_show_appointments,
       {pct('done', 'total')} AS completion_rate,
       {hundredths(half_up('100 * total', 'days'))} AS avg_appointments_per_day,
       p.hour AS peak_hour, p.day_of_week AS peak_day_of_week
FROM t CROSS JOIN p
"""



def no_show_rate_by_customer(appointments, customers) -> DataFrame:
    """Per customer email: appointments, no-shows, cancellations and their rates.

    An appointment belongs to the email of the visit it names; appointments
    without a known visit are left out. Counts are grouped by email with
    map-side partial aggregation, so a placeholder email shared by many walk-ins
    never gathers in one task.
    """
    a = appointments.select("id", "customer_id", "status").distinct()
    v = customers.select(F.col("id").alias("customer_id"), "email")
    per = a.join(v, "customer_id", "inner").groupBy("email").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(F.col("status") == "no_show", 1)).alias("no_shows"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancellations"),
    )
    return per.select(
        "email",
        F.col("appointments").cast("long"),
        F.col("no_shows").cast("long"),
        F.col("cancellations").cast("long"),
        ratio_pct(F.col("no_shows"), F.col("appointments")).alias("no_show_rate"),
        ratio_pct(F.col("cancellations"), F.col("appointments")).alias("cancellation_rate"),
    )


NO_SHOW_RATE_BY_CUSTOMER_SQL = f"""
WITH a AS (SELECT DISTINCT id, customer_id, status FROM appointments),
j AS (SELECT c.email, a.status FROM a JOIN customers c ON c.id = a.customer_id),
g AS (SELECT email, count(*) AS n, count(*) FILTER (WHERE status = 'no_show') AS ns,
             count(*) FILTER (WHERE status = 'cancelled') AS cx FROM j GROUP BY email)
SELECT email, CAST(n AS BIGINT) AS appointments, CAST(ns AS BIGINT) AS no_shows, CAST(cx AS BIGINT) AS cancellations,
       {pct('ns', 'n')} AS no_show_rate, {pct('cx', 'n')} AS cancellation_rate
FROM g
"""
