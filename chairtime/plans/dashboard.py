"""The analytics dashboard's headline row, per login, per lookback and as a daily history.

All three read the tables once. Appointments, retail sales and visits become
daily cells: one row per viewer and date with the sums that any headline
figure needs. Cells are then attached to the windows they fall into, be they
several lookbacks of one day or one lookback of many days, and added up.
Only retention needs more than sums: it follows each email's days.

The row-level rules come before any sum. Ordinary logins are viewers of their
own rows; all rows have one more viewer, whose figures every admin shares.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.joins import left_join_nullable_key
from chairtime.functions.numeric import TOTAL, exact_ratio, ratio_pct
from chairtime.functions.sqltext import half_up, hundredths, pct, tod, utc_date
from chairtime.operators import access as A
from chairtime.operators import reports as R
from chairtime.plans.defaults import AS_OF, LOOKBACK_DAYS
from chairtime.session import use_utc
from chairtime.sources.tables import Tables

KPI_TYPES = {
    "total_revenue": TOTAL,
    "growth_pct": "double",
    "total_appointments": "long",
    "completion_rate": TOTAL,
    "new_customers": "long",
    "retention_rate": TOTAL,
    "avg_ticket_size": TOTAL,
}
KPI_COLUMNS = list(KPI_TYPES)
#: The viewer of every row; a login id never starts with a NUL character.
ALL_ROWS = "\u0000all rows"
COHORT_DAYS = 30
WINDOW = ["viewer_id", "as_of", "days"]


def appointment_cells(appointments: DataFrame, customers: DataFrame, services: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per viewer and date: appointments, completed ones, those with a start time, and their catalogue revenue.

    An appointment is seen by its creator and by the owner of its visit.
    """
    columns = ["id", "appointment_date", "status", "service_id", "start_time", "created_by", "customer_id"]
    appts = appointments.filter(F.col("appointment_date").between(start, end)).select(*columns).distinct()
    owners = customers.select(F.col("id").alias("customer_id"), F.col("user_id").alias("owner"))
    seen_by = F.array_distinct(F.array_compact(F.array(F.lit(ALL_ROWS), "created_by", "owner")))
    seen = left_join_nullable_key(appts, owners, "customer_id").withColumn("viewer_id", F.explode(seen_by))
    done = F.col("status") == "completed"
    per_service = seen.groupBy("viewer_id", F.col("appointment_date").alias("date"), "service_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count(F.when(done, 1)).alias("completed"),
        F.count(F.when(done & F.col("start_time").isNotNull(), 1)).alias("timed"),
    )
    priced = per_service.join(services.select(F.col("id").alias("service_id"), "price"), "service_id", "left")
    earned = F.coalesce(F.col("price") * F.col("completed"), F.lit(0)).cast(TOTAL)
    return priced.select("viewer_id", "date", "appointments", "completed", "timed", earned.alias("revenue"))


def visit_days(customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per viewer, email and date: visits and what they spent."""
    until = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    visits = customers.filter((F.col("created_at") >= F.lit(dt.datetime.combine(start, dt.time()))) & (F.col("created_at") < F.lit(until)))
    viewer = F.explode(F.array_compact(F.array(F.lit(ALL_ROWS), "user_id")))
    seen = visits.select(viewer.alias("viewer_id"), "email", F.to_date("created_at").alias("date"), "service_price")
    return seen.groupBy("viewer_id", "email", "date").agg(F.count(F.lit(1)).alias("visits"), F.sum("service_price").alias("spend"))


def windows_of(first: Column, last: Column, as_ofs: tuple[dt.date, dt.date], lookbacks: tuple[int, ...], margin: int = 0) -> Column:
    """Windows [as_of - days, as_of] that hold a day, as an array of (as_of, days).

    A window counts if ``first`` is by its end and ``last`` at least ``margin`` days after its start.
    """
    def of(days: int) -> Column:
        low, high = F.greatest(first, F.lit(as_ofs[0])), F.least(F.date_add(last, days - margin), F.lit(as_ofs[1]))
        ends = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<date>"))
        return F.transform(ends, lambda d: F.struct(d.alias("as_of"), F.lit(days).alias("days")))

    return F.concat(*map(of, lookbacks))


def returned_visits(per_day: DataFrame, as_ofs: tuple[dt.date, dt.date], lookbacks: tuple[int, ...]) -> DataFrame:
    """Visits of each window from its cohort's last day on, by emails seen in the cohort.

    The cohort are a window's first ``COHORT_DAYS`` days and the one after. A
    visit is attached only to windows in which it comes late enough; the days
    of its email, at most one for each day of the span, tell whether it returns.
    """
    each = F.struct("date", "visits")
    emails = per_day.groupBy("viewer_id", "email").agg(F.collect_list(each).alias("all_days"))
    late = emails.select("viewer_id", "all_days", F.explode("all_days").alias("d")).select("viewer_id", "all_days", "d.*")
    late = late.withColumn("w", F.explode(windows_of(F.col("date"), F.col("date"), as_ofs, lookbacks, COHORT_DAYS)))
    start = F.expr("date_sub(w.as_of, w.days)")
    seen = F.exists("all_days", lambda d: d["date"].between(start, F.date_add(start, COHORT_DAYS)))
    return late.filter(seen).groupBy("viewer_id", "w.as_of", "w.days").agg(F.sum("visits").alias("returned"))


def headline(t: Tables, viewers: DataFrame, as_ofs: tuple[dt.date, dt.date], lookbacks: tuple[int, ...]) -> DataFrame:
    """The headline row of every viewer for each day of ``as_ofs`` (first and last) and each lookback."""
    start, end = as_ofs[0] - dt.timedelta(days=max(lookbacks)), as_ofs[1]
    per_day = visit_days(t.customers, start, end)
    # Ledger sales are visible to everyone. Viewers and days are both few.
    sales = viewers.crossJoin(R.product_revenue_daily(t.stock_movements, t.products, start, end))
    sources = [
        appointment_cells(t.appointments, t.customers, t.services, start, end),
        sales.select("viewer_id", "date", F.col("product_revenue").cast(TOTAL).alias("revenue"), F.lit(1).alias("sold")),
        per_day.select("viewer_id", "date", "visits", "spend"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    sums = ["revenue", "sold", "appointments", "completed", "timed", "visits", "spend"]
    cells = together.groupBy("viewer_id", "date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    cells = cells.join(viewers, "viewer_id", "left_semi")

    # Revenue grows between the halves of the days with a completed appointment or a sale.
    day = cells.withColumn("w", F.explode(windows_of(F.col("date"), F.col("date"), as_ofs, lookbacks))).select("*", "w.*")
    day = day.withColumn("active", ((F.col("completed") > 0) | (F.col("sold") > 0)).cast("int"))
    window = Window.partitionBy(*WINDOW)
    day = day.withColumns({"place": F.sum("active").over(window.orderBy("date")), "active_days": F.sum("active").over(window)})
    early = F.col("place") <= F.floor(F.col("active_days") / 2)
    in_cohort = F.col("date") <= F.expr(f"date_add(as_of, {COHORT_DAYS} - days)")
    total = day.groupBy(*WINDOW).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(early, F.col("revenue")).otherwise(0)).cast(TOTAL).alias("first_half"),
        F.sum(F.when(early, 0).otherwise(F.col("revenue"))).cast(TOTAL).alias("second_half"),
        F.max("active_days").alias("active_days"),
        *(F.sum(c).alias(c) for c in ("appointments", "completed", "timed", "visits", "spend")),
        F.sum(F.when(in_cohort, F.col("visits"))).alias("cohort"),
    )
    days = F.explode(F.sequence(*map(F.lit, as_ofs)))
    keys = viewers.select("viewer_id", days.alias("as_of")).select("*", F.explode(F.lit(list(lookbacks))).alias("days"))
    found = keys.join(total, WINDOW, "left").join(returned_visits(per_day, as_ofs, lookbacks), WINDOW, "left")
    # Without a completed appointment there is no busiest hour, and the summary of appointments has no row.
    summarised = F.col("timed") > 0
    figures = {
        "total_revenue": F.col("total_revenue"),
        "growth_pct": R.growth_pct(F.col("first_half"), F.col("second_half"), F.col("active_days")),
        "total_appointments": F.when(summarised, F.col("appointments")),
        "completion_rate": F.when(summarised, ratio_pct(F.col("completed"), F.col("appointments"))),
        "new_customers": F.col("visits"),
        "retention_rate": ratio_pct(F.coalesce("returned", F.lit(0)), F.col("cohort")),
        "avg_ticket_size": exact_ratio(F.col("spend"), F.col("visits")),
    }
    filled = (F.coalesce(c.cast(KPI_TYPES[name]), F.lit(0).cast(KPI_TYPES[name])).alias(name) for name, c in figures.items())
    return found.select(*WINDOW, *filled)


def _all_rows(t: Tables) -> DataFrame:
    return t.spark.range(1).select(F.lit(ALL_ROWS).alias("viewer_id"))


def dashboard_lookback_rows(t: Tables, as_of: dt.date = AS_OF, lookbacks: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """One headline row per login with a role row and lookback, over the rows that the login may see."""
    logins = A.viewers(t.user_roles)
    ordinary = logins.filter(~F.col("is_admin")).select("viewer_id")
    figures = headline(t, ordinary.unionByName(_all_rows(t)), (as_of, as_of), lookbacks)
    viewer = F.when(F.col("is_admin"), F.lit(ALL_ROWS)).otherwise(F.col("viewer_id"))
    logins = logins.select(F.col("viewer_id").alias("user_id"), viewer.alias("viewer_id"))
    return logins.join(figures, "viewer_id").select("user_id", "days", *KPI_COLUMNS)


def dashboard_kpis(t: Tables, as_of: dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One headline row per login with a role row, for one lookback."""
    return dashboard_lookback_rows(t, as_of, (days,)).drop("days")


def dashboard_kpis_backfill(t: Tables, first: dt.date | None = None, last: dt.date = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The admins' headline row for every as_of date in [first, last]."""
    first = first or (dt.date(last.year, 1, 1) + dt.timedelta(days=days))
    return headline(t, _all_rows(t), (first, last), (days,)).select("as_of", *KPI_COLUMNS)


def dashboard_kpis_job(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS) -> DataFrame:
    return dashboard_kpis(Tables(use_utc(spark), data_dir), as_of, days)


def dashboard_lookbacks(spark, data_dir, as_of=AS_OF, lookbacks=(7, 30, 90)) -> DataFrame:
    """The headline row of every login for each lookback that the dashboard offers."""
    return dashboard_lookback_rows(Tables(use_utc(spark), data_dir), as_of, lookbacks)


def dashboard_kpis_backfill_job(spark, data_dir, first=dt.date(2024, 1, 31), last=AS_OF, days=LOOKBACK_DAYS) -> DataFrame:
    return dashboard_kpis_backfill(Tables(use_utc(spark), data_dir), first, last, days)


# ---------------------------------------------------------------- reference SQL
# The admin row for every as_of from 2024-01-31 to 2025-06-30, each window
# [as_of - 30, as_of] computed on its own (DuckDB dialect).

DASHBOARD_KPIS_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-31', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS as_of),
a AS (SELECT DISTINCT id, appointment_date, service_id, status, {tod('start_time')} AS s FROM appointments),
svc AS (
  SELECT d.as_of, a.appointment_date AS date, sum(coalesce(v.price, 0)) AS rev
  FROM days d JOIN a ON a.status = 'completed' AND a.appointment_date BETWEEN d.as_of - 30 AND d.as_of
  LEFT JOIN services v ON v.id = a.service_id GROUP BY 1, 2),
m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements WHERE movement_type = 'sale'),
sales AS (SELECT {utc_date('m.created_at')} AS date, sum(abs(m.quantity) * p.unit_price) AS rev
          FROM m JOIN products p ON p.id = m.product_id GROUP BY 1),
prd AS (SELECT d.as_of, x.date, x.rev FROM days d JOIN sales x ON x.date BETWEEN d.as_of - 30 AND d.as_of),
daily AS (
  SELECT coalesce(svc.as_of, prd.as_of) AS as_of, coalesce(svc.date, prd.date) AS date,
         coalesce(svc.rev, 0) + coalesce(prd.rev, 0) AS revenue
  FROM svc FULL JOIN prd ON svc.as_of = prd.as_of AND svc.date = prd.date),
rv AS (SELECT as_of, revenue, row_number() OVER (PARTITION BY as_of ORDER BY date) AS rn,
              count(*) OVER (PARTITION BY as_of) AS n FROM daily),
g AS (SELECT as_of, CAST(sum(revenue) AS DECIMAL(20,2)) AS total,
             CAST(sum(CASE WHEN rn <= n // 2 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS f,
             CAST(sum(CASE WHEN rn > n // 2 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS s, max(n) AS n
      FROM rv GROUP BY 1),
ap AS (SELECT d.as_of, count(*) AS total,
              count(*) FILTER (WHERE status = 'completed') AS done,
              count(*) FILTER (WHERE status = 'completed' AND s IS NOT NULL) AS peaked
       FROM days d JOIN a ON a.appointment_date BETWEEN d.as_of - 30 AND d.as_of GROUP BY 1),
v AS (SELECT email, service_price, {utc_date('created_at')} AS dd FROM customers),
cs AS (SELECT d.as_of, count(*) AS n, sum(v.service_price) AS sp
       FROM days d JOIN v ON v.dd BETWEEN d.as_of - 30 AND d.as_of GROUP BY 1),
rt AS (
  SELECT d.as_of,
         (SELECT count(*) FROM v WHERE v.dd BETWEEN d.as_of - 30 AND d.as_of) AS c,
         (SELECT count(*) FROM v l WHERE l.dd = d.as_of AND EXISTS (
            SELECT 1 FROM v k WHERE k.email = l.email AND k.dd BETWEEN d.as_of - 30 AND d.as_of)) AS r
  FROM days d)
SELECT d.as_of,
       coalesce(g.total, CAST(0 AS DECIMAL(20,2))) AS total_revenue,
       CASE WHEN coalesce(g.n, 0) < 2 THEN 0.0 WHEN g.f = 0 THEN 100.0
            ELSE CAST({half_up('1000 * CAST((g.s - g.f) * 100 AS HUGEINT)', 'CAST(g.f * 100 AS HUGEINT)')} AS DOUBLE) / 10
       END AS growth_pct,
       CAST(CASE WHEN ap.peaked > 0 THEN ap.total ELSE 0 END AS BIGINT) AS total_appointments,
       CASE WHEN ap.peaked > 0 THEN {pct('ap.done', 'ap.total')} ELSE CAST(0 AS DECIMAL(20,2)) END AS completion_rate,
       CAST(coalesce(cs.n, 0) AS BIGINT) AS new_customers,
       CASE WHEN rt.c = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE {pct('rt.r', 'rt.c')} END AS retention_rate,
       CASE WHEN coalesce(cs.n, 0) > 0 THEN {hundredths(half_up('CAST(cs.sp * 10000 AS HUGEINT)', '100 * cs.n'))}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS avg_ticket_size
FROM days d LEFT JOIN g ON g.as_of = d.as_of LEFT JOIN ap ON ap.as_of = d.as_of
     LEFT JOIN cs ON cs.as_of = d.as_of LEFT JOIN rt ON rt.as_of = d.as_of
"""

# The headline row per login as of 2025-06-30 over [2025-05-31, 2025-06-30],
# each login's visible rows found by correlated EXISTS.
DASHBOARD_KPIS_SQL = f"""
WITH vw AS (SELECT user_id AS viewer, coalesce(bool_or(role = 'admin'), false) AS adm FROM user_roles
            WHERE user_id IS NOT NULL GROUP BY 1),
a0 AS (SELECT DISTINCT id, appointment_date, service_id, status, created_by, customer_id, {tod('start_time')} AS s
       FROM appointments WHERE appointment_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'),
va AS (SELECT vw.viewer, a0.* FROM vw JOIN a0 ON vw.adm OR a0.created_by = vw.viewer
         OR EXISTS (SELECT 1 FROM customers c WHERE c.id = a0.customer_id AND c.user_id = vw.viewer)),
vv AS (SELECT vw.viewer, c.email, c.service_price, {utc_date('c.created_at')} AS dd
       FROM vw JOIN customers c ON (vw.adm OR c.user_id = vw.viewer)
       AND {utc_date('c.created_at')} BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'),
svc AS (SELECT va.viewer, va.appointment_date AS date, sum(coalesce(v.price, 0)) AS rev
        FROM va LEFT JOIN services v ON v.id = va.service_id WHERE va.status = 'completed' GROUP BY 1, 2),
m AS (SELECT DISTINCT id, product_id, quantity, created_at FROM stock_movements WHERE movement_type = 'sale'),
sales AS (SELECT {utc_date('m.created_at')} AS date, sum(abs(m.quantity) * p.unit_price) AS rev
          FROM m JOIN products p ON p.id = m.product_id
          WHERE {utc_date('m.created_at')} BETWEEN DATE '2025-05-31' AND DATE '2025-06-30' GROUP BY 1),
prd AS (SELECT vw.viewer, x.date, x.rev FROM vw CROSS JOIN sales x),
daily AS (
  SELECT coalesce(svc.viewer, prd.viewer) AS viewer, coalesce(svc.date, prd.date) AS date,
         coalesce(svc.rev, 0) + coalesce(prd.rev, 0) AS revenue
  FROM svc FULL JOIN prd ON svc.viewer = prd.viewer AND svc.date = prd.date),
rv AS (SELECT viewer, revenue, row_number() OVER (PARTITION BY viewer ORDER BY date) AS rn,
              count(*) OVER (PARTITION BY viewer) AS n FROM daily),
g AS (SELECT viewer, CAST(sum(revenue) AS DECIMAL(20,2)) AS total,
             CAST(sum(CASE WHEN rn <= n // 2 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS f,
             CAST(sum(CASE WHEN rn > n // 2 THEN revenue ELSE 0 END) AS DECIMAL(20,2)) AS s, max(n) AS n
      FROM rv GROUP BY 1),
ap AS (SELECT viewer, count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS done,
              count(*) FILTER (WHERE status = 'completed' AND s IS NOT NULL) AS peaked FROM va GROUP BY 1),
cs AS (SELECT viewer, count(*) AS n, sum(service_price) AS sp FROM vv GROUP BY 1),
rt AS (SELECT vw.viewer,
              (SELECT count(*) FROM vv WHERE vv.viewer = vw.viewer) AS c,
              (SELECT count(*) FROM vv l WHERE l.viewer = vw.viewer AND l.dd = DATE '2025-06-30' AND EXISTS (
                 SELECT 1 FROM vv k WHERE k.viewer = vw.viewer AND k.email = l.email)) AS r
       FROM vw)
SELECT vw.viewer AS user_id,
       coalesce(g.total, CAST(0 AS DECIMAL(20,2))) AS total_revenue,
       CASE WHEN coalesce(g.n, 0) < 2 THEN 0.0 WHEN g.f = 0 THEN 100.0
            ELSE CAST({half_up('1000 * CAST((g.s - g.f) * 100 AS HUGEINT)', 'CAST(g.f * 100 AS HUGEINT)')} AS DOUBLE) / 10
       END AS growth_pct,
       CAST(CASE WHEN ap.peaked > 0 THEN ap.total ELSE 0 END AS BIGINT) AS total_appointments,
       CASE WHEN ap.peaked > 0 THEN {pct('ap.done', 'ap.total')} ELSE CAST(0 AS DECIMAL(20,2)) END AS completion_rate,
       CAST(coalesce(cs.n, 0) AS BIGINT) AS new_customers,
       CASE WHEN coalesce(rt.c, 0) = 0 THEN CAST(0 AS DECIMAL(20,2)) ELSE {pct('rt.r', 'rt.c')} END AS retention_rate,
       CASE WHEN coalesce(cs.n, 0) > 0 THEN {hundredths(half_up('CAST(cs.sp * 10000 AS HUGEINT)', '100 * cs.n'))}
            ELSE CAST(0 AS DECIMAL(20,2)) END AS avg_ticket_size
FROM vw LEFT JOIN g ON g.viewer = vw.viewer LEFT JOIN ap ON ap.viewer = vw.viewer
     LEFT JOIN cs ON cs.viewer = vw.viewer LEFT JOIN rt ON rt.viewer = vw.viewer
"""
