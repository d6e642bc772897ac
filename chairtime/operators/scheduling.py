"""Availability, free slots, calendars and booking writes.

Availability is an interval join: equi-keys (staff_id, appointment_date) with
the three-arm overlap as a residual condition, written as semi and anti joins
so Spark plans a hash or sort-merge join on the keys rather than a nested
loop. Candidate slots come from ``explode(sequence(...))`` over each shift,
never from a per-slot query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.intervals import blocking_appointments, blocks, busy_intervals, is_blocking_status
from chairtime.functions.numeric import nonzero
from chairtime.functions.sqltext import pct, tod
from chairtime.functions.timeofday import at_time_of_day, seconds_of_timestamp, weekday_sunday0

SLOT_STEP_SECONDS = 900
# The quick-booking form offers starts from 09:00 to 19:00.
QUICK_BOOK_FIRST_START = 9 * 3600
QUICK_BOOK_LAST_START = 19 * 3600


def check_availability(probes: DataFrame, appointments: DataFrame, exclude_col: str | None = None) -> DataFrame:
    """Adds ``is_available`` to probes (probe_id, staff_id, appointment_date, start_time, end_time).

    True when no live appointment of that employee and date overlaps. Shifts
    are not consulted and a probe without an employee is always free (and
    skips the join, so NULL keys never pile up in one partition).
    ``exclude_col`` names a probe column holding an appointment id that must
    not count. One left join on (staff_id, appointment_date), with the overlap
    as residual condition, feeds a count grouped by keys that include the
    join keys, so the count reuses the join's partitioning.
    """
    cols = probes.columns
    b = blocking_appointments(appointments) if exclude_col else busy_intervals(appointments)
    cond = (
        (F.col("p.staff_id") == F.col("b.staff_id"))
        & (F.col("p.appointment_date") == F.col("b.appointment_date"))
        & blocks(F.col("b.s"), F.col("b.e"), F.col("p.start_time"), F.col("p.end_time"))
    )
    if exclude_col:
        # A probe without an appointment to exclude excludes nothing.
        cond = cond & (F.col(f"p.{exclude_col}").isNull() | (F.col("b.id") != F.col(f"p.{exclude_col}")))
    staffed = probes.filter(F.col("staff_id").isNotNull()).alias("p")
    matched = staffed.join(b.alias("b"), cond, "left").select(*[F.col(f"p.{c}") for c in cols], F.col("b.staff_id").alias("_hit"))
    checked = matched.groupBy("staff_id", "appointment_date", *[c for c in cols if c not in ("staff_id", "appointment_date")]).agg(
        (F.count("_hit") == 0).alias("is_available")
    )
    free = probes.filter(F.col("staff_id").isNull()).withColumn("is_available", F.lit(True))
    return checked.select(*cols, "is_available").unionByName(free)


def request_probes(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Each booking request with a known service as a probe of its preferred slot."""
    r = requests.select("id", "staff_id", "service_id", "preferred_date", "preferred_time").distinct()
    s = services.select(F.col("id").alias("service_id"), "duration_minutes")
    j = r.join(s, "service_id", "inner")
    return j.select(
        F.col("id").alias("probe_id"),
        "staff_id",
        F.col("preferred_date").alias("appointment_date"),
        F.col("preferred_time").alias("start_time"),
        (F.col("preferred_time") + F.col("duration_minutes") * 60).cast("int").alias("end_time"),
    )


def request_availability(requests: DataFrame, services: DataFrame, appointments: DataFrame) -> DataFrame:
    """Whether each request's preferred employee is free at the preferred time."""
    checked = check_availability(request_probes(requests, services), appointments)
    return checked.select(
        F.col("probe_id").alias("request_id"),
        "staff_id",
        F.col("appointment_date").alias("preferred_date"),
        F.col("start_time").cast("int"),
        F.col("end_time").cast("int"),
        "is_available",
    )


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Live appointments that another live appointment of the same employee and day overlaps.

    Overlaps are counted on the day's time line, without pairs. Only
    appointments that end before they start, which few do, are compared with the
    day's distinct intervals. Copies of an appointment count once.
    """
    times = [F.col("start_time").alias("s"), F.col("end_time").alias("e")]
    live = (
        appointments.where(is_blocking_status(F.col("status")) & F.col("staff_id").isNotNull())
        .select("id", "staff_id", "appointment_date", *times)
    )
    counted = overlaps_on_line(live).unionByName(overlaps_of_wrapped(live))
    return counted.filter("conflict_count > 0").select("id", "staff_id", "appointment_date", "conflict_count").withColumnRenamed(
        "id", "appointment_id"
    )


def overlaps_on_line(live: DataFrame) -> DataFrame:
    """How many other rows of ``live`` overlap each one that doesn't end before it starts.

    Intervals of positive length overlap an appointment if they start before its
    end, less those that end by its start; all others if they end by its end,
    less those that start before its start. So every appointment puts its two
    times on the day's line. One of them opens an interval and asks how many were
    closed so far, the other closes it and asks how many were opened. ``turn``
    orders what falls on one second: it decides whether the border itself counts.
    Even turns open, odd ones close. Copies are told by their neighbours on the
    line, which needs no table of all appointments in memory.
    """
    def on_line(at: str, turn: int, other: str) -> Column:
        return F.struct((F.col(at) * 8 + turn).alias("at"), F.col(other).alias("other"))

    points = (
        F.when(F.col("s") < F.col("e"), F.array(on_line("s", 4, "e"), on_line("e", 3, "s")))
        .when(F.col("s") == F.col("e"), F.array(on_line("e", 2, "s"), on_line("s", 5, "e")))
        .when(F.col("s") > F.col("e"), F.array(on_line("e", 0, "s"), on_line("s", 7, "e")))
    )
    day = Window.partitionBy("staff_id", "appointment_date")
    line = live.repartition("staff_id", "appointment_date").select("staff_id", "appointment_date", "id", F.inline(points))
    point = F.struct("at", "id", "other")
    line = line.withColumn("is_copy", F.lag(point).over(day.orderBy("at", "id", "other")).eqNullSafe(point)).where("not is_copy")
    turn = F.pmod("at", F.lit(8))
    opens = turn % 2 == 0
    opened, closed = (F.count_if(c).over(day.orderBy("at")) for c in (opens, ~opens))
    asked = line.withColumn("so_far", F.when(opens, -closed).otherwise(opened)).where(~turn.isin(0, 7))
    # Each appointment overlaps itself.
    return asked.groupBy("staff_id", "appointment_date", "id").agg((F.sum("so_far") - 1).alias("conflict_count"))


def overlaps_of_wrapped(live: DataFrame) -> DataFrame:
    """How many other rows of ``live`` overlap each one that ends before it starts, or lacks a time.

    Its rows are dealt by date first, unlike those of the time line, so that Spark
    gives the two to different tasks and none holds both in memory.
    """
    live = live.repartition("appointment_date", "staff_id").distinct()
    probes = live.filter("s > e or s is null or e is null").alias("p")
    busy = live.groupBy("staff_id", "appointment_date", "s", "e").agg(F.count(F.lit(1)).alias("n")).alias("b")
    p, b = (lambda c: F.col(f"p.{c}")), (lambda c: F.col(f"b.{c}"))
    cond = (p("staff_id") == b("staff_id")) & (p("appointment_date") == b("appointment_date")) & blocks(b("s"), b("e"), p("s"), p("e"))
    own = F.coalesce(blocks(p("s"), p("e"), p("s"), p("e")), F.lit(False)).cast("int")
    found = probes.join(busy, cond).select(p("staff_id"), p("appointment_date"), p("id"), own.alias("own"), b("n"))
    return found.groupBy("staff_id", "appointment_date", "id").agg((F.sum("n") - F.max("own")).alias("conflict_count"))


def shift_slots(days: DataFrame, schedules: DataFrame, step: int = SLOT_STEP_SECONDS) -> DataFrame:
    """Candidate slots within the available shift of each (staff_id, appointment_date, duration_s) row.

    Starts at the shift start and every ``step`` seconds while the slot ends
    by the shift end. No shift, or a slot longer than the shift, gives no rows.
    """
    sh = schedules.filter(F.coalesce(F.col("is_available"), F.lit(False))).select(
        "staff_id",
        F.col("day_of_week").alias("_dow"),
        F.col("start_time").alias("shift_start"),
        F.col("end_time").alias("shift_end"),
    )
    d = days.withColumn("_dow", weekday_sunday0("appointment_date"))
    j = d.join(sh, ["staff_id", "_dow"], "inner").filter(
        F.col("duration_s") > 0
    ).filter(F.col("shift_start") + F.col("duration_s") <= F.col("shift_end"))
    n = F.floor((F.col("shift_end") - F.col("shift_start") - F.col("duration_s")) / step).cast("int")
    slots = j.withColumn("_k", F.explode(F.sequence(F.lit(0), n)))
    start = (F.col("shift_start") + F.col("_k") * step).cast("int")
    return slots.withColumn("start_time", start).withColumn(
        "end_time", (F.col("start_time") + F.col("duration_s")).cast("int")
    ).drop("_k", "_dow", "shift_start", "shift_end")


def free_slots(days: DataFrame, schedules: DataFrame, appointments: DataFrame, key: list[str], step: int = SLOT_STEP_SECONDS) -> DataFrame:
    """Shift slots of ``days`` rows that no live appointment overlaps."""
    cand = shift_slots(days, schedules, step)
    b = busy_intervals(appointments)
    cond = (
        (F.col("c.staff_id") == F.col("b.staff_id"))
        & (F.col("c.appointment_date") == F.col("b.appointment_date"))
        & blocks(F.col("b.s"), F.col("b.e"), F.col("c.start_time"), F.col("c.end_time"))
    )
    free = cand.alias("c").join(b.alias("b"), cond, "left_anti")
    return free.select(*key, "start_time", "end_time")


def available_slots(requests: DataFrame, services: DataFrame, schedules: DataFrame, appointments: DataFrame, step: int = SLOT_STEP_SECONDS) -> DataFrame:
    """Free starts for each request's preferred employee, day and service length."""
    r = (
        requests.filter(F.col("staff_id").isNotNull())
        .select("id", "staff_id", "service_id", "preferred_date")
        .distinct()
        .join(services.select(F.col("id").alias("service_id"), "duration_minutes"), "service_id", "inner")
        .filter(F.col("duration_minutes") > 0)
        .select(
            F.col("id").alias("request_id"),
            "staff_id",
            F.col("preferred_date").alias("appointment_date"),
            (F.col("duration_minutes") * 60).alias("duration_s"),
        )
    )
    return free_slots(r, schedules, appointments, ["request_id"], step)


def free_slots_all_staff(schedules: DataFrame, appointments: DataFrame, start, end, minutes: int = 30, step: int = SLOT_STEP_SECONDS) -> DataFrame:
    """Every free slot of every scheduled employee on every day of [start, end].

    Days are generated per employee with ``sequence`` and matched to shifts by
    weekday in the slot expansion, so no cross join is planned.
    """
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    staff_days = (
        schedules.select("staff_id")
        .distinct()
        .select("staff_id", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("appointment_date"))
        .withColumn("duration_s", F.lit(minutes * 60))
    )
    out = free_slots(staff_days, schedules, appointments, ["staff_id", "appointment_date"], step)
    return out.select("staff_id", F.col("appointment_date").alias("date"), "start_time", "end_time")


def calendar_events(appointments: DataFrame, customers: DataFrame, staff: DataFrame, services: DataFrame) -> DataFrame:
    """Calendar entries for appointments that are not cancelled.

    The title is "customer - service" with 'Unknown' and 'Service' standing
    in for a missing or empty name; start and end are local timestamps.
    """
    base = appointments.filter(F.col("status").isNotNull() & (F.col("status") != "cancelled")).select(
        "id", "customer_id", "staff_id", "service_id", "appointment_date", "start_time", "end_time", "status"
    )
    visits = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    # Partitioned by visit: the de-duplication and the join to the visits
    # share one shuffle. Appointments without a visit (a NULL key would all
    # hash to one partition) skip both.
    with_visit = (
        base.filter(F.col("customer_id").isNotNull())
        .repartition("customer_id")
        .distinct()
        .join(visits, "customer_id", "left")
    )
    without_visit = (
        base.filter(F.col("customer_id").isNull()).distinct().withColumn("customer_name", F.lit(None).cast("string"))
    )
    j = (
        with_visit.unionByName(without_visit)
        .join(staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name")), "staff_id", "left")
        .join(services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name")), "service_id", "left")
    )

    def named(c: str, fallback: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(fallback)).otherwise(F.col(c))

    return j.select(
        "id",
        F.concat(named("customer_name", "Unknown"), F.lit(" - "), named("service_name", "Service")).alias("title"),
        at_time_of_day("appointment_date", "start_time").alias("start_at"),
        at_time_of_day("appointment_date", "end_time").alias("end_at"),
        "status",
        "customer_name",
        "staff_name",
        "service_name",
    )


def _reasons(*checks: Column) -> Column:
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def book_slots(entries: DataFrame, user: str, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Scheduled appointments from calendar selections (start_at, end_at).

    Customer, employee and service are required. Returns (appointments,
    rejected entries with reasons).
    """
    e = entries.distinct().withColumn(
        "reasons",
        _reasons(
            F.when(F.col("customer_id").isNull(), F.lit("customer_id is required")),
            F.when(F.col("staff_id").isNull(), F.lit("staff_id is required")),
            F.when(F.col("service_id").isNull(), F.lit("service_id is required")),
        ),
    )
    ok = e.filter(F.size("reasons") == 0)
    booked = ok.select(
        "entry_id",
        "customer_id",
        "staff_id",
        "service_id",
        F.to_date("start_at").alias("appointment_date"),
        seconds_of_timestamp("start_at").alias("start_time"),
        seconds_of_timestamp("end_at").alias("end_time"),
        F.lit("scheduled").alias("status"),
        F.lit(None).cast("decimal(10,2)").alias("total_price"),
        F.lit(user).alias("created_by"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return booked, e.filter(F.size("reasons") > 0).select("entry_id", "reasons")


def quick_book(entries: DataFrame, services: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scheduled appointments whose end time and price come from an active service.

    Entries carry (entry_id, staff_id, service_id, appointment_date,
    start_time, submitted_on). Starts must lie within the form's hours and the
    date must not precede the submission day. The end wraps past midnight.
    """
    s = services.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("service_id"), "duration_minutes", "price", F.lit(True).alias("_active")
    )
    e = entries.distinct().join(s, "service_id", "left")
    e = e.withColumn(
        "reasons",
        _reasons(
            F.when(F.col("_active").isNull(), F.lit("service is not an active service")),
            F.when(F.col("staff_id").isNull(), F.lit("staff_id is required")),
            F.when(
                F.col("start_time").isNull()
                | (F.col("start_time") < QUICK_BOOK_FIRST_START)
                | (F.col("start_time") > QUICK_BOOK_LAST_START),
                F.lit("start time outside booking hours"),
            ),
            F.when(
                F.col("appointment_date").isNull() | (F.col("appointment_date") < F.col("submitted_on")),
                F.lit("date is in the past"),
            ),
        ),
    )
    ok = e.filter(F.size("reasons") == 0)
    booked = ok.select(
        "entry_id",
        "staff_id",
        "service_id",
        "appointment_date",
        F.col("start_time").cast("int"),
        F.pmod(F.col("start_time") + F.col("duration_minutes") * 60, F.lit(86400)).cast("int").alias("end_time"),
        F.lit("scheduled").alias("status"),
        F.col("price").cast("decimal(10,2)").alias("total_price"),
    )
    return booked, e.filter(F.size("reasons") > 0).select("entry_id", "reasons")


def expand_schedules(staff: DataFrame, days=(1, 2, 3, 4, 5, 6), start: int = 9 * 3600, end: int = 19 * 3600) -> DataFrame:
    """Default weekly shifts for every active employee."""
    return staff.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        F.col("id").alias("staff_id"),
        F.explode(F.array(*[F.lit(d).cast("int") for d in days])).alias("day_of_week"),
        F.lit(start).cast("int").alias("start_time"),
        F.lit(end).cast("int").alias("end_time"),
        F.lit(True).alias("is_available"),
    )


def assign_skills(staff: DataFrame, services: DataFrame) -> DataFrame:
    """Every active employee paired with every active service.

    The result is by definition the product of two catalogue tables; the
    service side is broadcast when its size check passes.
    """
    st = staff.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(F.col("id").alias("staff_id"))
    sv = services.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(F.col("id").alias("service_id"))
    return st.crossJoin(sv).select("staff_id", "service_id", F.lit(False).alias("is_expert"))


def mark_experts(skills: DataFrame, staff: DataFrame, services: DataFrame, categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Flag skills whose employee name and service category name match a rule.

    Rules are (staff_name, category_name); names match exactly, so every
    namesake is marked.
    """
    named = (
        skills.join(staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name")), "staff_id", "left")
        .join(services.select(F.col("id").alias("service_id"), "category_id"), "service_id", "left")
        .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left")
    )
    r = rules.select("staff_name", "category_name").distinct().withColumn("_hit", F.lit(True))
    j = named.join(r, ["staff_name", "category_name"], "left")
    return j.select(
        "staff_id",
        "service_id",
        (F.coalesce(F.col("is_expert"), F.lit(False)) | F.col("_hit").isNotNull()).alias("is_expert"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect): one correlated NOT EXISTS per probe or slot.

_LIVE = f"""
live AS (
  SELECT DISTINCT id, staff_id, appointment_date, {tod('start_time')} AS s, {tod('end_time')} AS e
  FROM appointments
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'no_show') AND staff_id IS NOT NULL)"""


def _overlaps(ps: str, pe: str) -> str:
    return f"((b.s <= {ps} AND b.e > {ps}) OR (b.s < {pe} AND b.e >= {pe}) OR (b.s >= {ps} AND b.e <= {pe}))"


CHECK_AVAILABILITY_SQL = f"""
WITH {_LIVE},
r AS (SELECT DISTINCT id, staff_id, service_id, preferred_date, {tod('preferred_time')} AS ps FROM online_booking_requests),
p AS (SELECT r.id, r.staff_id, r.preferred_date, r.ps, r.ps + 60 * s.duration_minutes AS pe
      FROM r JOIN services s ON s.id = r.service_id)
SELECT p.id AS request_id, p.staff_id, p.preferred_date, CAST(p.ps AS INTEGER) AS start_time,
       CAST(p.pe AS INTEGER) AS end_time,
       NOT EXISTS (SELECT 1 FROM live b WHERE b.staff_id = p.staff_id AND b.appointment_date = p.preferred_date
                   AND {_overlaps('p.ps', 'p.pe')}) AS is_available
FROM p
"""

DOUBLE_BOOKINGS_SQL = f"""
WITH {_LIVE}
SELECT a.id AS appointment_id, a.staff_id, a.appointment_date, CAST(count(DISTINCT b.id) AS BIGINT) AS conflict_count
FROM live a JOIN live b ON b.staff_id = a.staff_id AND b.appointment_date = a.appointment_date AND b.id <> a.id
     AND {_overlaps('a.s', 'a.e')}
GROUP BY 1, 2, 3
"""

_SHIFTS = f"""
sh AS (SELECT staff_id, day_of_week, {tod('start_time')} AS ss, {tod('end_time')} AS se FROM staff_schedules
       WHERE is_available)"""

AVAILABLE_SLOTS_SQL = f"""
WITH {_LIVE}, {_SHIFTS},
r AS (SELECT DISTINCT r.id, r.staff_id, r.preferred_date, 60 * s.duration_minutes AS d
      FROM online_booking_requests r JOIN services s ON s.id = r.service_id
      WHERE r.staff_id IS NOT NULL AND s.duration_minutes > 0),
c AS (SELECT r.id, r.staff_id, r.preferred_date, r.d, sh.ss, sh.se
      FROM r JOIN sh ON sh.staff_id = r.staff_id AND sh.day_of_week = dayofweek(r.preferred_date)
      WHERE sh.ss + r.d <= sh.se),
slots AS (SELECT id, staff_id, preferred_date, d, unnest(generate_series(ss, se - d, 900)) AS ps FROM c)
SELECT id AS request_id, CAST(ps AS INTEGER) AS start_time, CAST(ps + d AS INTEGER) AS end_time
FROM slots x
WHERE NOT EXISTS (SELECT 1 FROM live b WHERE b.staff_id = x.staff_id AND b.appointment_date = x.preferred_date
                  AND {_overlaps('x.ps', 'x.ps + x.d')})
"""

FREE_SLOTS_ALL_STAFF_SQL = f"""
WITH {_LIVE}, {_SHIFTS},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date),
c AS (SELECT sh.staff_id, days.date, sh.ss, sh.se FROM days JOIN sh ON sh.day_of_week = dayofweek(days.date)
      WHERE sh.ss + 1800 <= sh.se),
slots AS (SELECT staff_id, date, unnest(generate_series(ss, se - 1800, 900)) AS ps FROM c)
SELECT staff_id, date, CAST(ps AS INTEGER) AS start_time, CAST(ps + 1800 AS INTEGER) AS end_time
FROM slots x
WHERE NOT EXISTS (SELECT 1 FROM live b WHERE b.staff_id = x.staff_id AND b.appointment_date = x.date
                  AND {_overlaps('x.ps', 'x.ps + 1800')})
"""

CALENDAR_EVENTS_SQL = f"""
WITH a AS (SELECT DISTINCT id, customer_id, staff_id, service_id, appointment_date, status,
                  {tod('start_time')} AS s, {tod('end_time')} AS e
           FROM appointments WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT a.id,
       (CASE WHEN c.name IS NULL OR c.name = '' THEN 'Unknown' ELSE c.name END) || ' - ' ||
       (CASE WHEN v.name IS NULL OR v.name = '' THEN 'Service' ELSE v.name END) AS title,
       CAST(a.appointment_date AS TIMESTAMP) + to_seconds(a.s) AS start_at,
       CAST(a.appointment_date AS TIMESTAMP) + to_seconds(a.e) AS end_at,
       a.status, c.name AS customer_name, st.name AS staff_name, v.name AS service_name
FROM a LEFT JOIN customers c ON c.id = a.customer_id LEFT JOIN staff st ON st.id = a.staff_id
     LEFT JOIN services v ON v.id = a.service_id
"""

EXPAND_SCHEDULES_SQL = """
SELECT s.id AS staff_id, d.day_of_week, 32400 AS start_time, 68400 AS end_time, true AS is_available
FROM staff s CROSS JOIN (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS day_of_week) d WHERE s.is_active
"""

ASSIGN_SKILLS_SQL = """
SELECT st.id AS staff_id, sv.id AS service_id, false AS is_expert
FROM staff st CROSS JOIN services sv WHERE st.is_active AND sv.is_active
"""


def shift_utilisation(schedules: DataFrame, appointments: DataFrame, start, end) -> DataFrame:
    """Per employee and week (Monday): scheduled shift hours, booked hours and their ratio.

    Scheduled time is the available shift of each day's weekday for every day
    of [start, end]; booked time is the length of live appointments of those
    days (an empty or inverted one counts 0). Both sides are summed per
    staff-day first, on the staff-day partitioning of the live appointments.
    """
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    shifts = schedules.filter(F.coalesce(F.col("is_available"), F.lit(False))).select(
        "staff_id",
        F.col("day_of_week").alias("_dow"),
        F.greatest(F.col("end_time") - F.col("start_time"), F.lit(0)).alias("shift_s"),
    )
    days = (
        schedules.select("staff_id")
        .distinct()
        .select("staff_id", F.explode(F.sequence(F.lit(s), F.lit(e))).alias("appointment_date"))
        .withColumn("_dow", weekday_sunday0("appointment_date"))
    )
    planned = days.join(shifts, ["staff_id", "_dow"], "inner").groupBy("staff_id", "appointment_date").agg(
        F.sum("shift_s").alias("shift_s")
    )
    booked = (
        blocking_appointments(appointments)
        .filter(F.col("appointment_date").between(F.lit(s), F.lit(e)))
        .groupBy("staff_id", "appointment_date")
        .agg(F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("booked_s"))
    )
    per_day = planned.join(booked, ["staff_id", "appointment_date"], "full")
    week = F.to_date(F.date_trunc("week", F.col("appointment_date").cast("timestamp")))
    per_week = per_day.groupBy("staff_id", week.alias("week")).agg(
        F.coalesce(F.sum("shift_s"), F.lit(0)).alias("shift_s"),
        F.coalesce(F.sum("booked_s"), F.lit(0)).alias("booked_s"),
    )
    return per_week.select(
        "staff_id",
        "week",
        F.round(F.col("shift_s") / F.lit(3600.0), 4).alias("scheduled_hours"),
        F.round(F.col("booked_s") / F.lit(3600.0), 4).alias("booked_hours"),
        F.round(
            F.col("booked_s").cast("decimal(20,0)") * F.lit(100) / nonzero(F.col("shift_s")).cast("decimal(20,0)"), 2
        ).cast("decimal(20,2)").alias("utilisation_pct"),
    )


SHIFT_UTILISATION_SQL = f"""
WITH {_LIVE}, {_SHIFTS},
days AS (SELECT DISTINCT s.staff_id, CAST(d AS DATE) AS date FROM staff_schedules s,
         unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY)) t(d)),
planned AS (SELECT days.staff_id, days.date, sum(greatest(sh.se - sh.ss, 0)) AS shift_s
            FROM days JOIN sh ON sh.staff_id = days.staff_id AND sh.day_of_week = dayofweek(days.date) GROUP BY 1, 2),
booked AS (SELECT staff_id, appointment_date AS date, sum(greatest(e - s, 0)) AS booked_s FROM live
           WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30' GROUP BY 1, 2),
per_day AS (SELECT coalesce(p.staff_id, b.staff_id) AS staff_id, coalesce(p.date, b.date) AS date,
                   coalesce(p.shift_s, 0) AS shift_s, coalesce(b.booked_s, 0) AS booked_s
            FROM planned p FULL JOIN booked b ON b.staff_id = p.staff_id AND b.date = p.date),
w AS (SELECT staff_id, CAST(date_trunc('week', date) AS DATE) AS week, sum(shift_s) AS shift_s, sum(booked_s) AS booked_s
      FROM per_day GROUP BY 1, 2)
SELECT staff_id, week, round(shift_s / 3600.0, 4) AS scheduled_hours, round(booked_s / 3600.0, 4) AS booked_hours,
       CASE WHEN shift_s > 0 THEN {pct('booked_s', 'shift_s')} END AS utilisation_pct
FROM w
"""
