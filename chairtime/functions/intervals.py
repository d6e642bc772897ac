"""Appointment overlap rules.

An appointment ``[s, e]`` blocks a probe ``[ps, pe]`` when it covers the
probe's start, covers its end, or lies inside it. For positive lengths this is
half-open overlap (back-to-back is free); the three arms are kept because
nothing forces an end after its start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that never hold a chair.
NON_BLOCKING_STATUSES = ["cancelled", "no_show"]


def blocks(s: Column, e: Column, ps: Column, pe: Column) -> Column:
    return ((s <= ps) & (e > ps)) | ((s < pe) & (e >= pe)) | ((s >= ps) & (e <= pe))


def is_blocking_status(status: Column) -> Column:
    """Live appointments: a status that is set and not cancelled or no-show."""
    return status.isNotNull() & ~status.isin(*NON_BLOCKING_STATUSES)


def busy_intervals(appointments):
    """Distinct (staff_id, appointment_date, s, e) of live appointments, partitioned by staff-day.

    Enough to tell whether a slot is free, and bounded per staff-day however
    many appointments share a time.
    """
    live = appointments.filter(is_blocking_status(F.col("status")) & F.col("staff_id").isNotNull())
    times = live.select("staff_id", "appointment_date", F.col("start_time").alias("s"), F.col("end_time").alias("e"))
    return times.repartition("staff_id", "appointment_date").distinct()


def blocking_appointments(appointments):
    """Distinct live appointments as (staff_id, appointment_date, id, s, e).

    Hash-partitioned by (staff_id, appointment_date): the de-duplication,
    the interval joins on those keys and per-appointment counts then share
    one shuffle, and a staff-day is a naturally bounded key.
    """
    return (
        appointments.filter(is_blocking_status(F.col("status")) & F.col("staff_id").isNotNull())
        .select(
            "id",
            "staff_id",
            "appointment_date",
            F.col("start_time").alias("s"),
            F.col("end_time").alias("e"),
        )
        .repartition("staff_id", "appointment_date")
        .distinct()
    )
