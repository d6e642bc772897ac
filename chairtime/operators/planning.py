"""A schedule for the queue of pending booking requests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chairtime.functions.intervals import blocks, busy_intervals
from chairtime.functions.timeofday import weekday_sunday0

SLOT = ["wanted", "appointment_date", "start_time", "end_time"]


def free_staff(slots: DataFrame, staff: DataFrame, schedules: DataFrame, appointments: DataFrame) -> DataFrame:
    """``candidates`` of every slot that has any: who works then and has no appointment, by id.

    A slot names the employee it is ``wanted`` from; an empty text asks for any active one.
    """
    shifts = schedules.where("is_available").select(
        "staff_id", F.col("day_of_week").alias("weekday"), F.col("start_time").alias("opens"), F.col("end_time").alias("closes")
    )
    active = staff.where("is_active").select(F.col("id").alias("staff_id"))
    slots = slots.withColumn("weekday", weekday_sunday0("appointment_date"))
    named = slots.where("wanted <> ''").withColumn("staff_id", F.col("wanted")).join(shifts, ["staff_id", "weekday"])
    anyone = slots.where("wanted = ''").join(shifts.join(active, "staff_id", "left_semi"), "weekday")
    working = named.unionByName(anyone).where("start_time >= opens and end_time <= closes").select(*SLOT, "staff_id").distinct()
    busy = busy_intervals(appointments)
    clash = (
        (F.col("w.staff_id") == F.col("b.staff_id"))
        & (F.col("w.appointment_date") == F.col("b.appointment_date"))
        & blocks(F.col("b.s"), F.col("b.e"), F.col("w.start_time"), F.col("w.end_time"))
    )
    free = working.alias("w").join(busy.alias("b"), clash, "left_anti")
    return free.groupBy(*SLOT).agg(F.sort_array(F.collect_set("staff_id")).alias("candidates"))


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each request the first candidate who is still free; rows come by date, then in order of the queue."""
    day, taken = None, {}
    for batch in batches:
        ids, chosen = [], []
        for r in batch.to_pylist():
            if r["appointment_date"] != day:
                day, taken = r["appointment_date"], {}
            for person in r["candidates"]:
                times = taken.setdefault(person, [])
                if all(end <= r["start_time"] or start >= r["end_time"] for start, end in times):
                    times.append((r["start_time"], r["end_time"]))
                    ids.append(r["id"])
                    chosen.append(person)
                    break
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(chosen, pa.string())], ["id", "staff_id"])


def plan_requests(
    requests: DataFrame, services: DataFrame, staff: DataFrame, schedules: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Plan pending requests first come, first served, without clashes.

    A request gets the employee it names or, without one, the free employee with
    the smallest id. What can't be planned has ``is_planned`` false.

    Only the last step, who of the free gets whom, depends on order, and only
    within a date. Requests for the same slot compete for the same people and an
    employee takes one of them, so per slot only as many requests as there are
    candidates can succeed: the first ones. All others are left out before
    dates are put in order, which bounds a date's rows however long the queue is.
    """
    columns = ["id", "created_at", "service_id", "staff_id", "preferred_date", "preferred_time"]
    pending = requests.where("status = 'pending'").select(*columns).distinct()
    offered = services.where("is_active and duration_minutes > 0").select(F.col("id").alias("service_id"), "duration_minutes")
    asked = pending.join(offered, "service_id").select(
        "id",
        "created_at",
        F.coalesce("staff_id", F.lit("")).alias("wanted"),
        F.col("preferred_date").alias("appointment_date"),
        F.col("preferred_time").alias("start_time"),
        (F.col("preferred_time") + 60 * F.col("duration_minutes")).cast("int").alias("end_time"),
    )
    queue = [F.col("created_at").asc_nulls_last(), F.col("id")]
    most = max(1, staff.where("is_active").count())
    first = asked.withColumn("place", F.row_number().over(W.partitionBy(*SLOT).orderBy(*queue))).where(F.col("place") <= most)
    free = free_staff(asked.select(*SLOT).distinct(), staff, schedules, appointments)
    ready = first.join(free, SLOT).where(F.col("place") <= F.size("candidates"))
    ready = ready.select("id", "created_at", "appointment_date", "start_time", "end_time", "candidates")
    ordered = ready.repartition("appointment_date").sortWithinPartitions("appointment_date", *queue)
    planned = ordered.mapInArrow(_assign, "id string, staff_id string").withColumn("is_planned", F.lit(True))
    times = asked.select("id", "appointment_date", "start_time", "end_time")
    return (
        pending.select("id")
        .join(planned.join(times, "id"), "id", "left")
        .select(
            F.col("id").alias("request_id"),
            F.coalesce("is_planned", F.lit(False)).alias("is_planned"),
            "staff_id",
            "appointment_date",
            "start_time",
            "end_time",
        )
    )
