"""A calendar without double bookings."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairtime.functions.intervals import is_blocking_status
from chairtime.functions.timeofday import weekday_sunday0

OPEN_STATUSES = ["scheduled", "confirmed"]
#: What a row of a day stands for, in the order in which the rows are needed.
SHIFT, FIXED, OPEN = 0, 1, 2


def _blocks(start: int, end: int, asked_start: int | None, asked_end: int | None) -> bool:
    """The overlap rule of ``chairtime.functions.intervals.blocks`` for one pair."""
    covers_start = asked_start is not None and start <= asked_start < end
    covers_end = asked_end is not None and start < asked_end <= end
    inside = asked_start is not None and asked_end is not None and asked_start <= start and end <= asked_end
    return covers_start or covers_end or inside


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place open appointments one after another; rows come by date, then shifts, fixed appointments and open ones."""
    day, shifts, taken = None, [], defaultdict(set)
    for batch in batches:
        ids, people = [], []
        for r in batch.to_pylist():
            if r["appointment_date"] != day:
                day, shifts, taken = r["appointment_date"], [], defaultdict(set)
            staff, start, end = r["staff_id"], r["s"], r["e"]
            if r["kind"] == SHIFT:
                shifts.append((staff, start, end))
                continue
            if r["kind"] == OPEN:
                free = lambda person: not any(_blocks(*t, start, end) for t in taken[person])
                if not free(staff):
                    timed = start is not None and end is not None
                    fitting = (who for who, opens, closes in shifts if timed and opens <= start and end <= closes and free(who))
                    staff = next(fitting, None)
                ids.append(r["id"])
                people.append(staff)
            if staff is not None and start is not None and end is not None:
                taken[staff].add((start, end))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(people, pa.string())], ["id", "new_staff_id"])


def settle_double_bookings(appointments: DataFrame, staff: DataFrame, schedules: DataFrame) -> DataFrame:
    """Keep, move or give up every open appointment so that none clashes.

    Open appointments are placed in order of creation. One keeps its employee if
    free, or else moves to the free colleague with the smallest id whose shift
    covers it, or else must be rebooked.

    The order matters only within a date. People only fill up, so once one of
    several appointments with the same employee and time must be rebooked, the
    later ones must too. Each that succeeds takes another employee. So only as
    many of them as there are employees take part, and a date's rows stay bounded
    by its employees and times, however many appointments it has.
    """
    live = appointments.where(is_blocking_status(F.col("status")) & F.col("staff_id").isNotNull())
    columns = ["id", "staff_id", "appointment_date", F.col("start_time").alias("s"), F.col("end_time").alias("e"), "created_at"]
    is_open = F.col("status").isin(OPEN_STATUSES)
    asked = live.where(is_open).select(*columns).dropDuplicates(["id"])
    queue = [F.col("created_at").asc_nulls_last(), F.col("id")]
    most = staff.where("is_active").count() + 1
    place = F.row_number().over(Window.partitionBy("appointment_date", "staff_id", "s", "e").orderBy(*queue))
    first = asked.withColumn("place", place).where((F.col("place") <= most) | F.col("s").isNull() | F.col("e").isNull()).drop("place")
    fixed = live.where(~is_open).select("staff_id", "appointment_date", F.col("start_time").alias("s"), F.col("end_time").alias("e")).distinct()
    shifts = schedules.where("is_available").join(staff.where("is_active").select(F.col("id").alias("staff_id")), "staff_id", "left_semi")
    dates = asked.select("appointment_date").distinct().withColumn("day_of_week", weekday_sunday0("appointment_date"))
    shifts = dates.join(shifts, "day_of_week").select("staff_id", "appointment_date", F.col("start_time").alias("s"), F.col("end_time").alias("e"))
    rows = first.withColumn("kind", F.lit(OPEN))
    for kind, others in ((FIXED, fixed), (SHIFT, shifts.distinct())):
        rows = rows.unionByName(others.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    # Shifts come by employee, since the smallest id goes first.
    turn = ["appointment_date", "kind", F.when(F.col("kind") == SHIFT, F.col("staff_id")), *queue]
    ordered = rows.repartition("appointment_date").sortWithinPartitions(*turn)
    settled = ordered.select("id", "staff_id", "appointment_date", "s", "e", "kind").mapInArrow(_settle, "id string, new_staff_id string")
    outcome = (
        F.when(F.col("new_staff_id").isNull(), "rebook").when(F.col("new_staff_id") == F.col("staff_id"), "kept").otherwise("moved")
    )
    return asked.join(settled, "id", "left").select(
        F.col("id").alias("appointment_id"),
        "appointment_date",
        F.col("staff_id").alias("old_staff_id"),
        F.col("new_staff_id").alias("staff_id"),
        outcome.alias("outcome"),
    )


def with_new_staff(appointments: DataFrame, outcomes: DataFrame, now: dt.datetime) -> DataFrame:
    """``appointments``, each once, with their new employees; those to be rebooked have none. Only changed rows are stamped."""
    changed = outcomes.where("outcome <> 'kept'").select(
        F.col("appointment_id").alias("id"), F.col("staff_id").alias("new_staff_id"), F.lit(True).alias("is_changed")
    )
    joined = appointments.dropDuplicates(["id"]).join(changed, "id", "left")
    new = {"staff_id": F.col("new_staff_id"), "updated_at": F.lit(now).cast("timestamp")}
    return joined.withColumns({c: F.when(F.col("is_changed"), v).otherwise(F.col(c)) for c, v in new.items()}).drop("new_staff_id", "is_changed")
