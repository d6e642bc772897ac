"""Booking requests that were sent more than once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions.sqltext import tod
from chairtime.functions.timeofday import tod_seconds

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Pending requests that ask for what an earlier or confirmed one asks for: request_id and original_id.

    ``requests`` hold the preferred time as text. The same person, service, date
    and time make the same wish, NULLs included. The original is the first
    confirmed request, or else the first pending one. It comes from an aggregate,
    so a wish that was sent very often never fills one task.
    """
    spelled = lambda c: F.translate(F.trim(c), CAPITALS, CAPITALS.lower())
    seconds = tod_seconds("preferred_time")
    wish = {
        "who": spelled(F.col("customer_name")),
        "email": spelled(F.col("customer_email")),
        "service": F.col("service_id"),
        "date": F.col("preferred_date"),
        "time": seconds,
        "other_time": F.when(seconds.isNull(), F.col("preferred_time")),
    }
    live = requests.where("status in ('pending', 'confirmed')").select("id", "status", "created_at", *(c.alias(n) for n, c in wish.items())).distinct()
    rank = F.struct((F.col("status") != "confirmed").alias("later"), F.col("created_at").isNull().alias("undated"), "created_at", "id")
    originals = live.groupBy(*wish).agg(F.min(rank)["id"].alias("original_id"), F.count("*").alias("sent")).where("sent > 1")
    same = None
    for name in wish:
        equal = F.col(f"r.{name}").eqNullSafe(F.col(f"o.{name}"))
        same = equal if same is None else same & equal
    pending = live.where("status = 'pending'")
    return pending.alias("r").join(originals.alias("o"), same).where("id <> original_id").select(F.col("id").alias("request_id"), "original_id")


def without_repeats(requests: DataFrame, repeats: DataFrame, now: dt.datetime) -> DataFrame:
    """``requests``, each once, with repeats cancelled and stamped."""
    found = repeats.select(F.col("request_id").alias("id"), F.lit(True).alias("is_repeat"))
    joined = requests.dropDuplicates(["id"]).join(found, "id", "left")
    changed = {"status": F.lit("cancelled"), "updated_at": F.lit(now).cast("timestamp")}
    return joined.withColumns({c: F.when(F.col("is_repeat"), v).otherwise(F.col(c)) for c, v in changed.items()}).drop("is_repeat")


REPEATED_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT id, status, created_at, translate(trim(customer_name, ' '), '{CAPITALS}', '{CAPITALS.lower()}') AS who,
                  translate(trim(customer_email, ' '), '{CAPITALS}', '{CAPITALS.lower()}') AS email, service_id, preferred_date,
                  coalesce(CAST({tod('preferred_time')} AS VARCHAR), 'text ' || preferred_time) AS wanted
           FROM online_booking_requests WHERE status IN ('pending', 'confirmed')),
o AS (SELECT *, first_value(id) OVER (PARTITION BY who, email, service_id, preferred_date, wanted
                                      ORDER BY (status = 'confirmed') DESC, created_at NULLS LAST, id) AS original_id FROM r)
SELECT id AS request_id, original_id FROM o WHERE status = 'pending' AND id <> original_id
"""
