"""When customers ask to come, against when the business is open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.functions.sqltext import tod
from chairtime.functions.timeofday import weekday_sunday0
from chairtime.schema import WEEKDAYS

_CLOCK = r"(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])"
HOURS_PATTERN = rf"^{_CLOCK} - {_CLOCK}\z"


def published_time(hours: Column | str, which: int) -> Column:
    """Opening (0) or closing (1) time of '9:00 AM - 7:00 PM', in seconds since midnight; NULL for other texts."""
    part = lambda n: F.regexp_extract(hours, HOURS_PATTERN, 3 * which + n)
    hour = part(1).try_cast("int") % 12 + F.when(F.upper(part(3)) == "PM", 12).otherwise(0)
    return (3600 * hour + 60 * part(2).try_cast("int")).cast("int")


def hours_against_demand(business_info: DataFrame, requests: DataFrame) -> DataFrame:
    """Per profile and weekday (Sunday 0): its hours, the requests for that weekday and those outside the hours.

    Requests are counted per weekday and time first, so what is joined to the
    profiles does not grow with the requests. On closed days all are outside.
    """
    days = F.array(*(F.struct(F.lit((n + 1) % 7).alias("day_of_week"), F.col(f"opening_hours.{d}").alias("hours")) for n, d in enumerate(WEEKDAYS)))
    hours = business_info.select(F.col("id").alias("business_id"), F.inline(days))
    hours = hours.select(
        "business_id", "day_of_week", published_time("hours", 0).alias("open_time"), published_time("hours", 1).alias("close_time")
    )
    asked = requests.where("preferred_time is not null").select("id", "preferred_date", "preferred_time").distinct()
    demand = asked.groupBy(weekday_sunday0("preferred_date").alias("day_of_week"), "preferred_time").agg(F.count("*").alias("n"))
    inside = F.coalesce((F.col("preferred_time") >= F.col("open_time")) & (F.col("preferred_time") < F.col("close_time")), F.lit(False))
    return (
        hours.join(demand, "day_of_week", "left")
        .groupBy("business_id", "day_of_week", "open_time", "close_time")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("requests"),
            F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("requests_outside"),
        )
    )


HOURS_AGAINST_DEMAND_SQL = f"""
WITH h AS ({" UNION ALL ".join(f"SELECT id, {(n + 1) % 7} AS d, lower(opening_hours.{day}) AS t FROM business_info" for n, day in enumerate(WEEKDAYS))}),
k AS (SELECT id, d, CASE WHEN regexp_full_match(t, '(0?[1-9]|1[0-2]):[0-5][0-9] [ap]m - (0?[1-9]|1[0-2]):[0-5][0-9] [ap]m')
                    THEN t END AS t FROM h),
o AS (SELECT id, d, strptime(split_part(t, ' - ', 1), '%I:%M %p') AS a, strptime(split_part(t, ' - ', 2), '%I:%M %p') AS b FROM k),
s AS (SELECT id, d, CAST(hour(a) * 3600 + minute(a) * 60 AS INTEGER) AS a, CAST(hour(b) * 3600 + minute(b) * 60 AS INTEGER) AS b FROM o),
r AS (SELECT DISTINCT id, dayofweek(preferred_date) AS d, {tod('preferred_time')} AS p FROM online_booking_requests)
SELECT s.id AS business_id, s.d AS day_of_week, s.a AS open_time, s.b AS close_time, count(r.id) AS requests,
       count(r.id) FILTER (WHERE s.a IS NULL OR r.p < s.a OR r.p >= s.b) AS requests_outside
FROM s LEFT JOIN r ON r.d = s.d AND r.p IS NOT NULL GROUP BY 1, 2, 3, 4
"""
