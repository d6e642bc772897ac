"""How many appointments to expect in each hour of the days ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.functions.timeofday import weekday_sunday0

#: Weeks that tell how busy the business is now.
LEVEL_WEEKS = 8
#: Weeks that tell how a week's bookings spread over its days and hours.
PROFILE_WEEKS = 52


def forecast_bookings(appointments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected starts per date and hour from ``first`` to ``last``, learned from appointments before ``first``.

    The weekly number of the last weeks is spread by each weekday's and each
    hour's share of the last year. Two separate shares need far fewer
    appointments than one for every hour of the week, so quiet hours are not
    guessed from a handful of bookings. Without earlier appointments all is 0.
    """
    since = lambda weeks: F.col("appointment_date") >= F.lit(first - dt.timedelta(weeks=weeks))
    past = appointments.where(F.col("appointment_date") < F.lit(first)).where(since(max(LEVEL_WEEKS, PROFILE_WEEKS)))
    starts = past.select("id", "appointment_date", "start_time").distinct()
    # At most 7 x 24 rows from here on.
    counts = starts.groupBy(weekday_sunday0("appointment_date").alias("weekday"), F.floor(F.col("start_time") / 3600).cast("int").alias("hour")).agg(
        F.count_if(since(LEVEL_WEEKS)).alias("recent"), F.count_if(since(PROFILE_WEEKS)).alias("n")
    )
    totals = counts.agg((F.sum("recent") / LEVEL_WEEKS).alias("weekly"), F.sum("n").alias("all"))
    days = counts.groupBy("weekday").agg(F.sum("n").alias("on_day"))
    hours = counts.where("hour is not null").groupBy("hour").agg(F.sum("n").alias("in_hour"))
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    grid = appointments.sparkSession.range(1).select(dates).select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    expected = F.col("weekly") * F.col("on_day") / F.col("all") * F.col("in_hour") / F.col("all")
    return (
        grid.withColumn("weekday", weekday_sunday0("date"))
        .join(days, "weekday", "left")
        .join(hours, "hour", "left")
        .join(F.broadcast(totals))
        .select("date", "hour", F.coalesce(expected, F.lit(0)).cast("double").alias("expected"))
    )
