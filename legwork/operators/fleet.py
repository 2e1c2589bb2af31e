"""Fleet planning from the stored trips: vehicles on the road, working periods and usual trip times.

A trip is under way from its start up to, but not including, its end; trips that end when or before they
start are never under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.times import hour_start, seconds_between
from legwork.operators.medians import exact_median

ROUTE = ["start_xcoord", "start_ycoord", "end_xcoord", "end_ycoord"]


def _under_way(jobs: DataFrame) -> DataFrame:
    """Trips that take time, with ``last_moment``, the last microsecond before their end."""
    trips = jobs.select("driver_id", "start_time", "end_time").filter("end_time > start_time")
    return trips.withColumn("last_moment", F.expr("end_time - interval 1 microsecond"))


def trips_under_way(jobs: DataFrame) -> DataFrame:
    """Trips and distinct drivers on the road in each dated hour: ``hour, trips, drivers``; empty hours absent.

    A trip is first split into years, then into days, then into hours, so that none becomes one long list, however wrong its times are.
    """
    hour = F.expr("interval 1 hour")
    years = _under_way(jobs).select("*", F.explode(F.sequence(F.year("start_time"), F.year("last_moment"))).alias("year"))
    first = F.greatest(F.to_date("start_time"), F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least(F.to_date("last_moment"), F.make_date("year", F.lit(12), F.lit(31)))
    days = years.select("driver_id", "start_time", "last_moment", F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    begin = F.greatest(hour_start(F.col("start_time")), midnight)
    end = F.least(hour_start(F.col("last_moment")), F.timestamp_add("HOUR", F.lit(23), midnight))
    hours = days.select("driver_id", F.explode(F.sequence(begin, end, hour)).alias("hour"))
    per_driver = hours.groupBy("hour", "driver_id").count()
    return per_driver.groupBy("hour").agg(F.sum("count").alias("trips"), F.count(F.lit(1)).alias("drivers"))


def driver_work_periods(jobs: DataFrame) -> DataFrame:
    """Unbroken periods in which a driver is on a trip: ``driver_id, period_start, period_end, trips, max_at_once``.

    Trips that overlap or touch belong to one period. Trips are cut at midnight and joined to periods day by
    day, so that a driver with a large share of all trips is spread over tasks. What is then joined
    across midnights is one row per driver, day and period, which can't overlap.
    """
    days = F.sequence(F.to_date("start_time"), F.to_date("last_moment"))
    parts = _under_way(jobs).select("driver_id", "start_time", "end_time", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    begin = F.struct(
        F.greatest("start_time", midnight).alias("at"),
        F.lit(1).alias("change"),
        (F.col("start_time") >= midnight).cast("int").alias("started"),
    )
    end = F.struct(
        F.least("end_time", F.date_add("day", 1).cast("timestamp_ntz")).alias("at"),
        F.lit(-1).alias("change"),
        F.lit(0).alias("started"),
    )
    changes = parts.select("driver_id", "day", F.inline(F.array(begin, end))).groupBy("driver_id", "day", "at")
    changes = changes.agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    in_day = Window.partitionBy("driver_id", "day").orderBy("at")
    running = changes.withColumn("running", F.sum("change").over(in_day))
    # A period begins where nothing was running before.
    begins = (F.col("running") == F.col("change")).cast("int")
    daily = running.withColumn("n", F.sum(begins).over(in_day)).groupBy("driver_id", "day", "n").agg(
        F.min("at").alias("period_start"),
        F.max("at").alias("period_end"),
        F.sum("started").alias("trips"),
        F.max("running").alias("max_at_once"),
    )
    in_order = Window.partitionBy("driver_id").orderBy("period_start")
    apart = F.coalesce(F.lag("period_end").over(in_order) < F.col("period_start"), F.lit(True)).cast("int")
    joined = daily.withColumn("apart", apart).withColumn("n", F.sum("apart").over(in_order)).groupBy("driver_id", "n")
    return joined.agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.sum("trips").alias("trips"),
        F.max("max_at_once").alias("max_at_once"),
    ).drop("n")


def route_times(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Trips, stops and exact median duration in seconds per pair of start and end points, as stored."""
    route = F.struct(*ROUTE).alias("route")
    stops = legs.groupBy("job_id").agg(F.count(F.lit(1)).alias("stops"))
    totals = jobs.select("job_id", route).join(stops, "job_id", "left").groupBy("route")
    totals = totals.agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("stops"), F.lit(0)).cast("bigint").alias("stops"))
    durations = jobs.select(route, seconds_between(F.col("start_time"), F.col("end_time")).alias("seconds"))
    medians = exact_median(durations, "route", "seconds", "median_s")
    return totals.join(medians, "route", "left").select("route.*", "trips", "stops", "median_s")
