"""Stops and drives derived from the stored ``jobs`` and ``legs`` tables.

A job with n stored stops has n + 1 *segments*: the opening drive from the
job's start point to stop 1 (``end_leg_id`` 1), one drive into each later stop
(``end_leg_id`` = that stop's number) and the closing drive from the last stop
to the job's end point (``end_leg_id`` 999). All segments come from a single
window pass over the stops of each job, partitioned by ``job_id``; a job holds
at most 20 stops, so no window partition grows with the data.

Where trips are stored with their stops in one row (:func:`nested_trips`), the functions here take that table as ``jobs`` and None
as ``legs``. They then need neither a join nor a window, and give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.geo import euclidean, haversine_km
from legwork.functions.times import seconds_between, whole_minute_hours
from legwork.operators.medians import exact_median

CLOSING_LEG = 999
KMH_LIMIT = 80.0


def stops_with_jobs(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Stored stops inner-joined to their job on ``job_id`` (exact text)."""
    j = jobs.select(
        "job_id",
        "driver_id",
        "start_time",
        "start_xcoord",
        "start_ycoord",
        "end_time",
        "end_xcoord",
        "end_ycoord",
    )
    s = legs.select("leg_id", "job_id", "leg", "arrive_time", "leave_time", "type", "xcoord", "ycoord")
    return s.join(j, "job_id", "inner")


STOP = ["leg", "arrive_time", "leave_time", "type", "xcoord", "ycoord"]


def nested_trips(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Each ``jobs`` row with ``stops``, the list of its stored stops in their order; an empty list if it has none."""
    stops = legs.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct(*STOP))).alias("stops"))
    kind = stops.schema["stops"].dataType
    return jobs.join(stops, "job_id", "left").select(*jobs.columns, F.coalesce("stops", F.array().cast(kind)).alias("stops"))


def stop_dwell(jobs: DataFrame, legs: DataFrame | None, keep_arrival: bool = False, keep_start: bool = False) -> DataFrame:
    """Time spent at each stored stop, in seconds, with the trip's driver.

    ``keep_arrival`` adds the stop's ``arrive_time``, ``keep_start`` the trip's ``start_time``.
    """
    if legs is None:
        joined = jobs.select("job_id", "driver_id", "start_time", F.inline("stops"))
        joined = joined.withColumn("leg_id", F.concat("job_id", F.lit("_"), F.col("leg").cast("string")))
    else:
        joined = legs.select("leg_id", "job_id", "leg", "arrive_time", "leave_time").join(
            jobs.select("job_id", "driver_id", "start_time"), "job_id", "inner"
        )
    cols = [
        "leg_id",
        "job_id",
        "driver_id",
        "leg",
        seconds_between(F.col("arrive_time"), F.col("leave_time")).alias("dwell_s"),
    ]
    if keep_arrival:
        cols.append("arrive_time")
    if keep_start:
        cols.append("start_time")
    return joined.select(*cols)


def _segment(end_leg: Column, fx: Column, fy: Column, tx: Column, ty: Column, depart: Column, arrive: Column) -> Column:
    return F.struct(
        end_leg.cast("int").alias("end_leg_id"),
        fx.alias("from_x"),
        fy.alias("from_y"),
        tx.alias("to_x"),
        ty.alias("to_y"),
        depart.alias("depart_time"),
        arrive.alias("arrive_time"),
    )


def _nested_segments() -> Column:
    """The segments of a trip with its ``stops``, as a list."""
    stops = F.col("stops")
    last = F.get(stops, F.size(stops) - 1)
    start = F.struct(F.col("start_time").alias("leave_time"), F.col("start_xcoord").alias("xcoord"), F.col("start_ycoord").alias("ycoord"))
    # What each drive begins at: the trip's start, then the stops.
    origins = F.concat(F.array(start), F.transform(stops, lambda s: F.struct(s["leave_time"], s["xcoord"], s["ycoord"])))

    def into(stop: Column, i: Column) -> Column:
        origin = F.get(origins, i)
        return _segment(
            stop["leg"], origin["xcoord"], origin["ycoord"], stop["xcoord"], stop["ycoord"], origin["leave_time"], stop["arrive_time"]
        )

    closing = _segment(
        F.lit(CLOSING_LEG),
        last["xcoord"],
        last["ycoord"],
        F.col("end_xcoord"),
        F.col("end_ycoord"),
        last["leave_time"],
        F.col("end_time"),
    )
    return F.when(F.size(stops) > 0, F.concat(F.transform(stops, into), F.array(closing)))


def segment_endpoints(jobs: DataFrame, legs: DataFrame | None, keep_start: bool = False) -> DataFrame:
    """Every segment with both end points and its departure and arrival times.

    ``keep_start`` adds the trip's ``start_time``.
    """
    trip = ["job_id", "driver_id", *(["start_time"] if keep_start else [])]
    ends = ["from_x", "from_y", "to_x", "to_y", "depart_time", "arrive_time"]
    if legs is None:
        return jobs.select(*trip, F.inline(_nested_segments())).select("job_id", "end_leg_id", "driver_id", *ends, *trip[2:])
    stops = stops_with_jobs(jobs, legs)
    w = Window.partitionBy("job_id").orderBy("leg")
    stops = stops.select(
        "*",
        F.lag("leg").over(w).isNull().alias("_first"),
        F.lead("leg").over(w).isNull().alias("_last"),
        F.lag("xcoord").over(w).alias("_prev_x"),
        F.lag("ycoord").over(w).alias("_prev_y"),
        F.lag("leave_time").over(w).alias("_prev_leave"),
    )
    first = F.col("_first")
    into_stop = _segment(
        F.col("leg"),
        F.when(first, F.col("start_xcoord")).otherwise(F.col("_prev_x")),
        F.when(first, F.col("start_ycoord")).otherwise(F.col("_prev_y")),
        F.col("xcoord"),
        F.col("ycoord"),
        F.when(first, F.col("start_time")).otherwise(F.col("_prev_leave")),
        F.col("arrive_time"),
    )
    closing = _segment(
        F.lit(CLOSING_LEG),
        F.col("xcoord"),
        F.col("ycoord"),
        F.col("end_xcoord"),
        F.col("end_ycoord"),
        F.col("leave_time"),
        F.col("end_time"),
    )
    segs = F.when(F.col("_last"), F.array(into_stop, closing)).otherwise(F.array(into_stop))
    return stops.select(*trip, F.inline(segs)).select("job_id", "end_leg_id", "driver_id", *ends, *trip[2:])


def segments(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Segments with planar distance and travel time in seconds."""
    e = segment_endpoints(jobs, legs)
    return e.select(
        "job_id",
        "driver_id",
        "end_leg_id",
        euclidean(F.col("from_x"), F.col("from_y"), F.col("to_x"), F.col("to_y")).alias("dist"),
        seconds_between(F.col("depart_time"), F.col("arrive_time")).alias("travel_s"),
    )


def segment_speeds(
    jobs: DataFrame, legs: DataFrame, keep_departure: bool = False, keep_start: bool = False, with_kmh: bool = False
) -> DataFrame:
    """Speed of every segment in coordinate units per hour, seconds dropped.

    ``hours`` counts whole minutes, truncated toward zero, over 60; a drive
    under one minute has 0 hours and a null speed. ``keep_departure`` and ``keep_start`` add the
    ``depart_time`` of the segment and the ``start_time`` of its trip, ``with_kmh`` the great-circle speed, null
    unless ``hours`` is positive.
    """
    e = segment_endpoints(jobs, legs, keep_start)
    hours = whole_minute_hours(F.col("depart_time"), F.col("arrive_time"))
    dist = euclidean(F.col("from_x"), F.col("from_y"), F.col("to_x"), F.col("to_y"))
    cols = [
        "job_id",
        "end_leg_id",
        "driver_id",
        hours.alias("hours"),
        F.try_divide(dist, hours).alias("speed"),
    ]
    if keep_departure:
        cols.append("depart_time")
    if keep_start:
        cols.append("start_time")
    if with_kmh:
        km = haversine_km(F.col("from_x"), F.col("from_y"), F.col("to_x"), F.col("to_y"))
        cols.append(F.when(hours > 0, km / hours).alias("kmh"))
    return e.select(*cols)


def segment_kmh(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Great-circle speed in km/h of every segment with positive whole-minute hours."""
    speeds = segment_speeds(jobs, legs, with_kmh=True)
    return speeds.filter("hours > 0").select("job_id", "end_leg_id", "driver_id", "kmh")


def speeding_segments_kmh(jobs: DataFrame, legs: DataFrame, limit_kmh: float = KMH_LIMIT) -> DataFrame:
    """Segments driven strictly faster than ``limit_kmh``."""
    return segment_kmh(jobs, legs).filter(F.col("kmh") > F.lit(float(limit_kmh)))


def negative_durations(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Stops with negative dwell and segments with negative travel time."""
    dwell = stop_dwell(jobs, legs).filter(F.col("dwell_s") < 0).select(
        F.lit("dwell").alias("kind"), "job_id", "leg", F.col("dwell_s").alias("seconds")
    )
    travel = segments(jobs, legs).filter(F.col("travel_s") < 0).select(
        F.lit("travel").alias("kind"), "job_id", F.col("end_leg_id").alias("leg"), F.col("travel_s").alias("seconds")
    )
    return dwell.unionByName(travel)


# A normal distribution's standard deviation is this many times its median deviation.
NORMAL_DEVIATION = 1.4826


def fast_segment_causes(jobs: DataFrame, legs: DataFrame | None, limit_kmh: float = KMH_LIMIT, deviations: float = 3.0) -> DataFrame:
    """Why each segment above ``limit_kmh`` is fast: ``job_id, end_leg_id, driver_id, kmh, swapped_kmh, cause``.

    A speed is plausible up to the median of all segments plus ``deviations`` robust standard deviations, which a few
    absurd speeds don't move. A fast segment within that is ``real``. Else it is ``swapped`` if exchanging the coordinates of
    one end point gives a plausible speed, the lower of both being ``swapped_kmh``, and ``broken`` if not.
    """
    hours = whole_minute_hours(F.col("depart_time"), F.col("arrive_time"))
    ends = [F.col(c) for c in ("from_x", "from_y", "to_x", "to_y")]
    fx, fy, tx, ty = ends
    moving = segment_endpoints(jobs, legs).withColumn("hours", hours).filter("hours > 0")
    moving = moving.select("job_id", "end_leg_id", "driver_id", *ends, "hours", (haversine_km(*ends) / F.col("hours")).alias("kmh"))

    def median(speed: Column) -> float:
        row = exact_median(moving.select(F.lit("all").alias("fleet"), speed.alias("kmh")), "fleet", "kmh", "kmh").first()
        return row["kmh"] if row else 0.0

    usual = median(F.col("kmh"))
    plausible = usual + deviations * NORMAL_DEVIATION * median(F.abs(F.col("kmh") - usual))
    swapped = F.least(haversine_km(fy, fx, tx, ty), haversine_km(fx, fy, ty, tx)) / F.col("hours")
    fast = moving.filter(F.col("kmh") > float(limit_kmh)).withColumn("swapped_kmh", swapped)
    cause = F.when(F.col("kmh") <= plausible, "real").when(F.col("swapped_kmh") <= plausible, "swapped").otherwise("broken")
    return fast.select("job_id", "end_leg_id", "driver_id", "kmh", "swapped_kmh", cause.alias("cause"))
