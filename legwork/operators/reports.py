"""Reports over the stored ``jobs`` and ``legs`` tables.

Every report is a function from DataFrames to a DataFrame. Date windows filter
on the bare timestamp column (``ts >= midnight cutoff``) so the predicate
reaches the Parquet scan; per-driver statistics use two-phase aggregation, so a
driver with a large share of the rows is combined map-side first; top-k lists
use ``orderBy().limit()`` or a ranked window that Spark limits per partition.
Ties are broken by the grouping key, ascending. The reports on dwell and speed also take a table of trips
with their stops nested, with None in place of ``legs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.times import day_start, hour_start
from legwork.operators import medians
from legwork.operators.segments import (
    segment_speeds,
    speeding_segments_kmh,
    stop_dwell,
)

TOP_HOURS = 5
TOP_DRIVERS = 10
# Speed threshold of the planar speeding report, in coordinate units per hour.
SPEED_THRESHOLD = 0.00001


def _as_date(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def since(df: DataFrame, col: str, days: int, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows whose timestamp is at or after midnight of ``as_of - days``; no upper bound."""
    cutoff = F.date_sub(_as_date(as_of), days).cast("timestamp_ntz")
    return df.filter(F.col(col) >= cutoff)


def peak_hours(legs: DataFrame, days: int = 7, as_of=None, k: int = TOP_HOURS) -> DataFrame:
    """The k dated arrival hours with the most stops: ``num_legs, hour, sdate``."""
    kept = since(legs.select("arrive_time"), "arrive_time", days, as_of)
    counts = kept.groupBy(hour_start(F.col("arrive_time")).alias("hour")).agg(F.count(F.lit(1)).alias("num_legs"))
    top = counts.orderBy(F.desc("num_legs"), F.asc("hour")).limit(k)
    return top.select("num_legs", "hour", day_start(F.col("hour")).alias("sdate"))


def peak_hour_of_day(legs: DataFrame, days: int = 7, as_of=None, k: int = TOP_HOURS) -> DataFrame:
    """The k hours of the day (0-23) with the most stop arrivals over the window."""
    kept = since(legs.select("arrive_time"), "arrive_time", days, as_of)
    counts = kept.groupBy(F.hour("arrive_time").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("num_legs")
    )
    return counts.orderBy(F.desc("num_legs"), F.asc("hour_of_day")).limit(k)


def jobs_per_day(jobs: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Trips per start day in the window: ``sdate, jobs_per_day``; empty days absent."""
    kept = since(jobs.select("start_time"), "start_time", days, as_of)
    return (
        kept.groupBy(day_start(F.col("start_time")).alias("sdate"))
        .agg(F.count(F.lit(1)).alias("jobs_per_day"))
        .orderBy("sdate")
    )


def _top(df: DataFrame, metric: str, key: str, k: int, highest: bool) -> DataFrame:
    order = F.desc_nulls_last(metric) if highest else F.asc_nulls_last(metric)
    return df.orderBy(order, F.asc(key)).limit(k)


def driver_dwell(jobs: DataFrame, legs: DataFrame, k: int = TOP_DRIVERS, best: bool = True) -> DataFrame:
    """Drivers with the lowest (best) or highest mean dwell: ``driver_id, work_time_s``."""
    per_driver = stop_dwell(jobs, legs).groupBy("driver_id").agg(F.avg("dwell_s").alias("work_time_s"))
    return _top(per_driver, "work_time_s", "driver_id", k, highest=not best)


def driver_speed(jobs: DataFrame, legs: DataFrame, k: int = TOP_DRIVERS, best: bool = True) -> DataFrame:
    """Drivers with the highest (best) or lowest mean segment speed: ``driver_id, speed``."""
    per_driver = segment_speeds(jobs, legs).groupBy("driver_id").agg(F.avg("speed").alias("speed"))
    return _top(per_driver, "speed", "driver_id", k, highest=best)


def _daily_top(per_day: DataFrame, metric: str, k: int, highest: bool) -> DataFrame:
    order = F.desc(metric) if highest else F.asc(metric)
    w = Window.partitionBy("sdate").orderBy(order, F.asc("driver_id"))
    ranked = per_day.withColumn("day_rank", F.row_number().over(w))
    return ranked.filter(F.col("day_rank") <= k).select(
        "sdate", F.col("day_rank").cast("int").alias("day_rank"), "driver_id", metric
    )


def daily_driver_dwell(jobs: DataFrame, legs: DataFrame, k: int = TOP_DRIVERS, best: bool = True) -> DataFrame:
    """Per arrival date, the k drivers with the lowest (best) or highest mean dwell."""
    per_day = (
        stop_dwell(jobs, legs, keep_arrival=True)
        .groupBy(F.to_date("arrive_time").alias("sdate"), "driver_id")
        .agg(F.avg("dwell_s").alias("work_time_s"))
    )
    return _daily_top(per_day, "work_time_s", k, highest=not best)


def daily_driver_speed(jobs: DataFrame, legs: DataFrame, k: int = TOP_DRIVERS, best: bool = True) -> DataFrame:
    """Per departure date, the k drivers with the highest (best) or lowest mean speed."""
    per_day = (
        segment_speeds(jobs, legs, keep_departure=True)
        .filter(F.col("speed").isNotNull())
        .groupBy(F.to_date("depart_time").alias("sdate"), "driver_id")
        .agg(F.avg("speed").alias("speed"))
    )
    return _daily_top(per_day, "speed", k, highest=best)


def speeding_segments(jobs: DataFrame, legs: DataFrame, threshold: float = SPEED_THRESHOLD) -> DataFrame:
    """One row per segment strictly faster than ``threshold``: ``driver_id, speed``."""
    return (
        segment_speeds(jobs, legs)
        .filter(F.col("speed") > F.lit(float(threshold)))
        .select("driver_id", "speed")
    )


def speeding_drivers(jobs: DataFrame, legs: DataFrame, limit_kmh: float = 80.0) -> DataFrame:
    """Drivers with a segment strictly above ``limit_kmh``, with their top speed."""
    return (
        speeding_segments_kmh(jobs, legs, limit_kmh)
        .groupBy("driver_id")
        .agg(F.max("kmh").alias("max_kmh"))
    )


def total_travel_hours(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Sum of whole-minute hours over all segments: ``total_hours``."""
    return segment_speeds(jobs, legs).agg(F.sum("hours").cast("double").alias("total_hours"))


def fleet_avg_speed(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null segment speeds: ``speed``."""
    return segment_speeds(jobs, legs).agg(F.avg("speed").alias("speed"))


def fleet_speed(jobs: DataFrame, legs: DataFrame, per: str = "day") -> DataFrame:
    """Segments and mean speed per departure day (``sdate``), dated hour (``hour``)
    or hour of the day over all days (``hour_of_day``, 0-23)."""
    buckets = {
        "day": F.to_date("depart_time").alias("sdate"),
        "hour": hour_start(F.col("depart_time")).alias("hour"),
        "hour_of_day": F.hour("depart_time").cast("int").alias("hour_of_day"),
    }
    if per not in buckets:
        raise ValueError(f"per must be one of {sorted(buckets)}")
    s = segment_speeds(jobs, legs, keep_departure=True)
    bucket = buckets[per]
    return s.groupBy(bucket).agg(F.count(F.lit(1)).alias("segments"), F.avg("speed").alias("speed"))


def dwell_median(jobs: DataFrame, legs: DataFrame, approximate: bool = False) -> DataFrame:
    """Median dwell per driver with at least one stop: ``driver_id, median_dwell_s``."""
    dwell = stop_dwell(jobs, legs)
    if approximate:
        return medians.approx_median(dwell, "driver_id", "dwell_s", "median_dwell_s")
    return medians.exact_median(dwell, "driver_id", "dwell_s", "median_dwell_s")


def speed_median(jobs: DataFrame, legs: DataFrame, approximate: bool = False) -> DataFrame:
    """Median non-null segment speed per driver with a segment: ``driver_id, median_speed``."""
    speeds = segment_speeds(jobs, legs).select("driver_id", "speed")
    if approximate:
        return medians.approx_median(speeds, "driver_id", "speed", "median_speed")
    # A trip has segments exactly if it has a stop.
    driven = jobs.filter(F.size("stops") > 0) if legs is None else jobs.join(legs.select("job_id"), "job_id", "left_semi")
    drivers = driven.select("driver_id").distinct()
    exact = medians.exact_median(speeds, "driver_id", "speed", "median_speed")
    return drivers.join(exact, "driver_id", "left")


def driver_scorecard(jobs: DataFrame, legs: DataFrame, limit_kmh: float = 80.0) -> DataFrame:
    """One row per driver: trips, stops, mean dwell, mean speed and fast segments."""
    trips = jobs.groupBy("driver_id").agg(F.count(F.lit(1)).alias("job_count"))
    stops = stop_dwell(jobs, legs).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("stop_count"), F.avg("dwell_s").alias("avg_dwell_s")
    )
    driving = segment_speeds(jobs, legs, with_kmh=True).groupBy("driver_id").agg(
        F.avg("speed").alias("avg_speed"), F.count_if(F.col("kmh") > F.lit(float(limit_kmh))).alias("fast_segments")
    )
    card = trips.join(stops, "driver_id", "left").join(driving, "driver_id", "left")
    return card.select(
        "driver_id",
        "job_count",
        F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"),
        "avg_dwell_s",
        "avg_speed",
        F.coalesce("fast_segments", F.lit(0)).cast("bigint").alias("fast_segments"),
    )


def driver_daily_activity(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Per driver and trip start date: trips, stops, whole-minute driving hours and mean dwell.

    Each measure is aggregated at its own grain (trips, stops, segments) and
    keyed by the trip's start date, then the three small per-(driver, date)
    results are joined.
    """
    day = F.to_date("start_time").alias("sdate")
    trips = jobs.groupBy("driver_id", day).agg(F.count(F.lit(1)).alias("trips"))
    stops = (
        stop_dwell(jobs, legs, keep_start=True)
        .groupBy("driver_id", day)
        .agg(F.count(F.lit(1)).alias("stops"), F.avg("dwell_s").alias("avg_dwell_s"))
    )
    driving = (
        segment_speeds(jobs, legs, keep_start=True)
        .groupBy("driver_id", day)
        .agg(F.sum("hours").cast("double").alias("driving_hours"))
    )
    out = trips.join(stops, ["driver_id", "sdate"], "left").join(driving, ["driver_id", "sdate"], "left")
    return out.select(
        "driver_id",
        "sdate",
        "trips",
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        "driving_hours",
        "avg_dwell_s",
    )
