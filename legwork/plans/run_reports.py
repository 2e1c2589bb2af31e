"""Run every stored-table report for one reference date and write each one.

Each report is written as Parquet to ``<out>/as_of=<date>/run=<id>/<report>``;
a new run never touches earlier runs' outputs. Returns one row per report
with its output path and row count, read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators import audits, reports
from legwork.operators import segments as seg


def report_set(jobs: DataFrame, legs: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Every report over the stored tables, keyed by name."""
    return {
        "peak_hours_7d": reports.peak_hours(legs, 7, as_of),
        "peak_hours_30d": reports.peak_hours(legs, 30, as_of),
        "peak_hour_of_day": reports.peak_hour_of_day(legs, 7, as_of),
        "jobs_per_day_7d": reports.jobs_per_day(jobs, 7, as_of),
        "jobs_per_day_30d": reports.jobs_per_day(jobs, 30, as_of),
        "total_travel_hours": reports.total_travel_hours(jobs, legs),
        "fleet_avg_speed": reports.fleet_avg_speed(jobs, legs),
        "fleet_speed_daily": reports.fleet_speed(jobs, legs, "day"),
        "fleet_speed_hourly": reports.fleet_speed(jobs, legs, "hour"),
        "fleet_speed_hour_of_day": reports.fleet_speed(jobs, legs, "hour_of_day"),
        "dwell_best": reports.driver_dwell(jobs, legs, best=True),
        "dwell_worst": reports.driver_dwell(jobs, legs, best=False),
        "speed_best": reports.driver_speed(jobs, legs, best=True),
        "speed_worst": reports.driver_speed(jobs, legs, best=False),
        "dwell_daily_best": reports.daily_driver_dwell(jobs, legs, best=True),
        "dwell_daily_worst": reports.daily_driver_dwell(jobs, legs, best=False),
        "speed_daily_best": reports.daily_driver_speed(jobs, legs, best=True),
        "speed_daily_worst": reports.daily_driver_speed(jobs, legs, best=False),
        "dwell_median": reports.dwell_median(jobs, legs),
        "speed_median": reports.speed_median(jobs, legs),
        "dwell_median_approx": reports.dwell_median(jobs, legs, approximate=True),
        "speed_median_approx": reports.speed_median(jobs, legs, approximate=True),
        "speeding_segments": reports.speeding_segments(jobs, legs),
        "speeding_drivers": reports.speeding_drivers(jobs, legs),
        "speeding_segments_kmh": seg.speeding_segments_kmh(jobs, legs),
        "driver_scorecard": reports.driver_scorecard(jobs, legs),
        "driver_daily_activity": reports.driver_daily_activity(jobs, legs),
        "negative_durations": seg.negative_durations(jobs, legs),
        "loading_flagged_jobs": audits.loading_flagged_jobs(jobs, legs),
        "dangling_rows": audits.dangling_rows(jobs, legs),
        "constraint_violations": audits.constraint_violations(jobs, legs),
    }


def run_reports(spark: SparkSession, jobs: DataFrame, legs: DataFrame, out: str, as_of: dt.date) -> DataFrame:
    """Write every report under a new run folder; returns ``report, path, rows``."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    base = f"{out.rstrip('/')}/as_of={as_of.isoformat()}/run={run}"
    written = []
    for name, df in report_set(jobs, legs, as_of).items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
