"""Named queries over a folder of Parquet tables.

Each function takes a session and a folder holding ``trip_lines.parquet``,
``jobs.parquet`` and ``legs.parquet`` and returns a DataFrame; nothing is
collected. Reports with a date window use :data:`DEFAULT_AS_OF` unless another
reference date is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork import schemas as S
from legwork.operators import audits, fleet, flatten, places, reports, resubmissions, segments as seg, validate as V
from legwork.session import checkpoint_dir, configure
from legwork.sources.landing import scan_lines as _scan

# Reference date of the dated reports: the eve of the landing period, so the
# windows end with the last days of stored trips.
DEFAULT_AS_OF = dt.date(2024, 3, 31)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = {"jobs": S.JOBS_SCHEMA, "legs": S.LEGS_SCHEMA}.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The scanned lines. A table stored in fewer pieces than there are cores is dealt to all of them for parsing."""
    configure(spark)
    lines = table(spark, folder, "trip_lines")
    cores = spark.sparkContext.defaultParallelism
    return _scan(lines, cores if lines.rdd.getNumPartitions() < cores else None)


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "jobs"), table(spark, folder, "legs")


# Landing lines and validation -------------------------------------------------


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def validate_syntax(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_syntax(_lines(spark, folder))


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_schema(_lines(spark, folder), V.LENIENT)


def validate_schema_strict(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_schema(_lines(spark, folder), V.STRICT)


def validate_legs(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_legs(_lines(spark, folder))


def validate_timings(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_timings(_lines(spark, folder), V.LENIENT)


def validate_timings_strict(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_timings(_lines(spark, folder), V.STRICT)


def validate_loading(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_loading(_lines(spark, folder))


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    return V.classify(_lines(spark, folder), V.LENIENT)


def classify_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    return V.classify(_lines(spark, folder), V.STRICT)


def split_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(spark, folder).filter("accepted").select("source_file", "raw")


def split_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(spark, folder).filter(~F.col("accepted")).select("source_file", "raw", "error_type")


def lenient_only_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return V.lenient_only_accepted(_lines(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rejection_summary(classify_lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_lines(_lines(spark, folder))


def _accepted_with_ids(spark: SparkSession, folder: str, rules: str = V.LENIENT) -> DataFrame:
    return V.classify_with_trip(_lines(spark, folder), rules).filter("accepted").select("job_id", "source_file", "raw")


def resubmitted_jobs(spark: SparkSession, folder: str) -> DataFrame:
    jobs, _ = _stored(spark, folder)
    return audits.resubmitted_jobs(_accepted_with_ids(spark, folder), jobs)


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stop by stop, what each version of a resent trip would have changed."""
    return resubmissions.resubmission_changes(_accepted_with_ids(spark, folder), table(spark, folder, "legs"))


# Dedup, flattening and the rows a load appends ---------------------------------


def dedup_batch_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.dedup_winners(_accepted_with_ids(spark, folder))


def flatten_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_jobs(dedup_batch_jobs(spark, folder))


def flatten_legs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_legs(dedup_batch_jobs(spark, folder))


def new_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a batch over all scanned lines would append to the stored ``jobs``."""
    jobs, _ = _stored(spark, folder)
    return flatten.flatten_jobs(flatten.unseen(dedup_batch_jobs(spark, folder), jobs))


def new_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a batch over all scanned lines would append to the stored ``legs``."""
    _, legs = _stored(spark, folder)
    return flatten.flatten_legs(flatten.unseen(dedup_batch_jobs(spark, folder), legs))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a new table in the shared checkpoint folder, and read from there."""
    path = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def nest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The table of trips that hold the list of their stops, from which dwell and speed reports need no join."""
    return _written(seg.nested_trips(*_stored(spark, folder)), "trips")


def find_places(spark: SparkSession, folder: str) -> DataFrame:
    """The places where vehicles stop, with their visits, drivers and mean time there."""
    visits = table(spark, folder, "site_visits")
    return places.place_summary(visits, _written(places.visit_places(visits), "visit-places"))


def fast_segment_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each segment above 80 km/h was driven, comes from swapped coordinates or is broken."""
    return seg.fast_segment_causes(*_stored(spark, folder))


# Stored-table reports -----------------------------------------------------------


def stop_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return seg.stop_dwell(*_stored(spark, folder))


def segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segments(*_stored(spark, folder))


def segment_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_endpoints(*_stored(spark, folder))


def segment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_speeds(*_stored(spark, folder))


def total_travel_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_travel_hours(*_stored(spark, folder))


def fleet_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_avg_speed(*_stored(spark, folder))


def fleet_speed_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_speed(*_stored(spark, folder), per="day")


def fleet_speed_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_speed(*_stored(spark, folder), per="hour")


def fleet_speed_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mean segment speed by hour of the day of departure, over all stored days."""
    return reports.fleet_speed(*_stored(spark, folder), per="hour_of_day")


def peak_hours_7d(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.peak_hours(table(spark, folder, "legs"), days=7, as_of=as_of)


def peak_hours_30d(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.peak_hours(table(spark, folder, "legs"), days=30, as_of=as_of)


def peak_hour_of_day(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.peak_hour_of_day(table(spark, folder, "legs"), days=7, as_of=as_of)


def jobs_per_day_7d(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.jobs_per_day(table(spark, folder, "jobs"), days=7, as_of=as_of)


def jobs_per_day_30d(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.jobs_per_day(table(spark, folder, "jobs"), days=30, as_of=as_of)


def dwell_best(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_dwell(*_stored(spark, folder), best=True)


def dwell_worst(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_dwell(*_stored(spark, folder), best=False)


def speed_best(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_speed(*_stored(spark, folder), best=True)


def speed_worst(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_speed(*_stored(spark, folder), best=False)


def dwell_daily_best(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_driver_dwell(*_stored(spark, folder), best=True)


def dwell_daily_worst(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_driver_dwell(*_stored(spark, folder), best=False)


def speed_daily_best(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_driver_speed(*_stored(spark, folder), best=True)


def speed_daily_worst(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_driver_speed(*_stored(spark, folder), best=False)


def dwell_median(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dwell_median(*_stored(spark, folder))


def speed_median(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_median(*_stored(spark, folder))


def dwell_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dwell_median(*_stored(spark, folder), approximate=True)


def speed_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speed_median(*_stored(spark, folder), approximate=True)


def speeding_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speeding_segments(*_stored(spark, folder))


def speeding_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.speeding_drivers(*_stored(spark, folder))


def speeding_segments_kmh(spark: SparkSession, folder: str) -> DataFrame:
    return seg.speeding_segments_kmh(*_stored(spark, folder))


def driver_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, stops, driving hours and mean dwell per driver and trip start date."""
    return reports.driver_daily_activity(*_stored(spark, folder))


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_scorecard(*_stored(spark, folder))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and drivers on the road in each dated hour, to plan fleet capacity."""
    return fleet.trips_under_way(table(spark, folder, "jobs"))


def driver_work_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods of each driver on a trip, to review working time and double bookings."""
    return fleet.driver_work_periods(table(spark, folder, "jobs"))


def route_times(spark: SparkSession, folder: str) -> DataFrame:
    """Usual duration of a trip between each pair of start and end points."""
    return fleet.route_times(*_stored(spark, folder))


def negative_durations(spark: SparkSession, folder: str) -> DataFrame:
    return seg.negative_durations(*_stored(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.constraint_violations(*_stored(spark, folder))


def dangling_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dangling_rows(*_stored(spark, folder))


def loading_flagged_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return audits.loading_flagged_jobs(*_stored(spark, folder))
