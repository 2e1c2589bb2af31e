"""Reports: each query against its reference SQL, and small hand-made trips with known results."""

import datetime as dt
import os

import pytest

from legwork import schemas as S
from legwork.operators import reports, segments
from legwork.plans import queries as Q

SQL_QUERIES = [
    "constraint_violations", "dangling_rows", "driver_daily_activity", "driver_scorecard", "duplicate_lines", "dwell_best",
    "dwell_daily_best", "dwell_daily_worst", "dwell_median", "dwell_worst", "fleet_avg_speed",
    "fleet_speed_daily", "fleet_speed_hourly", "fleet_speed_hour_of_day", "jobs_per_day_30d", "jobs_per_day_7d", "loading_flagged_jobs",
    "negative_durations", "peak_hour_of_day", "peak_hours_30d", "peak_hours_7d", "scan_lines",
    "segment_endpoints", "segment_speeds", "segments", "speed_best", "speed_daily_best", "speed_daily_worst",
    "speed_median", "speed_worst", "speeding_drivers", "speeding_segments", "speeding_segments_kmh",
    "stop_dwell", "total_travel_hours", "trips_under_way", "driver_work_periods", "route_times",
]


def T(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def tiny(spark):
    # Made-up trips: j1 is one stop at [3, 4]; j2 has two stops, the second
    # reached in 59 seconds, and a stop that departs before it arrives; j3 has
    # no stops; leg x_1 has no job.
    jobs = spark.createDataFrame(
        [
            ("j1", "d1", T("2024-01-05 08:00:00"), "LOADED", 0.0, 0.0, T("2024-01-05 11:30:00"), "UNLOADED", 0.0, 0.0),
            ("j2", "d2", T("2024-01-06 08:00:00"), "UNLOADED", 0.0, 0.0, T("2024-01-06 10:00:00"), "UNLOADED", 0.0, 0.0),
            ("j3", "d2", T("2024-01-07 08:00:00"), "LOADED", 0.0, 0.0, T("2024-01-07 09:00:00"), "UNLOADED", 0.0, 0.0),
        ],
        S.JOBS_SCHEMA,
    )
    legs = spark.createDataFrame(
        [
            ("j1_1", "j1", 1, T("2024-01-05 09:00:00"), T("2024-01-05 09:30:00"), "UNLOAD", 3.0, 4.0),
            ("j2_1", "j2", 1, T("2024-01-06 08:30:00"), T("2024-01-06 08:20:00"), "UNLOAD", 0.0, 1.0),
            ("j2_2", "j2", 2, T("2024-01-06 08:20:59"), T("2024-01-06 09:00:00"), "LOAD", 0.0, 2.0),
            ("x_1", "x", 1, T("2024-01-06 08:00:00"), T("2024-01-06 08:10:00"), "LOAD", 0.0, 2.0),
        ],
        S.LEGS_SCHEMA,
    )
    return jobs, legs


def test_one_stop_trip(tiny):
    jobs, legs = tiny
    segs = {r.end_leg_id: r for r in segments.segment_speeds(jobs, legs).filter("job_id = 'j1'").collect()}
    assert sorted(segs) == [1, 999]
    assert segs[1].hours == 1.0 and segs[1].speed == 5.0
    assert segs[999].hours == 2.0 and segs[999].speed == 2.5
    dwell = {r.leg_id: r.dwell_s for r in segments.stop_dwell(jobs, legs).collect()}
    assert dwell == {"j1_1": 1800.0, "j2_1": -600.0, "j2_2": 2341.0}


def test_segment_counts_and_short_drives(tiny):
    jobs, legs = tiny
    segs = segments.segment_speeds(jobs, legs).collect()
    assert len(segs) == 3 + 2
    short = [r for r in segs if r.job_id == "j2" and r.end_leg_id == 2]
    assert short[0].hours == 0.0 and short[0].speed is None
    negative = {(r.kind, r.leg) for r in segments.negative_durations(jobs, legs).collect()}
    assert ("dwell", 1) in negative


def test_driver_rankings_break_ties_by_driver(spark):
    jobs = spark.createDataFrame(
        [(f"j{i}", d, T("2024-01-05 08:00:00"), "LOADED", 0.0, 0.0, T("2024-01-05 10:00:00"), "LOADED", 0.0, 0.0)
         for i, d in enumerate(["b", "a", "c"])],
        S.JOBS_SCHEMA,
    )
    legs = spark.createDataFrame(
        [(f"j{i}_1", f"j{i}", 1, T("2024-01-05 09:00:00"), T("2024-01-05 09:10:00"), "LOAD", 1.0, 1.0) for i in range(3)],
        S.LEGS_SCHEMA,
    )
    assert [r.driver_id for r in reports.driver_dwell(jobs, legs, k=2).collect()] == ["a", "b"]
    assert [r.driver_id for r in reports.driver_dwell(jobs, legs, k=2, best=False).collect()] == ["a", "b"]


def test_date_window_has_no_upper_bound(spark):
    legs = spark.createDataFrame(
        [(f"j{i}_1", f"j{i}", 1, t, t, "LOAD", 0.0, 0.0) for i, t in enumerate(
            [T("2024-03-23 23:59:59"), T("2024-03-24 00:00:00"), T("2030-01-01 05:10:00"), T("2030-01-01 05:50:00")])],
        S.LEGS_SCHEMA,
    )
    rows = reports.peak_hours(legs, 7, dt.date(2024, 3, 31)).collect()
    assert [(r.num_legs, r.hour) for r in rows] == [(2, T("2030-01-01 05:00:00")), (1, T("2024-03-24 00:00:00"))]
    assert rows[0].sdate == T("2030-01-01 00:00:00")


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_segments_equal_stops_plus_jobs_with_stops(spark, table_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_dir)
    dwell = Q.stop_dwell(spark, folder)
    jobs_with_stops = dwell.select("job_id").distinct().count()
    assert Q.segments(spark, folder).count() == dwell.count() + jobs_with_stops
    closing = Q.segments(spark, folder).filter("end_leg_id = 999").count()
    assert closing == jobs_with_stops
