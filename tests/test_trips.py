"""Nested trips, causes of fast segments, resent trips, sketched medians and the index of stored ids."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_ingest import line, rows

from legwork import schemas as S
from legwork.operators import reports
from legwork.operators import segments as seg
from legwork.operators.resubmissions import resubmission_changes
from legwork.plans import queries as Q
from legwork.plans.driver_medians import driver_medians, refresh_driver_medians
from legwork.plans.ingest import ingest_batch
from legwork.sources.store import TripStore, key_bucket

DAY = dt.datetime(2024, 1, 5)


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_reports_from_nested_trips(spark, data_dir):
    jobs, legs = Q.table(spark, data_dir, "jobs"), Q.table(spark, data_dir, "legs")
    trips = Q.nest_trips(spark, data_dir)
    assert same(trips.drop("stops"), jobs)
    for make in (seg.stop_dwell, seg.segments, seg.segment_endpoints, seg.segment_speeds):
        assert same(make(trips, None), make(jobs, legs)), make
    for make in (reports.driver_dwell, reports.driver_speed):
        got, want = make(trips, None), make(jobs, legs)
        assert [r[0] for r in got.collect()] == [r[0] for r in want.collect()]
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Window" not in plan


def trips_of(spark, speeds):
    """Made-up one-stop trips on the equator whose first drive takes an hour at these speeds in km/h; the second takes no time."""
    degree = 6371 * np.pi / 180
    jobs, legs = [], []
    for i, (lat, lon, kmh) in enumerate(speeds):
        leave, arrive = DAY, DAY + dt.timedelta(hours=1)
        to = (lat, lon + kmh / degree)
        jobs.append((f"j{i}", "d", leave, "LOADED", lat, lon, arrive, "LOADED", *to))
        legs.append((f"j{i}_1", f"j{i}", 1, arrive, arrive, "LOAD", *(to if kmh >= 0 else (lon, lat))))
    return spark.createDataFrame(jobs, S.JOBS_SCHEMA), spark.createDataFrame(legs, S.LEGS_SCHEMA)


def test_causes_of_fast_segments(spark):
    speeds = [(0.0, 50.0, float(v)) for v in [40, 50, 60, 70, 80, 90, 100] * 3 + [5000]] + [(0.0, 50.0, -1.0)]
    got = seg.fast_segment_causes(*trips_of(spark, speeds)).collect()
    causes = {r.job_id: r.cause for r in got}
    # Median 70, median deviation 20: speeds up to 159 are plausible. A speed of exactly 80 depends on rounding.
    assert {c for j, c in causes.items() if int(j[1:]) < 21} == {"real"} and causes["j21"] == "broken" and causes["j22"] == "swapped"
    assert {"j5", "j6"} <= set(causes) and not {"j0", "j3"} & set(causes)
    assert seg.fast_segment_causes(*trips_of(spark, speeds[:1])).count() == 0


def test_changes_of_resent_trips(spark):
    moved = {"arrive_time": "2024-01-05T09:05:00", "type": "UNLOAD", "leave_time": "2024-01-05T09:06:30", "coordinate": [4, 5]}
    lines = [
        ("A", "f1", line("A", 2)),
        ("A", "f2", line("A", 2)),
        ("A", "f2", line("A", 3)),
        ("A", "f3", line("A", 1, leg_1=moved)),
        ("B", "f1", line("B", 2)),
        ("C", "f1", line("C", 1)),
    ]
    time = lambda minute: DAY.replace(hour=9, minute=minute)
    stored = [("B_1", "B", 1, time(4), time(6), "UNLOAD", 1.0, 1.0), ("Z_1", "Z", 1, time(4), time(6), "UNLOAD", 1.0, 1.0)]
    accepted = spark.createDataFrame(lines, "job_id string, source_file string, raw string")
    got = resubmission_changes(accepted, spark.createDataFrame(stored, S.LEGS_SCHEMA))
    assert rows(got, *got.columns) == [
        ("A", 2, 3, "added", None, None, None),
        ("A", 3, 1, "changed", 60.0, 30.0, 5.0),
        ("A", 3, 2, "removed", None, None, None),
        ("B", 1, 2, "added", None, None, None),
    ]


def test_medians_follow_each_batch(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    jobs, legs = trips_of(spark, [(0.0, 50.0, float(v)) for v in range(1, 6)])
    dwelling = legs.withColumn("leave_time", F.expr("arrive_time + make_interval(0, 0, 0, 0, 0, 0, int(substr(job_id, 2)))"))
    # The first batch lacks one trip's job and another's stop; the next two bring them.
    store.import_tables(jobs.filter("job_id <> 'j4'"), dwelling.filter("job_id <> 'j0'"), "one")
    assert refresh_driver_medians(store) == ["one"]
    assert rows(driver_medians(store), "stops", "speeds", "median_dwell_s") == [(3, 3, 2.0)]
    store.import_tables(jobs.filter("job_id = 'j4'"), legs.limit(0), "three")
    store.import_tables(jobs.limit(0), dwelling.filter("job_id = 'j0'"), "two")
    assert refresh_driver_medians(store) == ["three", "two"] and refresh_driver_medians(store) == []
    [got] = driver_medians(store).collect()
    assert (got.driver_id, got.stops, got.speeds, got.median_dwell_s) == ("d", 5, 5, 2.0)
    assert got.median_speed == pytest.approx(3 * 180 / np.pi / 6371)


def test_index_limits_what_a_load_reads(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    jobs, legs = trips_of(spark, [(0.0, 50.0, 50.0)] * 300)
    store.import_tables(jobs, legs)
    assert store.index_keys() == ["jobs/import", "legs/import"] and store.index_keys() == []
    ids = spark.createDataFrame([("j7",), ("new",)], "job_id string")
    buckets = [r[0] for r in ids.select(key_bucket(F.col("job_id"))).collect()]
    stored = store.stored_ids("jobs", buckets)
    assert "j7" in {r.job_id for r in stored.collect()}
    assert "PartitionFilters: [" in (plan := stored._jdf.queryExecution().executedPlan().toString()) and "bucket#" in plan.split("PartitionFilters: [")[1]
    read = {r[0].split("bucket=")[1].split("/")[0] for r in stored.select(F.input_file_name()).distinct().collect() if "bucket=" in r[0]}
    assert read and read <= {str(b) for b in buckets}
    # A load finds stored trips by the index, and those of later batches without it.
    lines = spark.createDataFrame([("f.txt", line(n, 1)) for n in ("j7", "new")], "source_file string, raw string")
    loaded = ingest_batch(lines, store, "b1").filter("loaded")
    assert rows(loaded.select(F.get_json_object("raw", "$.job_id").alias("id")), "id") == [("new",)]
    held = lambda table: {r.job_id for r in store.stored_ids(table, buckets).collect()}
    assert {"j7", "new"} <= held("jobs") & held("legs")
    assert store.index_keys() == ["jobs/b1", "legs/b1"] and {"j7", "new"} <= held("jobs") & held("legs")
    assert store.merge_batches("job_keys") and store.read("job_keys").count() == 602
