"""Each driver's median dwell and speed, kept up to date batch by batch.

The store holds, for each batch and driver, counts and quantile sketches of the stop times and speeds that the batch added. A refresh
reads the new batches, and of older ones only trips that a new batch completed. A driver's median comes from all of
their sketches merged, which are as exact together as each one is alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.segments import segment_speeds, stop_dwell
from legwork.sources.store import TripStore

TABLE = "driver_medians"
# A sketch keeps about three times this many values at most, and all of them up to this number. Ranks are off by some 0.15 %.
SKETCH_SIZE = 2000


def summarise(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """``driver_id, stops, speeds, dwell, speed``: counts and sketches per driver with a stop."""
    sketch = lambda c: F.kll_sketch_agg_double(c, SKETCH_SIZE)
    dwell = stop_dwell(jobs, legs).groupBy("driver_id").agg(F.count(F.lit(1)).alias("stops"), sketch("dwell_s").alias("dwell"))
    speeds = segment_speeds(jobs, legs).groupBy("driver_id").agg(F.count("speed").alias("speeds"), sketch("speed").alias("speed"))
    return dwell.join(speeds, "driver_id")


def refresh_driver_medians(store: TripStore) -> list[str]:
    """Add the finished batches that the medians don't have yet; returns their ids. Running it again adds nothing."""
    done = sorted(store.committed(TABLE))
    new = sorted(b for b in store.committed("legs") if b not in done)
    for batch in new:
        jobs, legs = store.read("jobs", [batch]), store.read("legs", [batch])
        # A batch may bring the missing half of a trip: stops without their job, or a job whose stops are there.
        lone_legs = legs.join(jobs.select("job_id"), "job_id", "left_anti").select("job_id")
        lone_jobs = jobs.join(legs.select("job_id"), "job_id", "left_anti").select("job_id")
        if done and not lone_legs.isEmpty():
            jobs = jobs.unionByName(store.read("jobs", done).join(lone_legs, "job_id", "left_semi").select(*jobs.columns))
        if done and not lone_jobs.isEmpty():
            legs = legs.unionByName(store.read("legs", done).join(lone_jobs, "job_id", "left_semi").select(*legs.columns))
        store.write_batch(TABLE, batch, summarise(jobs, legs))
        done.append(batch)
    return new


def driver_medians(store: TripStore) -> DataFrame:
    """``driver_id, stops, speeds, median_dwell_s, median_speed`` for every driver with a stop; counts are exact."""
    merged = store.read(TABLE).groupBy("driver_id").agg(
        F.sum("stops").alias("stops"),
        F.sum("speeds").alias("speeds"),
        F.kll_merge_agg_double("dwell", SKETCH_SIZE).alias("dwell"),
        F.kll_merge_agg_double(F.when(F.col("speeds") > 0, F.col("speed")), SKETCH_SIZE).alias("speed"),
    )
    middle = lambda c: F.kll_sketch_get_quantile_double(c, F.lit(0.5))
    return merged.select(
        "driver_id",
        "stops",
        "speeds",
        middle("dwell").alias("median_dwell_s"),
        F.when(F.col("speeds") > 0, middle("speed")).alias("median_speed"),
    )
