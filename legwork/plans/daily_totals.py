"""Daily trips, stops and dwell, kept up to date batch by batch.

The store holds what each batch adds to each day. A refresh reads the new batches only and writes rows for their days only;
a day's total is the sum of its rows, however late its trips arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import microseconds_between
from legwork.sources.store import TripStore

TABLE = "daily_totals"


def count_days(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """``sdate, jobs, stops, dwell_us``: trips by start day, stops and microseconds at them by arrival day."""
    none = F.lit(0).cast("long")
    trips = jobs.select(F.to_date("start_time").alias("sdate"), F.lit(1).alias("jobs"), none.alias("stops"), none.alias("dwell_us"))
    dwell = microseconds_between(F.col("arrive_time"), F.col("leave_time"))
    stops = legs.select(F.to_date("arrive_time").alias("sdate"), none.alias("jobs"), F.lit(1).alias("stops"), dwell.alias("dwell_us"))
    return trips.unionByName(stops).groupBy("sdate").agg(*(F.sum(c).alias(c) for c in ("jobs", "stops", "dwell_us")))


def refresh_daily_totals(store: TripStore) -> list[str]:
    """Add the finished batches that the totals don't have yet; returns their ids. Running it again adds nothing."""
    done = store.committed(TABLE)
    new = sorted(b for b in store.committed("legs") if b not in done)
    for batch in new:
        store.write_batch(TABLE, batch, count_days(store.read("jobs", [batch]), store.read("legs", [batch])))
    return new


def daily_totals(store: TripStore, batch: str) -> DataFrame:
    """``sdate, jobs, stops, dwell_s, changed`` for every day; ``changed`` marks the days to which ``batch`` added."""
    totals = store.read(TABLE).groupBy("sdate").agg(*(F.sum(c).alias(c) for c in ("jobs", "stops", "dwell_us")))
    days = store.read(TABLE, [batch]).select("sdate", F.lit(True).alias("changed"))
    return totals.join(days, "sdate", "left").select(
        "sdate", "jobs", "stops", (F.col("dwell_us") / 1e6).alias("dwell_s"), F.coalesce("changed", F.lit(False)).alias("changed")
    )
