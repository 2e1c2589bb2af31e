"""Where running totals reach a goal, and gapless numbers, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.frames import BROADCAST_ROWS, settled

DIGIT_BITS = 12


def cut_keys(rows: DataFrame, goals: DataFrame, bits: int) -> DataFrame:
    """For each group, the key at which the running total of weights passes the group's goal.

    ``rows`` has ``grp`` (not null), ``key`` (long, 0 <= key < 2^bits) and ``weight`` (>= 0);
    ``goals`` has ``grp`` and ``goal``, one row per group. The result has one row per row of
    ``goals``: ``grp``, ``cut``, ``below`` (the weight of the keys under ``cut``, at most the
    goal) and ``at`` (the weight of the key ``cut`` itself). Where the whole group stays
    within its goal, ``cut`` is 2^bits and ``at`` is 0.

    The key is found digit by digit. Each pass sums the weights per digit on the map side, so
    a group of any size sends at most 2^12 sums per task.
    """
    goals = settled(goals.select("grp", F.col("goal").cast("double").alias("goal")))
    few = goals.count() <= BROADCAST_ROWS
    state = goals.select(
        "*",
        F.lit(0).cast("long").alias("cut"),
        F.lit(0.0).alias("below"),
        F.lit(0.0).alias("at"),
        F.lit(False).alias("all_in"),
    )
    running = Window.partitionBy("grp").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
    passed = F.when(F.col("below") + F.col("upto") > F.col("goal"), F.struct("digit", "w", "upto"))
    for shift in reversed(range(0, bits, DIGIT_BITS)):
        upper = min(bits, shift + DIGIT_BITS)
        state = F.broadcast(state) if few else state
        near = rows.join(state.filter(~F.col("all_in")).select("grp", "goal", "below", "cut"), "grp")
        near = near.filter(F.shiftright("key", upper) == F.col("cut"))
        sums = near.groupBy("grp", "goal", "below", F.shiftright("key", shift).alias("digit")).agg(
            F.sum("weight").cast("double").alias("w")
        )
        found = (
            sums.withColumn("upto", F.sum("w").over(running))
            .groupBy("grp")
            .agg(F.min(passed).alias("hit"), F.max("upto").alias("total"))
        )
        state = settled(
            state.join(found, "grp", "left").select(
                "grp",
                "goal",
                F.coalesce("hit.digit", "cut").alias("cut"),
                (F.col("below") + F.coalesce(F.col("hit.upto") - F.col("hit.w"), "total", F.lit(0.0))).alias("below"),
                F.coalesce("hit.w", F.lit(0.0)).alias("at"),
                (F.col("all_in") | F.col("hit").isNull()).alias("all_in"),
            )
        )
    return state.select("grp", F.when(F.col("all_in"), F.lit(1 << bits)).otherwise(F.col("cut")).alias("cut"), "below", "at")


def numbered(rows: DataFrame, group: str, order: list[Column], into: str, rows_per_task: int = 10_000) -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``group``, in the column ``into``.

    Rows are dealt to buckets by a hash of ``order``; a bucket's rows are numbered in
    one task and continue where the group's buckets before it end. The number of buckets grows
    with the table. ``rows`` should be settled, as it is read several times.
    """
    buckets = rows.count() // rows_per_task + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), *order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_n", F.row_number().over(inside))
        .join(starts, [group, "_bucket"])
        .withColumn(into, F.col("_start") + F.col("_n") - 1)
        .drop("_bucket", "_start", "_n")
    )
