"""Grouped medians that never gather one group into one task.

Spark's exact ``median`` merges every value of a group in a single task, which
fails when one driver holds a large share of all rows. :func:`exact_median`
instead range-partitions the values by ``(group, value)``, so a large group is
spread over many partitions, numbers the rows of each partition in order, and
derives every row's rank inside its group from per-partition counts. Only the
one or two rows at the middle ranks are then read back. Memory per task is
bounded by the partition size, whatever the group sizes.

:func:`approx_median` uses ``percentile_approx``, whose sketch has a fixed size
per group, for one pass over very large stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.session import checkpoint_dir

# Rank error of percentile_approx is at most n / accuracy.
APPROX_ACCURACY = 10_000
# Middle positions up to this count are broadcast to the second pass.
BROADCAST_TARGETS = 2_000_000
# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def exact_median(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """One row per group with a non-null value: the exact median of its values.

    The middle value for an odd count, the mean of the two middle values for an
    even count. Groups whose values are all null are absent.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    values = df.select(group, value).filter(F.col(value).isNotNull())
    ranked = (
        values.repartitionByRange(group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )

    slices = ranked.groupBy(F.shiftright("_pos", _PARTITION_SHIFT).alias("_part"), group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    slices = slices.select(
        group,
        "_first",
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_total"),
    )
    middle = F.array_distinct(
        F.array(F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)).cast("array<bigint>")
    )
    targets = (
        slices.select("*", F.explode(middle).alias("_rank"))
        .filter((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n")))
        .select((F.col("_first") + F.col("_rank") - F.col("_before")).alias("_pos"))
    )
    if targets.count() <= BROADCAST_TARGETS:
        targets = F.broadcast(targets)
    picked = ranked.join(targets, "_pos", "inner")
    return picked.groupBy(group).agg(F.avg(value).alias(out))


def approx_median(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """One row per group: a value whose rank is within n / 10000 of the middle.

    Every group of ``df`` appears; the median is null when all its values are null.
    """
    return df.groupBy(group).agg(
        F.percentile_approx(F.col(value), 0.5, APPROX_ACCURACY).cast("double").alias(out)
    )
