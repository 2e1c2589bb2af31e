"""From accepted trip lines to ``jobs`` and ``legs`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork import schemas as S
from legwork.operators.validate import NO_RULES, parse_lines


def dedup_winners(accepted_lines: DataFrame, *keep: str) -> DataFrame:
    """One line per ``job_id``: the smallest ``(source_file, raw)`` pair, with the line's columns in ``keep``.

    ``accepted_lines`` carries ``job_id``, ``source_file`` and ``raw``. The
    minimum is combined map-side before the shuffle on ``job_id``, so a job id
    repeated on a large share of the lines does not load one task.
    """
    return (
        accepted_lines.groupBy("job_id")
        .agg(F.min(F.struct("source_file", "raw", *keep)).alias("_w"))
        .select("job_id", *(F.col(f"_w.{c}").alias(c) for c in ("source_file", "raw", *keep)))
    )


def trip_fields() -> Column:
    """What :func:`to_jobs` and :func:`to_legs` need of a parsed trip line, as one column that is small enough to keep."""
    stop = ("leg", "arrive_time", "leave_time", "type", "x", "y")
    return F.struct(
        "driver_id",
        "start_state",
        "end_state",
        F.struct("_start.wall").alias("_start"),
        F.struct("_end.wall").alias("_end"),
        F.struct("_start_xy.x", "_start_xy.y").alias("_start_xy"),
        F.struct("_end_xy.x", "_end_xy.y").alias("_end_xy"),
        F.transform("_legs", lambda s: F.struct(*(s[name].alias(name) for name in stop))).alias("_legs"),
    )


def to_jobs(parsed: DataFrame) -> DataFrame:
    """One typed ``jobs`` row per parsed trip line."""
    return parsed.select(
        "job_id",
        "driver_id",
        F.col("_start.wall").alias("start_time"),
        "start_state",
        F.col("_start_xy.x").alias("start_xcoord"),
        F.col("_start_xy.y").alias("start_ycoord"),
        F.col("_end.wall").alias("end_time"),
        "end_state",
        F.col("_end_xy.x").alias("end_xcoord"),
        F.col("_end_xy.y").alias("end_ycoord"),
    )


def to_legs(parsed: DataFrame, *keep: str) -> DataFrame:
    """One typed ``legs`` row per stop of each parsed trip line, after the line's columns in ``keep``."""
    stops = parsed.select("job_id", *keep, F.inline("_legs"))
    return stops.select(
        *keep,
        F.concat(F.col("job_id"), F.lit("_"), F.col("leg").cast("string")).alias("leg_id"),
        "job_id",
        F.col("leg").cast("int").alias("leg"),
        "arrive_time",
        "leave_time",
        "type",
        F.col("x").alias("xcoord"),
        F.col("y").alias("ycoord"),
    )


def flatten_jobs(winners: DataFrame) -> DataFrame:
    """Typed ``jobs`` rows from winning lines (``source_file``, ``raw``)."""
    return to_jobs(parse_lines(winners.select("source_file", "raw"), rules=NO_RULES)).select(*S.JOBS_COLUMNS)


def flatten_legs(winners: DataFrame) -> DataFrame:
    """Typed ``legs`` rows from winning lines (``source_file``, ``raw``)."""
    return to_legs(parse_lines(winners.select("source_file", "raw"), rules=NO_RULES)).select(*S.LEGS_COLUMNS)


def unseen(batch: DataFrame, stored_keys: DataFrame, key: str = "job_id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` occurs in no row of ``stored_keys``.

    The store is first narrowed to the keys this batch mentions with a semi
    join whose build side is the batch's keys; the planner broadcasts that side
    when its measured size is small and shuffles both sides otherwise. The
    remaining anti join then only involves batch-sized inputs.
    """
    batch_keys = batch.select(key)
    present = stored_keys.select(key).join(batch_keys, key, "left_semi")
    return batch.join(present, key, "left_anti")
