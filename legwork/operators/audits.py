"""Data-quality audits over landing lines and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork import schemas as S


def constraint_violations(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Rows breaking the store's primary-key, not-null and 255-character rules.

    One row per (table_name, rule), zero counts included. A key occurring more
    than once counts every copy. Each table is read in one aggregation pass
    plus one key aggregation, both combined map-side before the shuffle.
    """
    checks = [
        ("jobs", jobs, "job_id", S.JOBS_COLUMNS, ["job_id", "driver_id", "start_state", "end_state"]),
        ("legs", legs, "leg_id", S.LEGS_COLUMNS, ["leg_id", "job_id", "type"]),
    ]
    parts = []
    for name, df, key, columns, texts in checks:
        repeated = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bad_rows"))
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "bad_rows")
        )
        counts = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in columns]
        counts += [F.count_if(F.length(F.col(c)) > S.MAX_ID_LENGTH).alias(f"max_length:{c}") for c in texts]
        rules = [f"not_null:{c}" for c in columns] + [f"max_length:{c}" for c in texts]
        stacked = df.agg(*counts).select(
            F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").alias("bad_rows")) for r in rules]))
        )
        parts.append(repeated)
        parts.append(
            stacked.select(F.lit(name).alias("table_name"), "rule", F.col("bad_rows").cast("bigint").alias("bad_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_rows(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Stored jobs with no legs and stored legs with no job, matched on exact ``job_id``."""
    leg_jobs = legs.select("job_id")
    lonely_jobs = jobs.select("job_id").join(leg_jobs, "job_id", "left_anti")
    orphan_legs = legs.select("leg_id", "job_id").join(jobs.select("job_id"), "job_id", "left_anti")
    return lonely_jobs.select(F.lit("job_without_legs").alias("kind"), F.col("job_id").alias("id")).unionByName(
        orphan_legs.select(F.lit("leg_without_job").alias("kind"), F.col("leg_id").alias("id"))
    )


def loading_flagged_jobs(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Stored trips that start unloaded but unload at stop 1: ``job_id, driver_id``."""
    empty_start = jobs.filter(F.col("start_state") == "UNLOADED").select("job_id", "driver_id")
    unload_first = legs.filter((F.col("leg") == 1) & (F.col("type") == "UNLOAD")).select("job_id")
    return empty_start.join(unload_first, "job_id", "left_semi")


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per (source_file, error_type), repeats counted."""
    return (
        classified.filter(~F.col("accepted"))
        .groupBy("source_file", "error_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Raw texts seen on two or more scanned rows, with copies and distinct files."""
    return (
        lines.groupBy("raw")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .filter(F.col("copies") >= 2)
    )


def resubmitted_jobs(accepted_lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job ids sent in several versions or already stored.

    ``accepted_lines`` holds ``job_id`` and ``raw`` of every accepted line.
    """
    per_job = accepted_lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("raw").alias("versions")
    )
    stored = jobs.select("job_id").join(per_job.select("job_id"), "job_id", "left_semi").select(
        "job_id", F.lit(True).alias("_stored")
    )
    out = per_job.join(stored, "job_id", "left").select(
        "job_id", "copies", "versions", F.coalesce("_stored", F.lit(False)).alias("in_store")
    )
    return out.filter((F.col("versions") >= 2) | F.col("in_store"))
