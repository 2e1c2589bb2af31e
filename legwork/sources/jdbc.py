"""The trip store in a relational database, through Spark's JDBC source.

A load reads only the ``job_id`` column of each table from the database and
appends the new rows with ``INSERT`` batches. Connection options are passed
through and never logged or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork import schemas as S
from legwork.operators.flatten import flatten_jobs, flatten_legs, unseen


def stored_job_ids(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> DataFrame:
    """The ``job_id`` values of a database table, read in parallel by the JDBC source."""
    query = f"(SELECT job_id FROM {table}) stored_keys"
    return spark.read.format("jdbc").options(url=url, dbtable=query, **options).load()


def append(df: DataFrame, url: str, table: str, options: dict[str, str]) -> None:
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode("append").save()


def load_winners(spark: SparkSession, winners: DataFrame, url: str, options: dict[str, str]) -> DataFrame:
    """Append new ``jobs`` then ``legs`` rows of winning lines to the database.

    ``winners`` holds ``job_id, source_file, raw`` (one line per job id).
    Returns the ``jobs`` rows appended, computed before either write.
    """
    new_jobs = flatten_jobs(unseen(winners, stored_job_ids(spark, url, "jobs", options))).select(*S.JOBS_COLUMNS)
    new_legs = flatten_legs(unseen(winners, stored_job_ids(spark, url, "legs", options))).select(*S.LEGS_COLUMNS)
    new_jobs = new_jobs.cache()
    new_legs = new_legs.cache()
    new_jobs.count()
    new_legs.count()
    append(new_jobs, url, "jobs", options)
    append(new_legs, url, "legs", options)
    return new_jobs
