"""The batch ingest job: landing lines to archives, quarantine, ``jobs`` and ``legs``.

One run of :func:`ingest_batch`:

1. classifies every line (one narrow pass, kept for the run with the trips it has parsed),
2. appends the accepted raw lines to ``accepted_lines``,
3. appends the rejected raw lines with their reason to ``rejected_lines``,
4. keeps one accepted line per ``job_id`` (smallest ``(source_file, raw)``) and
   decides, against the store as it is before the run, whether it adds a
   ``jobs`` row (job id not in ``jobs``) and ``legs`` rows (job id not in
   ``legs``); the decisions are written to ``runs``,
5. appends the new ``jobs`` rows, then the new ``legs`` rows.

Each write is committed per batch and skipped when the batch is already
committed, and the load decisions of a run are made against committed rows
only. Running a batch again, after a failure at any step or after success,
therefore leaves the store as after one clean run. Input files stay, except in
:func:`consume`, which empties a folder of the library's own.
"""

from __future__ import annotations

import hashlib
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.flatten import dedup_winners, to_jobs, to_legs, trip_fields
from legwork.operators.validate import LENIENT, NO_RULES, classify_with_trip, parse_lines
from legwork.session import configure
from legwork.sources.landing import Spool, all_files, check_readable, landing_files, read_lines
from legwork.sources.store import FILES_SCHEMA, TripStore, key_bucket

RESULT_COLUMNS = ["source_file", "raw", "error_type", "accepted", "loaded"]


class StopAfter(Exception):
    """Raised by :func:`ingest_batch` when asked to stop after a given step."""


def batch_id_of(files: list[tuple[str, int, int]]) -> str:
    """A batch id derived from the names, sizes and modification times of its files."""
    text = "\n".join(f"{name}/{size}/{modified}" for name, size, modified in sorted(files))
    return f"b-{hashlib.sha256(text.encode('utf-8')).hexdigest()[:24]}"


def ingest_folder(
    spark: SparkSession, folder: str, store: TripStore, rules: str = LENIENT, stop_after: str | None = None
) -> list[DataFrame]:
    """Ingest the files of a landing folder that the store has not loaded yet; returns the verdicts of each batch.

    The store records each file by name, size and modification time before it loads it. A file replaced under its old name
    therefore loads again, and loaded files may stay in the folder. The files of a run that stopped halfway form
    the first batch of the next run, those that have arrived since the second. Without new files nothing is written.
    Rejected lines are quarantined with their number in the file.
    """
    finished = store.committed("legs")
    todo = [batch for batch in store.committed("loaded_files") if batch not in finished]
    check_readable(spark, folder)
    seen = store.read("loaded_files")
    new = [tuple(r) for r in landing_files(spark, folder).join(seen, FILES_SCHEMA.fieldNames(), "left_anti").collect()]  # one row per file
    if new:
        todo.append(batch_id_of(new))
        store.write_batch("loaded_files", todo[-1], spark.createDataFrame(new, FILES_SCHEMA))
    verdicts = []
    for batch in todo:
        names = [r["source_file"] for r in store.read("loaded_files", [batch]).select("source_file").collect()]
        verdicts.append(ingest_batch(read_lines(spark, folder, True, names), store, batch, rules, stop_after))
    return verdicts


def consume(spool: Spool, store: TripStore, rules: str = LENIENT, stop_after: str | None = None) -> DataFrame:
    """Ingest the new files of a spool, then remove the files whose lines the store holds.

    Returns a row per file that was in the spool: ``source_file``, its ``lines`` and ``accepted`` lines in this run, and whether
    it was ``removed``. The store lists the files of a batch before it reads them, and only files on the list of a finished batch
    go. A run that stops earlier, for recovery drills after ``"jobs"`` or ``"load"`` (before the removal), therefore loses no
    line, and the next run loads or removes what is left. A file that arrives meanwhile is on no list yet and stays.
    """
    spark = store.spark
    present = all_files(spark, spool.folder)
    verdicts = ingest_folder(spark, spool.folder, store, rules, stop_after)
    if stop_after == "load":
        raise StopAfter("stopped before removing files")
    finished = [batch for batch in store.committed("loaded_files") if store.has_batch("legs", batch)]
    listed = store.read("loaded_files", finished)
    here = spark.createDataFrame(present, FILES_SCHEMA)
    loaded = [tuple(r) for r in here.join(listed, FILES_SCHEMA.fieldNames(), "left_semi").collect()]  # one row per file
    removed = set(spool.remove(loaded))
    files = spark.createDataFrame([(name, name in removed) for name, _, _ in present], "source_file string, removed boolean")
    counts = None
    for batch in verdicts:
        counted = batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if("accepted").alias("accepted"))
        counts = counted if counts is None else counts.unionByName(counted)
    counts = counts if counts is not None else files.limit(0).selectExpr("source_file", "0L as lines", "0L as accepted")
    none = F.lit(0).cast("long")
    return files.join(counts, "source_file", "left").select(
        "source_file", F.coalesce("lines", none).alias("lines"), F.coalesce("accepted", none).alias("accepted"), "removed"
    )


def _load_decisions(winners: DataFrame, store: TripStore) -> DataFrame:
    """Mark each winner with whether its job id is new to ``jobs`` and to ``legs``.

    Of the store's index of job ids, only the partitions that this batch's ids fall into are read. The stored keys are then
    narrowed to the batch's ids. Spark sends those ids to every task where their measured size is small, so that the stored ones
    are not shuffled, and shuffles both sides otherwise.
    """
    keys = winners.select("job_id")
    buckets = []
    if store.committed("job_keys"):
        buckets = [r[0] for r in keys.select(key_bucket(F.col("job_id"))).distinct().collect()]

    def present(table: str, flag: str) -> DataFrame:
        stored = store.stored_ids(table, buckets)
        return stored.join(keys, "job_id", "left_semi").distinct().select("job_id", F.lit(True).alias(flag))

    out = winners.join(present("jobs", "_in_jobs"), "job_id", "left").join(present("legs", "_in_legs"), "job_id", "left")
    return out.select(
        "job_id",
        "source_file",
        F.md5("raw").alias("raw_md5"),
        F.col("_in_jobs").isNull().alias("loads_job"),
        F.col("_in_legs").isNull().alias("loads_legs"),
    )


def _load(good: DataFrame, store: TripStore, batch_id: str, stop_after: str | None) -> DataFrame:
    """Append the new jobs and legs of accepted lines (with ``job_id`` and ``trip``) to the store; returns the load decisions."""
    winners = dedup_winners(good, "trip").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_id = f"{batch_id}.{time.time_ns():020d}"
        store.write_batch("runs", run_id, _load_decisions(winners, store))
        decisions = store.read("runs", [run_id])
        loads = decisions.filter("loads_job or loads_legs").select("job_id", "loads_job", "loads_legs")
        trips = winners.join(loads, "job_id").select("job_id", "trip.*", "loads_job", "loads_legs")
        store.write_batch("jobs", batch_id, to_jobs(trips.filter("loads_job")))
        if stop_after == "jobs":
            raise StopAfter("stopped after writing jobs")
        store.write_batch("legs", batch_id, to_legs(trips.filter("loads_legs")))
    finally:
        winners.unpersist()
    return decisions


def ingest_batch(
    lines: DataFrame,
    store: TripStore,
    batch_id: str,
    rules: str = LENIENT,
    stop_after: str | None = None,
) -> DataFrame:
    """Ingest one batch of landing lines (``source_file``, ``raw`` and, if known, ``line_no``) into ``store``.

    Returns one row per line, repeats kept: ``source_file, raw, error_type,
    accepted, loaded``; ``loaded`` is true on every copy of the line that adds
    its job to ``jobs``. ``stop_after`` (``"jobs"``) stops the run after that
    write, as a crash would, for recovery drills.

    ``batch_id`` names these lines: lines given under the id of a finished batch are not looked at, nothing is
    written, and the result is that batch's verdicts with ``loaded`` false.
    """
    spark = lines.sparkSession
    configure(spark)
    number = F.col("line_no") if "line_no" in lines.columns else F.lit(None).cast("long").alias("line_no")
    lines = lines.select("source_file", "raw", number)
    if store.has_batch("legs", batch_id):
        return batch_verdicts(store, batch_id, store.read("runs", []))
    if store.has_batch("accepted_lines", batch_id) and store.has_batch("rejected_lines", batch_id):
        # An earlier run has judged these lines; those it accepted only need to be read again.
        accepted = store.read("accepted_lines", [batch_id]).select("source_file", "raw")
        good = parse_lines(accepted, rules=NO_RULES).select("source_file", "raw", "job_id", trip_fields().alias("trip"))
        decisions = _load(good, store, batch_id, stop_after)
    elif lines.isEmpty():
        return spark.createDataFrame([], "source_file string, raw string, error_type string, accepted boolean, loaded boolean")
    else:
        classified = classify_with_trip(lines, rules, keep_trip=True)
        trip = F.when(F.col("accepted"), trip_fields()).alias("trip")
        classified = classified.select("source_file", "raw", "line_no", "job_id", "error_type", "accepted", trip)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = classified.filter("accepted"), classified.filter("not accepted")
            store.write_batch("accepted_lines", batch_id, good)
            store.write_batch("rejected_lines", batch_id, bad)
            decisions = _load(good, store, batch_id, stop_after)
        finally:
            classified.unpersist()
    return batch_verdicts(store, batch_id, decisions)


def batch_verdicts(store: TripStore, batch_id: str, decisions: DataFrame) -> DataFrame:
    """Per-line verdicts of a batch, read back from its archives and a run's decisions.

    ``loaded`` is true on every copy of a line that the run loaded as its
    job's ``jobs`` row. Reading the written archives keeps the result fixed
    after the store changes, and avoids parsing the lines again.
    """
    loaded = decisions.filter("loads_job").select("source_file", "raw_md5", F.lit(True).alias("_loaded"))
    good = store.read("accepted_lines", [batch_id]).withColumn("raw_md5", F.md5("raw"))
    good = good.join(loaded, ["source_file", "raw_md5"], "left")
    good = good.select(
        "source_file", "raw", "error_type", F.lit(True).alias("accepted"), F.coalesce("_loaded", F.lit(False)).alias("loaded")
    )
    # Rejected lines, among them the many blank ones, are never loaded and need no join.
    bad = store.read("rejected_lines", [batch_id]).select(
        "source_file", "raw", "error_type", F.lit(False).alias("accepted"), F.lit(False).alias("loaded")
    )
    return good.unionByName(bad)


def ingest_by_day(trip_lines: DataFrame, store: TripStore, rules: str = LENIENT) -> DataFrame:
    """Ingest landing lines one landing date at a time, oldest first.

    ``trip_lines`` carries ``source_file, landed_at, raw`` of scanned lines.
    Each date is one batch run against the store left by the earlier dates.
    Returns per landing day: ``lines, rejected, jobs_appended, legs_appended``.
    """
    spark = trip_lines.sparkSession
    dated = trip_lines.select("source_file", "raw", F.to_date("landed_at").alias("landing_day"))
    days = [r["landing_day"] for r in dated.select("landing_day").distinct().orderBy("landing_day").collect()]
    rows = []
    for day in days:
        batch = f"day-{day.isoformat()}"
        before_jobs = set(store.committed("jobs"))
        before_legs = set(store.committed("legs"))
        # Lines are often stored as they landed, so that few tasks read a day. All of them should judge it.
        ingest_batch(dated.filter(F.col("landing_day") == F.lit(day)).hint("rebalance"), store, batch, rules)
        # Counting the archived lines reads none of their texts.
        accepted, rejected = (store.read(name, [batch]).count() for name in ("accepted_lines", "rejected_lines"))
        jobs_added = store.read("jobs", [b for b in store.committed("jobs") if b not in before_jobs]).count()
        legs_added = store.read("legs", [b for b in store.committed("legs") if b not in before_legs]).count()
        rows.append((day, accepted + rejected, rejected, jobs_added, legs_added))
    return spark.createDataFrame(
        rows,
        "landing_day date, lines bigint, rejected bigint, jobs_appended bigint, legs_appended bigint",
    )
