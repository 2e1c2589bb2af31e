"""A folder of Parquet tables written one batch at a time.

Layout: ``<root>/<table>/batch=<id>/attempt=<n>/`` holds one write attempt of
one batch. Spark's file commit protocol writes ``_SUCCESS`` into the attempt
folder when the whole job has committed; readers only see committed attempts,
so a write that stopped halfway is invisible. A batch is written at most once
per table: when a committed attempt exists, a later write of the same batch is
skipped. Nothing is ever deleted, so replays never lose rows and never double
them.

A replacement is a batch that stands for others: it merges small ones, or holds what is left of
them. The list of those it stands for is written first and counts from the moment
the new rows are committed, so readers see either the old batches or the new one. The folders of
replaced batches stay, and their ids still count as loaded. Only one job at a time may make replacements.

Tables: ``jobs`` and ``legs`` (the trip store), ``accepted_lines`` (append-only
history of accepted raw lines), ``rejected_lines`` (quarantine, partitioned by
``error_type``), ``runs`` (the dedup winners and load decisions of each
run), ``loaded_files`` (name, size and modification time of each landing file loaded), ``daily_totals``
(what each batch adds to each day), ``driver_medians`` (what it adds to each driver's times and speeds), ``job_keys`` and
``indexed_batches`` (an index of stored job ids) and ``replacements`` (the lists).
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwork import schemas as S

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("error_type", T.StringType()),
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("error_type", T.StringType()),
        # The line's place in its file; null where the lines didn't come from files.
        T.StructField("line_no", T.LongType()),
    ]
)
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("raw_md5", T.StringType()),
        T.StructField("loads_job", T.BooleanType()),
        T.StructField("loads_legs", T.BooleanType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("sdate", T.DateType()),
        T.StructField("jobs", T.LongType()),
        T.StructField("stops", T.LongType()),
        T.StructField("dwell_us", T.LongType()),
    ]
)
MEDIANS_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("stops", T.LongType()),
        T.StructField("speeds", T.LongType()),
        T.StructField("dwell", T.BinaryType()),
        T.StructField("speed", T.BinaryType()),
    ]
)
KEYS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("held_by", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
INDEXED_SCHEMA = T.StructType([T.StructField("held_by", T.StringType()), T.StructField("covered", T.StringType())])
REPLACEMENTS_SCHEMA = T.StructType([T.StructField("replaced", T.StringType())])
SCHEMAS = {
    "jobs": S.JOBS_SCHEMA,
    "legs": S.LEGS_SCHEMA,
    "accepted_lines": ACCEPTED_SCHEMA,
    "rejected_lines": REJECTED_SCHEMA,
    "runs": RUNS_SCHEMA,
    "loaded_files": FILES_SCHEMA,
    "daily_totals": DAILY_SCHEMA,
    "driver_medians": MEDIANS_SCHEMA,
    "job_keys": KEYS_SCHEMA,
    "indexed_batches": INDEXED_SCHEMA,
    "replacements": REPLACEMENTS_SCHEMA,
}
PARTITIONS = {"rejected_lines": ["error_type"], "job_keys": ["bucket"]}
# The index of stored job ids has this many partitions, by a hash of the id.
KEY_BUCKETS = 512
# Batches are merged into files of about this size.
FILE_BYTES = 256 << 20
# Kinds of replacement.
MERGE, RELEASE = "merged", "released"
_BATCH_ID = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.-]*$")


def batches_to_merge(sizes: dict[str, int], file_bytes: int = FILE_BYTES) -> list[str]:
    """The batches, given with their bytes, that one merge should take; none if there is nothing to gain.

    It takes the small ones, and a larger one only when the smaller ones together weigh as much. A row is
    therefore rewritten a number of times that grows with the logarithm of the table, and so does the number of batches left.
    """
    taken: list[str] = []
    total = 0
    for batch, size in sorted(sizes.items(), key=lambda item: (item[1], item[0])):
        if size > max(total, file_bytes):
            break
        taken.append(batch)
        total += size
    return taken if len(taken) > 1 else []


def key_bucket(job_id: Column) -> Column:
    """The partition of the index that holds a job id."""
    return F.pmod(F.xxhash64(job_id), F.lit(KEY_BUCKETS)).cast("int")


class TripStore:
    """Batch-committed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._lists: dict[str, list[str]] = {}

    def _table_dir(self, table: str) -> str:
        if table not in SCHEMAS:
            raise ValueError(f"unknown table {table!r}")
        return f"{self.root}/{table}"

    def _attempts(self, table: str) -> dict[str, str]:
        """``batch id -> attempt folder`` of every committed batch of a table, replacements included."""
        pattern = self._Path(f"{self._table_dir(table)}/batch=*/attempt=*/_SUCCESS")
        found = self._fs.globStatus(pattern) or []
        batches: dict[str, str] = {}
        for st in found:
            attempt = st.getPath().getParent()
            batch = attempt.getParent().getName().split("=", 1)[1]
            path = attempt.toString()
            if batch not in batches or path < batches[batch]:
                batches[batch] = path
        return batches

    def _replacements(self, table: str) -> dict[str, list[str]]:
        """``batch id -> batches it stands for`` of every replacement of a table, finished or not."""
        found = {}
        for name in self._attempts("replacements"):
            owner, batch = name.split(".", 1)
            if owner == table:
                if name not in self._lists:
                    self._lists[name] = [r["replaced"] for r in self.read("replacements", [name]).collect()]
                found[batch] = self._lists[name]
        return found

    def committed(self, table: str) -> dict[str, str]:
        """``batch id -> attempt folder`` of every batch ever loaded into a table."""
        made = self._replacements(table) if table != "replacements" else {}
        return {b: path for b, path in self._attempts(table).items() if b not in made}

    def current(self, table: str) -> dict[str, str]:
        """``batch id -> attempt folder`` of the batches that hold a table's rows: those that no other stands for."""
        batches = self._attempts(table)
        made = self._replacements(table) if table != "replacements" else {}
        gone = {b for new, old in made.items() if new in batches for b in old}
        return {b: path for b, path in batches.items() if b not in gone}

    def has_batch(self, table: str, batch: str) -> bool:
        pattern = self._Path(f"{self._table_dir(table)}/batch={batch}/attempt=*/_SUCCESS")
        return bool(self._fs.globStatus(pattern))

    def read(self, table: str, batches: list[str] | None = None) -> DataFrame:
        """The rows of a table, or those that some batches held when they were written."""
        schema = SCHEMAS[table]
        if batches is None:
            paths = self.current(table)
        else:
            wanted = set(batches)
            paths = {b: p for b, p in self._attempts(table).items() if b in wanted}
        if not paths:
            return self.spark.range(0).select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in schema))
        reader = self.spark.read.schema(schema).option("basePath", self._table_dir(table))
        df = reader.parquet(*sorted(paths.values()))
        return df.select(*schema.fieldNames())

    def write_batch(self, table: str, batch: str, df: DataFrame) -> bool:
        """Write a batch once; returns False when it was already committed."""
        if not _BATCH_ID.match(batch):
            raise ValueError(f"batch id {batch!r} must be letters, digits, '_', '.' or '-'")
        if self.has_batch(table, batch):
            return False
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(table)}/batch={batch}/attempt={attempt}"
        rows = df.select(*SCHEMAS[table].fieldNames())
        writer = (rows.repartition("bucket") if table == "job_keys" else rows).write.mode("errorifexists")
        if table in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[table])
        writer.parquet(path)
        return True

    def start_replacement(self, table: str, kind: str, batches: list[str]) -> str:
        """Record that a new batch will stand for ``batches``; returns its id, to be written with ``write_batch``."""
        new = f"{kind}-{time.time_ns():020d}"
        self.write_batch("replacements", f"{table}.{new}", self.spark.createDataFrame([(b,) for b in batches], REPLACEMENTS_SCHEMA))
        return new

    def unfinished(self, table: str, kind: str) -> dict[str, list[str]]:
        """Replacements of one kind whose rows aren't committed yet, with the batches they will stand for."""
        done = self._attempts(table)
        return {b: old for b, old in self._replacements(table).items() if b.startswith(f"{kind}-") and b not in done}

    def merge_batches(self, table: str, file_bytes: int = FILE_BYTES) -> bool:
        """Merge a table's small batches into one with files of about ``file_bytes``; its rows stay the same.

        Returns False where there is nothing to merge. A merge that stops halfway changes nothing. Batches that an
        unfinished release of the quarantine has begun to judge are left alone.
        """
        busy = {b for old in self.unfinished(table, RELEASE).values() for b in old}
        pieces = {b: path for b, path in self.current(table).items() if b not in busy}
        sizes = {b: int(self._fs.getContentSummary(self._Path(path)).getLength()) for b, path in pieces.items()}
        taken = batches_to_merge(sizes, file_bytes)
        if not taken:
            return False
        rows = self.read(table, taken).coalesce(sum(sizes[b] for b in taken) // file_bytes + 1)
        return self.write_batch(table, self.start_replacement(table, MERGE, taken), rows)

    def index_keys(self) -> list[str]:
        """Add the job ids of new batches to the index, so that a load no longer reads them from ``jobs`` and ``legs``.

        Returns the batches added, as ``table/batch``. Run it now and then, as each run writes a file per bucket; until then the ids
        of new batches are read from the tables. A run that stops halfway is repeated without harm.
        """
        new = [(t, b) for t in ("jobs", "legs") for b in self._not_indexed(t)]
        if new:
            name = f"keys-{time.time_ns():020d}"
            keys = None
            for held_by in ("jobs", "legs"):
                ids = self.read(held_by, [b for t, b in new if t == held_by]).select("job_id", F.lit(held_by).alias("held_by")).distinct()
                keys = ids if keys is None else keys.unionByName(ids)
            self.write_batch("job_keys", name, keys.withColumn("bucket", key_bucket(F.col("job_id"))))
            self.write_batch("indexed_batches", name, self.spark.createDataFrame(new, INDEXED_SCHEMA))
        return [f"{t}/{b}" for t, b in new]

    def _not_indexed(self, table: str) -> list[str]:
        indexed = {r["covered"] for r in self.read("indexed_batches").filter(F.col("held_by") == table).collect()}  # one row per batch
        return sorted(b for b in self.committed(table) if b not in indexed)

    def stored_ids(self, table: str, buckets: list[int]) -> DataFrame:
        """The ``job_id`` values of ``jobs`` or ``legs`` whose hash falls into ``buckets``, and perhaps some others.

        Of the index only the partitions of these buckets are read.
        """
        rest = self.read(table, self._not_indexed(table)).select("job_id")
        if not buckets:
            return rest
        indexed = self.read("job_keys").filter(F.expr(f"bucket in ({', '.join(map(str, buckets))})") & (F.col("held_by") == table))
        return indexed.select("job_id").unionByName(rest)

    def import_tables(self, jobs: DataFrame, legs: DataFrame, batch: str = "import") -> None:
        """Load existing ``jobs`` and ``legs`` rows, e.g. an export of another store."""
        self.write_batch("jobs", batch, jobs.select(*S.JOBS_COLUMNS))
        self.write_batch("legs", batch, legs.select(*S.LEGS_COLUMNS))
