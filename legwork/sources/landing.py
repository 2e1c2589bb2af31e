"""Landing lines: from a folder of ``.txt`` files or from a table of lines, and back into files.

A landing folder holds JSON-lines files. Only files directly in the folder
whose names end in ``.txt`` (case-sensitive) are read; sub-folders and other
suffixes are skipped. Each line becomes one row ``(source_file, raw)`` with the
file name relative to the folder and the line text without its line break.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.session import configure

TXT_SUFFIX = ".txt"
# monotonically_increasing_id keeps the number of a row within its task below this bit.
_ROW_BITS = 33
_GLOB_SIGNS = re.compile(r"[\\{}\[\]*?]")
# Files are moved by this many threads, as each move waits for the file system.
_MOVERS = 16


def _file_system(spark: SparkSession, folder: str):
    """The folder's Hadoop path, its file system and the class of paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = make(folder.rstrip("/"))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, size, modified`` (ms) of the ``.txt`` files in the folder root that aren't empty.

    Spark's tasks look the files up, so a folder of very many costs the driver one listing.
    """
    path, fs, _ = _file_system(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], "source_file string, size long, modified long")
    root = fs.makeQualified(path).toString() + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{TXT_SUFFIX}")
    files = reader.load(folder).select(
        F.substring("path", len(root) + 1, 1 << 20).alias("source_file"),
        F.col("length").alias("size"),
        F.unix_millis("modificationTime").alias("modified"),
    )
    return files.filter(~F.col("source_file").contains("/"))


def all_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """``(name, size, modification time ms)`` of the files in a folder and, with their path, of those below it."""
    root, fs, _ = _file_system(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    folders = [("", root)]
    while folders:
        prefix, path = folders.pop()
        for st in fs.listStatus(path):
            name = prefix + st.getPath().getName()
            if st.isDirectory():
                folders.append((name + "/", st.getPath()))
            else:
                out.append((name, int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def check_readable(spark: SparkSession, folder: str) -> None:
    """Spark skips files whose names start with ``_`` or ``.``; this raises an error that names such ``.txt`` files."""
    _, fs, make = _file_system(spark, folder)
    found = fs.globStatus(make(f"{folder.rstrip('/')}/[_.]*{TXT_SUFFIX}")) or []
    if hidden := sorted(st.getPath().getName() for st in found if st.isFile()):
        raise ValueError(f"these files can't be read under their names: {', '.join(hidden)}")


def read_lines(spark: SparkSession, folder: str, numbered: bool = False, names: list[str] | None = None) -> DataFrame:
    """Every line of the ``.txt`` files in the folder root, or of those with ``names``: ``source_file, raw``, and ``line_no`` if ``numbered``.

    Reads with a root-level glob, so files in sub-folders are never read. Returns an empty frame when the
    folder holds no such file. Only a line feed ends a line, and lines count from 1. Of ``names``, no other file is opened.
    """
    check_readable(configure(spark), folder)
    _, fs, make = _file_system(spark, folder)
    paths = [f"{folder.rstrip('/')}/*{TXT_SUFFIX}"]
    if names is not None:
        paths = [f"{folder.rstrip('/')}/{_GLOB_SIGNS.sub(r'\\\g<0>', name)}" for name in names]
    elif not fs.globStatus(make(paths[0])):
        paths = []
    if not paths:
        return spark.createDataFrame([], "source_file string, raw string" + ", line_no long" * numbered)
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("raw"))
    return _numbered(text, lines) if numbered else lines


def _numbered(text: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no``, their place in their file, however Spark divides the files for reading.

    A large file is read in blocks by several tasks, each of which sees its lines in order. A first pass only counts the lines of
    every block; a line's number is its place in the block after the lines of the blocks before it. Each task gets the
    table of blocks, which has a row per file or, for large ones, per ``spark.sql.files.maxPartitionBytes``.
    """
    seen = F.monotonically_increasing_id().alias("_seen")
    block = [F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("_block")]
    blocks = text.select(*block, seen).groupBy("source_file", "_block").agg(F.min("_seen").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = text.select(*block, F.col("value").alias("raw"), seen).join(F.broadcast(starts), ["source_file", "_block"])
    return placed.select(*lines.columns, (F.col("_before") + F.col("_seen") - F.col("_first") + 1).alias("line_no"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``source_file, raw`` rows as landing files into ``folder``, each file's lines in ascending order.

    Names may hold sub-folders. Spark writes the files to a new folder beside them, from which they are moved to their names one by
    one, so a reader never meets half a file. An existing file of the same name raises an error. With a column ``landed_at`` the
    files get that modification time.
    """
    spark = lines.sparkSession
    root, fs, make = _file_system(spark, folder)
    aside = f"{folder.rstrip('/')}.writing-{uuid.uuid4().hex}"
    rows = lines.select(F.col("source_file").alias("file"), "raw")
    rows.repartition("file").sortWithinPartitions("file", "raw").write.partitionBy("file").option("lineSep", "\n").text(aside)
    times = {}
    if "landed_at" in lines.columns:
        stamp = F.unix_millis(F.max(F.col("landed_at").cast("timestamp")))
        times = dict(lines.groupBy("source_file").agg(stamp).collect())  # one row per file
    fs.mkdirs(root)

    def move(part) -> None:
        path = part.getPath()
        name = unquote(path.getParent().getName().removeprefix("file="))
        target = make(f"{folder.rstrip('/')}/{name}")
        if "/" in name:
            fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(path, target):
            raise FileExistsError(f"{name} is already in {folder}")
        if name in times:
            fs.setTimes(target, times[name], -1)

    with ThreadPoolExecutor(_MOVERS) as movers:
        for _ in movers.map(move, fs.globStatus(make(f"{aside}/file=*/part-*")) or []):
            pass
    fs.delete(make(aside), True)


class Spool:
    """A landing folder of its own: made here, filled with lines, and emptied of what has been loaded.

    Nothing else is ever removed from it: files that others put there stay, and so do those that a load hasn't finished.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.folder = f"{parent.rstrip('/')}/spool-{uuid.uuid4().hex}"
        self._made: set[tuple[str, int, int]] = set()

    def add(self, lines: DataFrame) -> None:
        """Write lines as files, as :func:`write_lines` does."""
        before = set(all_files(self.spark, self.folder))
        write_lines(lines, self.folder)
        names = {r[0] for r in lines.select("source_file").distinct().collect()}  # one row per file
        self._made |= {f for f in set(all_files(self.spark, self.folder)) - before if f[0] in names}

    def remove(self, files: list[tuple[str, int, int]]) -> list[str]:
        """Remove those of ``files`` that were written here and are unchanged since; returns their names."""
        present = set(all_files(self.spark, self.folder))
        _, fs, make = _file_system(self.spark, self.folder)
        gone = []
        for file in sorted(set(files) & self._made & present):
            fs.delete(make(f"{self.folder}/{file[0]}"), False)
            gone.append(file[0])
        return gone


def scan_lines(trip_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows of a line table a folder scan would read: root-level ``.txt`` files only.

    Parsing costs far more than reading. ``partitions`` deals the lines to that many tasks, for a small table
    that is stored as one piece; large tables don't need it.
    """
    name = F.col("source_file")
    kept = ~name.contains("/") & name.endswith(TXT_SUFFIX)
    lines = trip_lines.filter(kept).select("source_file", "raw")
    return lines.repartition(partitions) if partitions else lines
