"""Repeated passages of lines, found with a distributed suffix array over line ids.

Every text is a sequence of line ids. Prefix doubling ranks the suffixes of all sequences by their first 1, 2, 4, ...
lines: in each round a suffix's rank and that of the suffix as many lines further on are sorted as a pair. Suffixes that share
a prefix are neighbours in that order and form an interval; the prefix they share is a run of lines that the corpus
holds more than once. The run stays whole where it comes first and is deleted from all later places.

Lines that occur once can't be in such a run, and end a sequence. Only runs with enough words matter, so ranks need to tell
apart no more lines than that many words can fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.frames import settled, words

DOC = ["doc_id", "text_hash"]


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line`` (its place), ``id`` (a hash) and ``n`` (words) of every line with a word."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "t"))
    rows = rows.select(*DOC, "line", F.xxhash64("t").alias("id"), F.size(words(F.col("t"))).alias("n"))
    return rows.filter("n > 0")


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Unbroken runs of repeated lines with ``min_words`` words or more, as ``run`` and ``i`` (place in the run) added to the lines."""
    lines = settled(lines)
    counts = settled(lines.groupBy("id").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("id"))
    # Dealt by text once, for the copies of a row and for all windows.
    lines = lines.repartition(*DOC).dropDuplicates([*DOC, "line"])
    lines = lines.withColumn("seq", F.row_number().over(Window.partitionBy(*DOC).orderBy("line")))
    repeated = lines.join(counts, "id")
    in_doc = Window.partitionBy(*DOC).orderBy("seq")
    runs = repeated.withColumn("run", F.col("seq") - F.row_number().over(in_doc))
    in_run = Window.partitionBy(*DOC, "run")
    runs = runs.withColumn("i", F.row_number().over(in_run.orderBy("seq"))).withColumn("run_words", F.sum("n").over(in_run))
    return runs.filter(F.col("run_words") >= min_words).select(*DOC, "run", "i", "line", "n", "id")


def _ranked(suffixes: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """``suffixes`` with ranks ``r0, r1, ...`` by their first 1, 2, 4, ... lines, and the number of these."""
    rows = settled(suffixes.withColumnRenamed("id", "r0"))
    ahead = Window.partitionBy(*DOC, "run").orderBy("i")
    level = 0
    while 2 ** (level + 1) <= min_words:
        now, later = f"r{level}", f"r{level + 1}"
        pairs = rows.withColumn("next", F.coalesce(F.lead(now, 2**level).over(ahead), F.lit(-(1 << 63))))
        # After a sort, ids that rise from partition to partition are ranks; gaps between them don't matter.
        order = pairs.select(now, "next").distinct().orderBy(now, "next")
        order = settled(order.withColumn(later, F.monotonically_increasing_id()))
        rows = settled(pairs.join(order, [now, "next"]).drop("next"))
        level += 1
    return rows, level + 1


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, text_hash`` and ``lines``, the places of the lines to delete, for each text with a later copy.

    A line goes if it lies in a run of whole lines with at least ``min_words`` words that is also found earlier, in a text with
    a smaller ``doc_id`` or further up in its own. It stays if it also belongs to a run that comes first there: where copies
    overlap, the first one is kept whole. Rows equal in both
    ``doc_id`` and text count as one text. Blank lines neither count nor end a run.
    """
    rows, levels = _ranked(_stretches(_lines(docs), min_words), min_words)
    ranks = [f"r{k}" for k in range(levels)]
    # An interval begins where a prefix has enough words. A repeated run is covered by its shortest parts with enough
    # words: those that lose too much without their last line, and those that do without their first.
    reach = Window.partitionBy(*DOC, "run").orderBy("i").rowsBetween(0, min_words - 1)
    rows = rows.withColumn("_next", F.collect_list(F.struct("n", "line", F.array(*ranks).alias("r"))).over(reach))

    def longer(a: Column, x: Column) -> Column:
        words = a["words"] + x["n"]
        shortest = (a["words"] < min_words) | (words - F.col("n") < min_words)
        found = F.when((words >= min_words) & shortest, F.array(a["lines"] + 1)).otherwise(F.array().cast("array<int>"))
        return F.struct((a["lines"] + 1).alias("lines"), words.alias("words"), F.concat(a["found"], found).alias("found"))

    start = F.struct(
        F.lit(0).alias("lines"), F.lit(0).cast("long").alias("words"), F.array().cast("array<int>").alias("found")
    )
    rows = rows.select("*", F.explode(F.aggregate("_next", start, longer, lambda a: a["found"])).alias("length"))
    rows = rows.withColumn("_k", F.floor(F.log2("length")).cast("int"))
    # The lines of a part are two overlapping powers of two.
    head = F.get(F.array(*ranks), F.col("_k"))
    tail = F.get(F.get("_next", F.col("length") - F.pow(F.lit(2), F.col("_k")).cast("int"))["r"], F.col("_k"))
    span = F.transform(F.slice("_next", F.lit(1), F.col("length")), lambda x: x["line"])
    rows = settled(rows.select(*DOC, "line", "length", head.alias("head"), tail.alias("tail"), span.alias("span")))
    place = F.struct(*DOC, "line")
    firsts = rows.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    firsts = settled(firsts.filter(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    copies = rows.join(firsts, ["length", "head", "tail"]).withColumn("_first", place.eqNullSafe(F.col("first")))
    lines = copies.select(*DOC, "_first", F.explode("span").alias("line")).groupBy(*DOC, "line").agg(F.bool_or("_first").alias("kept"))
    gone = lines.filter("not kept")
    return gone.groupBy(*DOC).agg(F.array_sort(F.collect_list("line")).alias("lines"))


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the later copies of repeated runs of lines cut from ``text``, and the number of lines cut in ``lines_cut``.

    All rows stay, one whose lines are all cut with an empty text, and a null text stays null. A column
    ``lines_cut`` of ``docs`` is replaced.
    """
    runs = settled(repeated_runs(docs, min_words)).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_cut")
    )
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    rows = hashed.join(runs, (hashed["_text_hash"] == runs["_hash"]) & hashed["doc_id"].eqNullSafe(runs["_id"]), "left")
    rest = F.filter(F.split("text", "\n"), lambda t, i: ~F.array_contains("_cut", i))
    return rows.withColumns(
        {
            "text": F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")),
            "lines_cut": F.coalesce(F.size("_cut"), F.lit(0)),
        }
    ).drop("_id", "_hash", "_cut", "_text_hash")
