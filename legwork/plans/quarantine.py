"""Second chance for quarantined lines, after the rules were relaxed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.validate import LENIENT, classify_with_trip
from legwork.plans.ingest import ingest_batch
from legwork.session import checkpoint_dir, configure
from legwork.sources.store import RELEASE, TripStore

TABLE = "rejected_lines"


def release_quarantine(store: TripStore, rules: str = LENIENT) -> DataFrame:
    """Judge all quarantined lines by ``rules``, load those that pass and keep the rest quarantined.

    Returns a row per quarantined line, repeats kept: ``source_file, raw, strict_error_type`` (the reason it was held
    for), ``error_type`` (the reason now, null if none), ``released`` and ``loaded`` (on every copy of a line that adds
    its job to ``jobs``). Released lines go through the batch ingest and leave the quarantine last, so a run
    that stops halfway loses none; the next run completes it first. When no line passes, nothing is written.
    """
    spark = configure(store.spark)
    checkpoint_dir(spark)
    started = sorted(store.unfinished(TABLE, RELEASE).items())
    release, batches = started[0] if started else (None, sorted(store.current(TABLE)))
    held = store.read(TABLE, batches).withColumnRenamed("error_type", "strict_error_type")
    judged = classify_with_trip(held, rules).select("source_file", "raw", "line_no", "strict_error_type", "error_type", "accepted")
    judged = judged.withColumnRenamed("accepted", "released").checkpoint()
    passed, kept = judged.filter("released"), judged.filter("not released")
    if passed.isEmpty():
        return judged.drop("line_no").withColumn("loaded", F.lit(False))

    release = release or store.start_replacement(TABLE, RELEASE, batches)
    verdicts = ingest_batch(passed, store, f"load-{release}", rules)
    store.write_batch(TABLE, release, kept.select("source_file", "raw", "line_no", F.col("strict_error_type").alias("error_type")))
    winners = verdicts.filter("loaded").select("source_file", "raw", F.lit(True).alias("_loaded")).distinct()
    passed = passed.join(winners, ["source_file", "raw"], "left").withColumn("loaded", F.coalesce("_loaded", F.lit(False)))
    return passed.drop("_loaded").unionByName(kept.withColumn("loaded", F.lit(False))).drop("line_no")
