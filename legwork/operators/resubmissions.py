"""What a trip that was sent again would have changed, had the first load not won."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.geo import euclidean
from legwork.functions.times import seconds_between
from legwork.operators.flatten import to_legs
from legwork.operators.validate import NO_RULES, parse_lines
from legwork.session import checkpoint_dir

VALUES = ["arrive_time", "leave_time", "type", "xcoord", "ycoord"]


def versions(accepted: DataFrame) -> DataFrame:
    """The different texts of each job id: ``job_id, version, source_file, raw``.

    Versions count from 1 in the order of the first file that holds them, then of their text, so that version 1 is the line that a load
    of all files takes.
    """
    texts = accepted.groupBy("job_id", "raw").agg(F.min("source_file").alias("source_file"))
    order = Window.partitionBy("job_id").orderBy("source_file", "raw")
    return texts.select("job_id", F.row_number().over(order).cast("long").alias("version"), "source_file", "raw")


def resubmission_changes(accepted: DataFrame, legs: DataFrame) -> DataFrame:
    """Stop by stop, how each version of a trip differs from what is stored: added, removed and changed stops.

    ``accepted`` has ``job_id, source_file, raw`` of the accepted lines, ``legs`` the stops stored before them. Of a trip without
    stored stops, the stops of version 1 count as stored, as a load adds them. The result has ``job_id, version, leg, change`` and, for
    changed stops, the shifts in seconds and the distance between both places. Lines of trips sent once and not stored before are not parsed.
    """
    checkpoint_dir(accepted.sparkSession)
    sent = versions(accepted).checkpoint()
    stored = legs.join(sent.select("job_id"), "job_id", "left_semi").select("job_id", "leg", *VALUES).checkpoint()
    known = stored.select("job_id").distinct().withColumn("known", F.lit(True))
    of_interest = sent.filter("version = 2").select("job_id").unionByName(known.select("job_id")).distinct()
    lines = sent.join(of_interest, "job_id").join(known, "job_id", "left").select("version", "known", "source_file", "raw")
    new = to_legs(parse_lines(lines, rules=NO_RULES), "version", "known").select("job_id", "version", "known", "leg", *VALUES).checkpoint()

    first = new.filter("version = 1 and known is null").select("job_id", "leg", *VALUES)
    before = F.struct(*VALUES).alias("before")
    kept = stored.unionByName(first).select("job_id", "leg", before)
    # An accepted line has at least one stop, so each version is there.
    expected = new.select("job_id", "version").distinct().join(kept, "job_id")
    found = new.select("job_id", "version", "leg", F.struct(*VALUES).alias("after"))
    both = expected.join(found, ["job_id", "version", "leg"], "full")

    old, now = F.col("before"), F.col("after")
    change = F.when(old.isNull(), "added").when(now.isNull(), "removed").when(~old.eqNullSafe(now), "changed")
    only = lambda value: F.when(F.col("change") == "changed", value)
    shift = lambda name: only(seconds_between(old[name], now[name]))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "job_id",
        "version",
        "leg",
        "change",
        shift("arrive_time").alias("arrive_shift_s"),
        shift("leave_time").alias("leave_shift_s"),
        only(euclidean(old["xcoord"], old["ycoord"], now["xcoord"], now["ycoord"])).alias("dist"),
    )
