"""Durations between wall-clock times."""

from pyspark.sql import functions as F

from legwork.functions.times import seconds_between, whole_minute_hours


def test_durations_ignore_the_session_time_zone(spark):
    times = [
        ("2024-03-10 02:30:00", "2024-03-10 03:15:30.5", 2730.5, 45 / 60),
        ("2024-03-31 03:00:00", "2024-03-31 01:59:30", -3630.0, -1.0),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", 7200.0, 2.0),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.createDataFrame([t[:2] for t in times], "a string, b string")
            a, b = (F.col(c).cast("timestamp_ntz") for c in "ab")
            got = rows.select(seconds_between(a, b), whole_minute_hours(a, b)).collect()
            assert [tuple(r) for r in got] == [t[2:] for t in times], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
