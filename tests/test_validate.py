"""Line verdicts: hand-made edge cases, and every test-table line against a plain statement of the rules."""

import json
import os

import pytest
from brute_rules import verdict
from pyspark.sql import functions as F

from legwork.operators import validate as V
from legwork.plans import queries as Q


def trip(**changes):
    # A made-up trip; each case below changes one thing.
    doc = {
        "job_id": "j1",
        "driver_id": "d1",
        "start_time": "2024-01-05T08:00:00",
        "start_state": "LOADED",
        "start_coordinate": [0, 0],
        "leg_1": {"arrive_time": "2024-01-05T09:00:00", "type": "UNLOAD", "leave_time": "2024-01-05T09:30:00", "coordinate": [3, 4]},
        "end_time": "2024-01-05T11:30:00",
        "end_state": "UNLOADED",
        "end_coordinate": [0, 0],
    }
    doc.update(changes)
    return json.dumps({k: v for k, v in doc.items() if v is not None})


STOP = {"arrive_time": "2024-01-05T09:00:00", "type": "LOAD", "leave_time": "2024-01-05T09:30:00", "coordinate": [3, 4]}
STOP2 = {"arrive_time": "2024-01-05T10:00:00", "type": "LOAD", "leave_time": "2024-01-05T10:10:00", "coordinate": [1, 1]}
STOP3 = {"arrive_time": "2024-01-05T10:20:00", "type": "LOAD", "leave_time": "2024-01-05T10:30:00", "coordinate": [2, 2]}


def stops(n):
    out = {}
    for i in range(1, n + 1):
        out[f"leg_{i}"] = {
            "arrive_time": f"2024-01-05T{8 + i // 6:02d}:{(i % 6) * 10:02d}:01",
            "type": "LOAD",
            "leave_time": f"2024-01-05T{8 + i // 6:02d}:{(i % 6) * 10 + 5:02d}:00",
            "coordinate": [i, i],
        }
    return out


BASE = trip()
CASES = [
    # name, raw, lenient verdict, strict verdict
    ("valid", BASE, None, None),
    ("blank", "", "syntax", "syntax"),
    ("spaces", "   ", "syntax", "syntax"),
    ("truncated", BASE[:-1], "syntax", "syntax"),
    ("single quotes", BASE.replace('"', "'"), "syntax", "syntax"),
    ("trailing text", BASE + " x", "syntax", "syntax"),
    ("two objects", BASE + BASE, "syntax", "syntax"),
    ("NaN", trip(start_coordinate=[0, 0]).replace("[0, 0]", "[NaN, 0]", 1), "syntax", "syntax"),
    ("byte-order mark", "﻿" + BASE, "syntax", "syntax"),
    ("array", "[1]", "schema", "schema"),
    ("number", "3", "schema", "schema"),
    ("null", "null", "schema", "schema"),
    ("numeric job id", trip(job_id=5), "schema", "schema"),
    ("null driver", BASE.replace('"d1"', "null"), "schema", "schema"),
    ("no leg_1", trip(leg_1=None, leg_2=STOP), "schema", "schema"),
    ("unknown key", trip(notes="x"), "schema", "schema"),
    ("unknown stop field", trip(leg_1=dict(STOP, extra=1)), "schema", "schema"),
    ("3-item coordinate", trip(start_coordinate=[1, 2, 3]), "schema", "schema"),
    ("null coordinate item", trip(start_coordinate=[None, 2]), "schema", "schema"),
    ("unreal date", trip(start_time="2024-02-30T08:00:00"), "schema", "schema"),
    ("bad time text", trip(start_time="yesterday"), "schema", "schema"),
    ("mixed offsets", trip(start_time="2024-01-05T08:00:00Z"), "schema", "schema"),
    ("256-character id", trip(job_id="x" * 256), "schema", "schema"),
    ("wrong-case state", trip(start_state="LOaDED"), "schema", "schema"),
    ("wrong-case stop type", trip(leg_1=dict(STOP, type="unLoad")), "schema", "schema"),
    ("numeric text coordinate", trip(start_coordinate=["3.5", 1]), None, "schema"),
    ("date-only end", trip(end_time="2024-01-06"), None, "schema"),
    ("20 stops", trip(**stops(20)), None, None),
    ("21 stops", trip(**stops(21)), "legs", "legs"),
    ("gap", trip(leg_3=STOP3), "legs", "legs"),
    ("leg_0", trip(leg_0=STOP), "legs", "legs"),
    ("leg_02", trip(leg_02=STOP), "legs", "legs"),
    ("leg_1leg_2", trip(leg_1leg_2=STOP), "legs", "legs"),
    ("leg_1 twice", BASE[:-1] + ', "leg_1": ' + json.dumps(STOP) + "}", None, "legs"),
    ("start after first arrival", trip(start_time="2024-01-05T09:00:01"), "timings", "timings"),
    ("end before start", trip(end_time="2024-01-05T07:59:59"), "timings", "timings"),
    ("two stops end before last departure", trip(leg_2=STOP2, end_time="2024-01-05T10:05:00"), "timings", "timings"),
    ("three stops late middle", trip(leg_2=dict(STOP2, leave_time="2024-01-05T10:21:00"), leg_3=STOP3), "timings", "timings"),
    ("one stop end before departure", trip(end_time="2024-01-05T09:10:00"), None, "timings"),
    ("leg 1 leaves after leg 2 arrives", trip(leg_2=dict(STOP2, arrive_time="2024-01-05T09:20:00")), None, "timings"),
    ("departure before arrival", trip(leg_1=dict(STOP, leave_time="2024-01-05T08:30:00")), None, "timings"),
    ("unloaded start unloads first", trip(start_state="UNLOADED"), "loading", "loading"),
    ("trailing CR", BASE + "\r", None, None),
    ("padding blanks", "  " + BASE + "  ", None, None),
    ("zero coordinates", trip(leg_1=dict(STOP, coordinate=[0, -1])), None, None),
    (
        "offsets and milliseconds",
        trip(
            start_time="2024-01-05T08:00:00.123+08:00",
            end_time="2024-01-05 03:30Z",
            leg_1=dict(STOP, arrive_time="2024-01-05T09:00:00+08:00", leave_time="2024-01-05T09:30:00+08:00"),
        ),
        None,
        None,
    ),
    ("coordinate in quotes", trip(start_coordinate="[0, 0]"), "schema", "schema"),
    ("trip in quotes", json.dumps(BASE), "schema", "schema"),
    ("stop in quotes", trip(leg_1=json.dumps(STOP)), "schema", "schema"),
    ("number beyond a double", BASE.replace("[0, 0]", "[1e999, 0]", 1), None, None),
    ("text Infinity", trip(start_coordinate=["Infinity", 0]), "schema", "schema"),
    ("text Infinity beside the number", BASE.replace("[0, 0]", '["Infinity", 1e999]', 1), "schema", "schema"),
    ("text with an exponent", trip(start_coordinate=["1e5", 0]), "schema", "schema"),
    ("numbers with exponents", BASE.replace("[0, 0]", "[1e40, -1.5E-30]", 1), None, None),
    ("offset of 25 hours", trip(start_time="2024-01-05T08:00:00+25:00"), "schema", "schema"),
    ("quotes and backslashes in ids", trip(job_id='a"\\,"leg_1":{', driver_id="\\"), None, None),
    ("leg_100", trip(leg_100=STOP2), "legs", "legs"),
    ("escaped key", BASE.replace('"job_id"', '"job\\u005fid"'), None, None),
]


@pytest.mark.parametrize("rules", [V.LENIENT, V.STRICT])
def test_edge_cases(spark, rules):
    rows = [(f"f{i}.txt", raw) for i, (_, raw, _, _) in enumerate(CASES)]
    got = {r.source_file: r for r in V.classify(spark.createDataFrame(rows, "source_file string, raw string"), rules).collect()}
    for i, (name, raw, lenient, strict) in enumerate(CASES):
        want = lenient if rules == V.LENIENT else strict
        row = got[f"f{i}.txt"]
        assert row.error_type == want, name
        assert row.accepted == (want is None or (want == "loading" and rules == V.LENIENT)), name
        assert verdict(raw, rules == V.STRICT) == want, f"plain rules disagree on {name}"


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("rules", [V.LENIENT, V.STRICT])
def test_every_line_matches_plain_rules(spark, rules, table_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_dir)
    classified = Q.classify_lines(spark, folder) if rules == V.LENIENT else Q.classify_lines_strict(spark, folder)
    rows = classified.collect()
    assert rows
    bad = [(r.raw[:120], r.error_type, verdict(r.raw, rules == V.STRICT)) for r in rows if r.error_type != verdict(r.raw, rules == V.STRICT)]
    assert not bad, bad[:5]


def test_laws(spark, data_dir):
    lenient = Q.classify_lines(spark, data_dir)
    strict = Q.classify_lines_strict(spark, data_dir)
    scanned = Q.scan_lines(spark, data_dir)
    assert lenient.count() == scanned.count() == strict.count()
    assert Q.split_accepted(spark, data_dir).count() + Q.split_rejected(spark, data_dir).count() == scanned.count()
    assert Q.split_rejected(spark, data_dir).filter(F.col("error_type") == "loading").count() == 0
    both = lenient.filter("accepted").select("source_file", "raw").distinct()
    strict_ok = strict.filter("accepted").select("source_file", "raw").distinct()
    assert strict_ok.subtract(both).count() == 0
    only = Q.lenient_only_accepted(spark, data_dir)
    assert only.filter(F.col("strict_error_type").isNull()).count() == 0
    assert lenient.filter("accepted").count() - strict.filter("accepted").count() == only.count()


def test_stage_outputs(spark, data_dir):
    syntax = Q.validate_syntax(spark, data_dir)
    schema = Q.validate_schema(spark, data_dir)
    legs = Q.validate_legs(spark, data_dir)
    timings = Q.validate_timings(spark, data_dir)
    loading = Q.validate_loading(spark, data_dir)
    assert schema.count() == syntax.filter("syntax_ok").count()
    assert legs.count() == schema.filter("schema_ok").count()
    assert timings.count() == legs.filter("legs_ok").count()
    assert loading.count() == timings.filter("timings_ok").count()
    strict_schema = Q.validate_schema_strict(spark, data_dir)
    joined = schema.withColumnRenamed("schema_ok", "lenient").join(
        strict_schema.withColumnRenamed("schema_ok", "strict").dropDuplicates(["source_file", "raw"]),
        ["source_file", "raw"],
    )
    assert joined.filter(F.col("strict") & ~F.col("lenient")).count() == 0


def test_verdicts_ignore_key_order_and_spacing(spark, data_dir):
    import random

    rnd = random.Random(3)
    accepted = Q.split_accepted(spark, data_dir).collect()
    originals, variants = [], []
    def repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    for i, row in enumerate(accepted):
        try:
            doc = json.loads(row.raw, object_pairs_hook=repeats)
        except ValueError:
            continue
        items = list(doc.items())
        rnd.shuffle(items)
        originals.append((f"o{i}", row.raw))
        variants.append((f"o{i}", json.dumps(dict(items), indent=rnd.choice([None, 1]), ensure_ascii=rnd.random() < 0.5).replace("\n", " ")))
    schema = "source_file string, raw string"
    for rules in (V.LENIENT, V.STRICT):
        a = {r.source_file: r.error_type for r in V.classify(spark.createDataFrame(originals, schema), rules).collect()}
        b = {r.source_file: r.error_type for r in V.classify(spark.createDataFrame(variants, schema), rules).collect()}
        assert a == b


@pytest.mark.parametrize("repeats, expected", [(3_000, "schema"), (200_000, "syntax")])
def test_very_long_stop_key_gets_a_verdict(spark, repeats, expected):
    # A made-up line whose one key repeats a stop name; the parser itself refuses names over 50,000 characters.
    lines = spark.createDataFrame([("t.txt", '{"%s": 1}' % ("leg_1" * repeats))], "source_file string, raw string")
    for rules in (V.LENIENT, V.STRICT):
        assert [r.error_type for r in V.classify(lines, rules).collect()] == [expected]


def test_common_form_and_general_parser_read_the_same(spark, data_dir):
    """Most lines are read at once. With an escape in one key the same trip takes the general way, and every column agrees."""
    # Trips made up for this test.
    gap = {k: v for k, v in stops(3).items() if k != "leg_2"}
    twice = trip()[:-1] + ', "job_id": "j2"}'
    field_twice = trip().replace('"type": "UNLOAD"', '"arrive_time": "2024-01-05T09:10:00"', 1)
    made = [
        trip(),
        trip(**stops(20)),
        trip(**gap),
        twice,
        field_twice,
        trip(end_state=None),
        trip(start_coordinate=[-0.0, -0.5]),
        trip(driver_id='d "1" \\ 司'),
        trip(start_time="2024-02-30T08:00:00"),
    ]
    lines = spark.createDataFrame([("made.txt", raw) for raw in made], "source_file string, raw string")
    assert lines.filter(V._is_plain(F.col("raw"))).count() == len(made)
    whole = V._is_plain(F.col("raw")) & F.col("raw").contains('"end_coordinate"')
    lines = lines.unionByName(Q.scan_lines(spark, data_dir).filter(whole))
    assert lines.count() > 4000
    escaped = lines.withColumn("raw", F.replace("raw", F.lit('"end_coordinate"'), F.lit('"end_coordin\\u0061te"')))
    assert escaped.filter(V._is_plain(F.col("raw"))).isEmpty()
    once, general = (V.parse_lines(df).drop("raw") for df in (lines, escaped))
    assert once.exceptAll(general).isEmpty()
    assert general.exceptAll(once).isEmpty()
