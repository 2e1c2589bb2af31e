"""Batch and stream ingest over real landing files, including replays and restarts."""

import json
import os

import pytest

from pyspark.sql import functions as F

from legwork.plans import ingest
from legwork.plans.daily_totals import daily_totals, refresh_daily_totals
from legwork.plans.ingest import StopAfter, consume, ingest_batch, ingest_folder
from legwork.plans.quarantine import release_quarantine
from legwork.sources.landing import Spool, all_files, landing_files, read_lines, write_lines
from legwork.sources.store import TripStore, batches_to_merge


def line(job_id, stops=1, driver="d1", start_state="LOADED", **extra):
    # A made-up trip record with `stops` stops, four minutes apart.
    doc = {
        "job_id": job_id,
        "driver_id": driver,
        "start_time": "2024-01-05T08:00:00",
        "start_state": start_state,
        "start_coordinate": [0, 0],
        "end_time": "2024-01-05T12:00:00",
        "end_state": "UNLOADED",
        "end_coordinate": [1, 1],
    }
    for i in range(1, stops + 1):
        doc[f"leg_{i}"] = {
            "arrive_time": f"2024-01-05T09:{i * 4:02d}:00",
            "type": "UNLOAD",
            "leave_time": f"2024-01-05T09:{i * 4 + 2:02d}:00",
            "coordinate": [i, i],
        }
    doc.update(extra)
    return json.dumps(doc)


def write(folder, name, lines, final_newline=True):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + ("\n" if final_newline else ""))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_read_lines_root_txt_only(spark, scratch):
    land = os.path.join(scratch, "in")
    write(land, "a.txt", ["x", "", "y"], final_newline=False)
    write(land, "b.TXT", ["skip"])
    write(land, "c.txt.bak", ["skip"])
    write(land, "archive/d.txt", ["skip"])
    got = rows(read_lines(spark, land), "source_file", "raw")
    assert got == [("a.txt", ""), ("a.txt", "x"), ("a.txt", "y")]
    assert read_lines(spark, os.path.join(scratch, "empty")).count() == 0


def test_batch_loads_once_and_replays_cleanly(spark, scratch):
    land = os.path.join(scratch, "in")
    # Of the accepted lines of job A, the 3-stop text sorts first in t1.txt, so both its copies load.
    write(land, "t1.txt", [line("A", 3), line("A", 3), line("B", 1, start_state="UNLOADED"), "{bad", line("A", 2)])
    write(land, "t2.txt", [line("C", 12), line("A", 5)], final_newline=False)
    store = TripStore(spark, os.path.join(scratch, "store"))
    first = ingest_batch(read_lines(spark, land), store, "land")
    verdicts = rows(first, "source_file", "error_type", "accepted", "loaded")
    assert ("t1.txt", "syntax", False, False) in verdicts
    assert ("t1.txt", "loading", True, True) in verdicts
    loaded = [r for r in first.collect() if r.loaded]
    assert sorted(json.loads(r.raw)["job_id"] for r in loaded) == ["A", "A", "B", "C"]
    jobs = store.read("jobs")
    legs = store.read("legs")
    assert rows(jobs, "job_id") == [("A",), ("B",), ("C",)]
    assert legs.count() == 3 + 1 + 12
    assert store.read("accepted_lines").count() == 6
    assert rows(store.read("rejected_lines"), "error_type") == [("syntax",)]

    again = ingest_batch(read_lines(spark, land), store, "land")
    assert again.filter("loaded").count() == 0
    assert again.count() == first.count()
    assert store.read("jobs").count() == 3 and store.read("legs").count() == 16
    assert store.read("accepted_lines").count() == 6 and store.read("rejected_lines").count() == 1


def test_first_load_wins_and_stores_check_themselves(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    land1, land2 = os.path.join(scratch, "in1"), os.path.join(scratch, "in2")
    write(land1, "t1.txt", [line("A", 1)])
    ingest_batch(read_lines(spark, land1), store, "land1")
    write(land2, "t2.txt", [line("A", 4), line("B", 2)])
    ingest_batch(read_lines(spark, land2), store, "land2")
    assert store.read("legs").filter("job_id = 'A'").count() == 1
    assert store.read("legs").filter("job_id = 'B'").count() == 2


def test_replay_after_failure_matches_clean_run(spark, scratch):
    land = os.path.join(scratch, "in")
    write(land, "t1.txt", [line("A", 2), line("B", 3), line("B", 3)])
    clean = TripStore(spark, os.path.join(scratch, "clean"))
    ingest_batch(read_lines(spark, land), clean, "land")
    failed = TripStore(spark, os.path.join(scratch, "failed"))
    try:
        ingest_batch(read_lines(spark, land), failed, "land", stop_after="jobs")
        raise AssertionError("expected a stop")
    except StopAfter:
        pass
    assert failed.read("legs").count() == 0
    ingest_batch(read_lines(spark, land), failed, "land")
    for table in ["jobs", "legs", "accepted_lines", "rejected_lines"]:
        cols = failed.read(table).columns
        assert rows(failed.read(table), *cols) == rows(clean.read(table), *cols), table


def test_empty_folder_changes_nothing(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    out = ingest_batch(read_lines(spark, os.path.join(scratch, "nothing")), store, "nothing")
    assert out.count() == 0
    assert store.committed("jobs") == {}


def test_all_bad_batch_loads_nothing(spark, scratch):
    land = os.path.join(scratch, "in")
    write(land, "t1.txt", ["{", "[1]", line("A", 2, start_time="2024-01-05T10:00:00")])
    store = TripStore(spark, os.path.join(scratch, "store"))
    out = ingest_batch(read_lines(spark, land), store, "land")
    assert out.filter("accepted").count() == 0 and out.count() == 3
    assert store.read("jobs").count() == 0 and store.read("legs").count() == 0
    assert rows(store.read("rejected_lines"), "error_type") == [("schema",), ("syntax",), ("timings",)]


def test_folder_loads_only_new_files(spark, scratch):
    land = os.path.join(scratch, "in")
    store = TripStore(spark, os.path.join(scratch, "store"))
    write(land, "t.txt", [line("A", 1), "{bad", "[1]"])
    assert [v.count() for v in ingest_folder(spark, land, store)] == [3]
    assert ingest_folder(spark, land, store) == []
    # The same name with other content is a new file.
    write(land, "t.txt", [line("B", 1), line("C", 2), "{worse", "[2]"])
    write(land, "u.txt", [line("D", 1)])
    assert [v.count() for v in ingest_folder(spark, land, store)] == [5]
    assert rows(store.read("jobs"), "job_id") == [("A",), ("B",), ("C",), ("D",)]
    assert store.read("accepted_lines").count() == 4
    # Two batches with two kinds of reject each are readable together.
    assert rows(store.read("rejected_lines"), "error_type") == [("schema",), ("schema",), ("syntax",), ("syntax",)]


def test_finished_batch_writes_nothing_again(spark, scratch):
    land = os.path.join(scratch, "in")
    write(land, "t.txt", [line("A", 1), "{bad"])
    root = os.path.join(scratch, "store")
    store = TripStore(spark, root)
    ingest_batch(read_lines(spark, land), store, "one").count()
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)
    again = ingest_batch(read_lines(spark, land), store, "one")
    assert again.count() == 2 and again.filter("loaded").count() == 0
    assert files == sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


def test_hidden_names_raise(spark, scratch):
    write(scratch, "_a.txt", ["x"])
    with pytest.raises(ValueError, match="_a.txt"):
        read_lines(spark, scratch)


def test_files_hold_the_lines_written(spark, scratch):
    land = os.path.join(scratch, "in")
    # Odd names and lines, made up for the test; code-point order differs from UTF-16 order for the last two.
    lines = [("a b%=é.txt", t) for t in ("z\r", "", "a", "a", " pad ", "\uffee", "\U0001f69a")] + [("archive/x.txt", "deep"), ("b.TXT", "other")]
    frame = spark.createDataFrame(lines, "source_file string, raw string").repartition(3)
    write_lines(frame, land)
    with open(os.path.join(land, "a b%=é.txt"), encoding="utf-8", newline="") as fh:
        assert fh.read() == "".join(t + "\n" for t in ("", " pad ", "a", "a", "z\r", "\uffee", "\U0001f69a"))
    assert [name for name, _, _ in all_files(spark, land)] == ["a b%=é.txt", "archive/x.txt", "b.TXT"]
    assert os.listdir(scratch) == ["in"]
    with pytest.raises(FileExistsError):
        write_lines(frame, land)


def test_line_numbers_of_divided_files(spark, scratch):
    files = {"a.txt": [f"{i} " + "x" * (i % 40) for i in range(3000)], "b.txt": ["", "", "y\r", ""], "c.txt": ["only"]}
    for name, texts in files.items():
        write(scratch, name, texts)
    want = sorted((name, i + 1, t) for name, texts in files.items() for i, t in enumerate(texts))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for most in (before, "10000", "777"):
            spark.conf.set(size, most)
            got = read_lines(spark, scratch, numbered=True)
            assert most == before or got.rdd.getNumPartitions() > 5
            assert sorted((r.source_file, r.line_no, r.raw) for r in got.collect()) == want
        assert read_lines(spark, scratch, True, ["b.txt"]).count() == 4
    finally:
        spark.conf.set(size, before)


def made_up_spool(spark, scratch):
    spool = Spool(spark, scratch)
    lines = [("a.txt", line("A", 1)), ("a.txt", "{bad"), ("b.txt", "[1]"), ("b.TXT", "skipped"), ("old/c.txt", line("C", 1))]
    spool.add(spark.createDataFrame(lines, "source_file string, raw string"))
    return spool


def test_spool_is_emptied_of_what_was_loaded(spark, scratch):
    spool, store = made_up_spool(spark, scratch), TripStore(spark, os.path.join(scratch, "store"))
    write(spool.folder, "theirs.txt", [line("D", 1)])
    got = rows(consume(spool, store), "source_file", "lines", "accepted", "removed")
    # The file that someone else put there is loaded, but not removed.
    assert got == [
        ("a.txt", 2, 1, True),
        ("b.TXT", 0, 0, False),
        ("b.txt", 1, 0, True),
        ("old/c.txt", 0, 0, False),
        ("theirs.txt", 1, 1, False),
    ]
    assert [name for name, _, _ in all_files(spark, spool.folder)] == ["b.TXT", "old/c.txt", "theirs.txt"]
    assert rows(store.read("rejected_lines"), "source_file", "line_no") == [("a.txt", 2), ("b.txt", 1)]
    assert rows(store.read("jobs"), "job_id") == [("A",), ("D",)]
    assert rows(consume(spool, store), "removed") == [(False,)] * 3


@pytest.mark.parametrize("step", ["jobs", "load"])
def test_stopped_run_keeps_every_file(spark, scratch, step):
    spool, store = made_up_spool(spark, scratch), TripStore(spark, os.path.join(scratch, "store"))
    before = all_files(spark, spool.folder)
    with pytest.raises(StopAfter):
        consume(spool, store, stop_after=step)
    assert all_files(spark, spool.folder) == before
    # It arrived after the run that listed its files.
    spool.add(spark.createDataFrame([("new.txt", line("N", 1))], "source_file string, raw string"))
    consume(spool, store)
    assert [name for name, _, _ in all_files(spark, spool.folder)] == ["b.TXT", "old/c.txt"]
    assert rows(store.read("jobs"), "job_id") == [("A",), ("N",)] and store.read("legs").count() == 2


def test_file_that_arrives_during_the_run_stays(spark, scratch, monkeypatch):
    spool, store = made_up_spool(spark, scratch), TripStore(spark, os.path.join(scratch, "store"))
    finish = store.write_batch

    def late(table, batch, df):
        if table == "legs":
            spool.add(spark.createDataFrame([("late.txt", line("L", 1))], "source_file string, raw string"))
        return finish(table, batch, df)

    monkeypatch.setattr(store, "write_batch", late)
    consume(spool, store)
    assert [name for name, _, _ in all_files(spark, spool.folder)] == ["b.TXT", "late.txt", "old/c.txt"]


def test_merged_batches_keep_their_rows(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    for name, texts in {"one": [line("A", 1), "{bad", "[1]"], "two": [line("B", 2), line("A", 3), "{bad"]}.items():
        write(os.path.join(scratch, name), "t.txt", texts)
        ingest_batch(read_lines(spark, os.path.join(scratch, name)), store, name)
    tables = ["jobs", "legs", "accepted_lines", "rejected_lines"]
    before = {t: rows(store.read(t), *store.read(t).columns) for t in tables}
    # A merge that stopped before its rows were written changes nothing.
    store.start_replacement("legs", "merged", ["one", "two"])
    assert rows(store.read("legs"), *store.read("legs").columns) == before["legs"]
    assert all(store.merge_batches(t) for t in tables)
    assert not any(store.merge_batches(t) for t in tables)
    for t in tables:
        assert len(store.current(t)) == 1 and sorted(store.committed(t)) == ["one", "two"]
        assert rows(store.read(t), *store.read(t).columns) == before[t], t
    assert ingest_batch(read_lines(spark, os.path.join(scratch, "one")), store, "one").filter("loaded").count() == 0
    assert rows(store.read("legs"), *store.read("legs").columns) == before["legs"]


def test_few_batches_stay_after_many_small_ones():
    sizes, rewritten = {}, 0
    for i in range(1000):
        sizes[f"b{i}"] = 10
        if taken := batches_to_merge(sizes, file_bytes=100):
            total = sum(sizes.pop(b) for b in taken)
            rewritten += total
            sizes[f"m{i}"] = total
        assert len(sizes) <= 20
    assert sum(sizes.values()) == 10_000
    assert rewritten <= 20 * 10_000


def test_quarantine_releases_what_laxer_rules_accept(spark, scratch):
    land = os.path.join(scratch, "in")
    # Numeric text is a coordinate under the lenient rules only.
    lax = line("B", 2, start_coordinate=["0", 0])
    write(land, "t.txt", [line("A", 1), lax, lax, "{bad"])
    store = TripStore(spark, os.path.join(scratch, "store"))
    ingest_batch(read_lines(spark, land), store, "strict", "strict")
    assert rows(store.read("jobs"), "job_id") == [("A",)]
    out = release_quarantine(store)
    assert rows(out, "strict_error_type", "error_type", "released", "loaded") == [
        ("schema", None, True, True),
        ("schema", None, True, True),
        ("syntax", "syntax", False, False),
    ]
    assert rows(store.read("jobs"), "job_id") == [("A",), ("B",)] and store.read("legs").count() == 3
    assert store.read("accepted_lines").count() == 3
    assert rows(store.read("rejected_lines"), "raw", "error_type") == [("{bad", "syntax")]
    batches = store.current("rejected_lines")
    assert rows(release_quarantine(store), "released", "loaded") == [(False, False)]
    assert store.current("rejected_lines") == batches


def test_daily_totals_follow_each_batch(spark, scratch):
    store = TripStore(spark, os.path.join(scratch, "store"))
    write(os.path.join(scratch, "one"), "t.txt", [line("A", 2)])
    late = line("B", 1, start_time="2024-01-04T23:00:00")
    write(os.path.join(scratch, "two"), "u.txt", [late, line("A", 5)])
    for name in ("one", "two"):
        ingest_batch(read_lines(spark, os.path.join(scratch, name)), store, name)
        assert refresh_daily_totals(store) == [name]
        assert refresh_daily_totals(store) == []
    columns = ["sdate", "jobs", "stops", "dwell_s", "changed"]
    both = [("2024-01-04", 1, 0, 0.0, True), ("2024-01-05", 1, 3, 360.0, True)]
    assert [(str(r[0]), *r[1:]) for r in rows(daily_totals(store, "two"), *columns)] == both
    assert [r[-1] for r in rows(daily_totals(store, "one"), *columns)] == [False, True]


def test_a_clean_run_parses_each_line_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "parse_lines", None)  # the second parse, of lines already judged
    lines = spark.createDataFrame([("a.txt", line("A", 3)), ("a.txt", "{bad"), ("b.txt", line("A", 2))], "source_file string, raw string")
    store = TripStore(spark, os.path.join(scratch, "store"))
    ingest_batch(lines, store, "land")
    assert rows(store.read("jobs"), "job_id", "driver_id") == [("A", "d1")]
    assert rows(store.read("legs"), "leg_id", "xcoord") == [("A_1", 1.0), ("A_2", 2.0), ("A_3", 3.0)]


def test_a_replay_judges_no_line_again(spark, scratch):
    lines = spark.createDataFrame([("a.txt", line("A", 3)), ("a.txt", "{bad"), ("b.txt", line("B"))], "source_file string, raw string")
    store = TripStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(StopAfter):
        ingest_batch(lines, store, "land", stop_after="jobs")
    unread = lines.withColumn("raw", F.when(F.length("raw") > 0, F.raise_error(F.lit("read again"))))
    ingest_batch(unread, store, "land")
    assert rows(store.read("jobs"), "job_id") == [("A",), ("B",)]
    assert rows(store.read("legs"), "leg_id") == [("A_1",), ("A_2",), ("A_3",), ("B_1",)]
    assert store.read("accepted_lines").count() == 2 and store.read("rejected_lines").count() == 1


def test_only_the_named_files_are_opened(spark, scratch):
    land = os.path.join(scratch, "in")
    names = ["a[1]*.txt", "a1x.txt", "b {c}.txt", "d%20?.txt"]
    for name in names:
        write(land, name, [name])
    for some in (names[:1], names[2:]):
        lines = read_lines(spark, land, True, some)
        assert rows(lines, "raw", "line_no") == sorted((n, 1) for n in some)
        assert len(lines.inputFiles()) == len(some)


def test_day_report_counts_archived_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "batch_verdicts", lambda *_: None)  # the verdict of each line, which the counts don't need
    lines = [("a.txt", "2024-01-05", line("A", 2)), ("a.txt", "2024-01-05", "{bad"), ("b.txt", "2024-01-06", line("A", 3)), ("b.txt", "2024-01-06", line("B", 1))]
    frame = spark.createDataFrame(lines, "source_file string, landed_at string, raw string")
    got = ingest.ingest_by_day(frame, TripStore(spark, os.path.join(scratch, "store")))
    assert [(str(r[0]), *r[1:]) for r in got.collect()] == [("2024-01-05", 2, 1, 1, 2), ("2024-01-06", 2, 0, 1, 1)]


def test_folder_listing_asks_the_file_system_once(spark, scratch, monkeypatch):
    client = type(spark.sparkContext._gateway._gateway_client)
    send, sent = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda self, *a, **k: sent.append(a) or send(self, *a, **k))
    calls = []
    for files in (3, 90):
        land = os.path.join(scratch, f"in{files}")
        write(land, "old/b.txt", ["skip"])
        for i in range(files):
            write(land, f"{i} %é.txt", [str(i)])
        sent.clear()
        found = landing_files(spark, land).collect()
        calls.append(len(sent))
        assert sorted(r["source_file"] for r in found) == sorted(f"{i} %é.txt" for i in range(files))
        status = os.stat(os.path.join(land, "0 %é.txt"))
        assert {(r["size"], r["modified"]) for r in found if r["source_file"][0] == "0"} == {(status.st_size, status.st_mtime_ns // 1_000_000)}
    assert calls[1] < calls[0] + 90


def test_lines_of_a_day_are_judged_by_several_tasks(spark, scratch, monkeypatch):
    tasks = []
    count = lambda lines, *_: tasks.append(lines.select("raw", F.spark_partition_id().alias("task")).filter("raw > ''").select("task").distinct().count())
    monkeypatch.setattr(ingest, "ingest_batch", count)
    text = F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(16)))
    stored = spark.range(0, 12000, 1, 1).select(F.lit("a.txt").alias("source_file"), F.lit("2024-01-05").alias("landed_at"), text.alias("raw"))
    ingest.ingest_by_day(stored, TripStore(spark, os.path.join(scratch, "store")))
    assert tasks[0] > 1
