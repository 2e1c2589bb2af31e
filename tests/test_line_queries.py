"""Queries over landing lines against plain Python versions computed from the same table."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest
from brute_rules import parse, parse_time, verdict

from legwork.plans import queries as Q


@pytest.fixture(scope="module")
def scanned(data_dir):
    table = pq.read_table(os.path.join(data_dir, "trip_lines.parquet"), columns=["source_file", "raw"]).to_pylist()
    rows = [(r["source_file"], r["raw"]) for r in table if "/" not in r["source_file"] and r["source_file"].endswith(".txt")]
    out = []
    for f, raw in rows:
        v = verdict(raw)
        out.append((f, raw, v, v in (None, "loading")))
    return out


def _job_id(raw):
    return json.loads(raw.strip(" \t\r\n"))["job_id"]


def test_dedup_keeps_smallest_line_per_job(spark, data_dir, scanned):
    winners = {}
    for f, raw, _, ok in scanned:
        if ok:
            j = _job_id(raw)
            winners[j] = min(winners.get(j, (f, raw)), (f, raw))
    got = {r.job_id: (r.source_file, r.raw) for r in Q.dedup_batch_jobs(spark, data_dir).collect()}
    assert got == winners


def plain_rows(raw):
    """The ``jobs`` row and the ``legs`` rows of an accepted line."""
    _, doc, _ = parse(raw)
    wall = lambda text: parse_time(text, False)[0]
    xy = lambda value: tuple(float(v) for v in value)
    job_id = doc["job_id"]
    start, end = (
        (wall(doc[f"{at}_time"]), doc[f"{at}_state"], *xy(doc[f"{at}_coordinate"])) for at in ("start", "end")
    )
    legs = []
    for key, stop in doc.items():
        if key.startswith("leg_"):
            n = int(key[4:])
            times = wall(stop["arrive_time"]), wall(stop["leave_time"])
            legs.append((f"{job_id}_{n}", job_id, n, *times, stop["type"], *xy(stop["coordinate"])))
    return (job_id, doc["driver_id"], *start, *end), legs


@pytest.mark.parametrize("table_dir", ["sf0.01", "odd"])
def test_every_flattened_value(spark, table_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_dir)
    winners = [r.raw for r in Q.dedup_batch_jobs(spark, folder).collect()]
    rows = [plain_rows(raw) for raw in winners]
    assert sorted(map(tuple, Q.flatten_jobs(spark, folder).collect())) == sorted(job for job, _ in rows)
    assert sorted(map(tuple, Q.flatten_legs(spark, folder).collect())) == sorted(leg for _, legs in rows for leg in legs)


def test_rejection_summary_counts(spark, data_dir, scanned):
    want = collections.Counter((f, v) for f, _, v, ok in scanned if not ok)
    got = {(r.source_file, r.error_type): r.lines for r in Q.rejection_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_resubmitted_jobs(spark, data_dir, scanned):
    stored = set(pq.read_table(os.path.join(data_dir, "jobs.parquet"), columns=["job_id"]).column("job_id").to_pylist())
    copies, versions = collections.Counter(), collections.defaultdict(set)
    for _, raw, _, ok in scanned:
        if ok:
            j = _job_id(raw)
            copies[j] += 1
            versions[j].add(raw)
    want = {j: (copies[j], len(versions[j]), j in stored) for j in copies if len(versions[j]) >= 2 or j in stored}
    got = {r.job_id: (r.copies, r.versions, r.in_store) for r in Q.resubmitted_jobs(spark, data_dir).collect()}
    assert got == want


def test_new_rows_skip_stored_jobs(spark, data_dir, scanned):
    stored_jobs = set(pq.read_table(os.path.join(data_dir, "jobs.parquet"), columns=["job_id"]).column("job_id").to_pylist())
    accepted = {_job_id(raw) for _, raw, _, ok in scanned if ok}
    got = [r.job_id for r in Q.new_jobs(spark, data_dir).collect()]
    assert sorted(got) == sorted(accepted - stored_jobs)
