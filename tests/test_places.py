"""Places of visits against plain clustering, on made-up positions."""

import collections
import datetime as dt
import math
import pathlib
import random

from legwork.operators.places import place_summary, visit_places

METRE = 180 / (math.pi * 6_371_000)


def metres(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, at)) for at in (a, b))
    s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(s)))


def plain_places(points):
    near = {i: [j for j, q in points.items() if metres(p, q) <= 15] for i, p in points.items()}
    dense = {i for i in points if len(near[i]) >= 10}
    group = {}
    for i in dense:
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += [k for k in near[j] if k in dense]
    for i in points.keys() - dense:
        if reached := [j for j in near[i] if j in dense]:
            group[i] = group[min(reached, key=lambda j: (metres(points[i], points[j]), points[j]))]
    names = {g: min(points[i] for i in dense if group[i] == g) for g in set(group.values())}
    return {i: names[g] for i, g in group.items()}


def test_places(spark):
    rnd = random.Random(3)
    points = []
    # Depots in town, by a pole, on the date line and at a swapped position beyond the pole.
    for lat, lon in [(22.3, 114.2), (89.9999, 10.0), (0.0, 180.0), (114.2, 22.3)]:
        wide = METRE / max(1e-6, abs(math.cos(math.radians(lat))))
        points += [(lat + rnd.gauss(0, 9) * METRE, lon + rnd.gauss(0, 9) * wide) for _ in range(60)]
    points += [(0.0, -179.99999), (0.0, 179.99999)] * 3
    # A chain whose links are 14 m long, a busy spot, one with a visit too few, and a lone visit.
    points += [(30 + 14 * i * METRE, 5.0) for i in range(6) for _ in range(5)]
    points += [(40.0, 5.0)] * 200 + [(41.0, 5.0)] * 9 + [(42.0, 5.0)]
    at = dt.datetime(2024, 1, 1)
    rows = [(i, f"d{i % 7}", at, at + dt.timedelta(seconds=i), *p) for i, p in enumerate(points)]
    rows += [(9000, "d1", at, at, None, None), (9001, "d1", at, at, 40.0, None)]
    schema = "visit_id long, driver_id string, arrive_time timestamp_ntz, leave_time timestamp_ntz, xcoord double, ycoord double"
    visits = spark.createDataFrame(rows, schema)
    placed = visit_places(visits)
    want = plain_places(dict(enumerate(points)))
    assert {r.visit_id: (r.xcoord, r.ycoord) for r in placed.collect()} == want
    members = collections.defaultdict(list)
    for i, place in want.items():
        members[place].append(i)
    got = {(r.xcoord, r.ycoord): (r.visits, r.drivers, round(r.avg_dwell_s, 6)) for r in place_summary(visits, placed).collect()}
    assert got == {p: (len(m), len({i % 7 for i in m}), round(sum(m) / len(m), 6)) for p, m in members.items()}
    assert visit_places(visits.limit(0)).count() == 0


def test_a_busy_depot_is_not_compared_pair_by_pair(spark):
    """2,000 different positions on 6 by 6 metres have 4 million pairs within reach, which must not be written out."""
    rnd = random.Random(4)
    at = dt.datetime(2024, 1, 1)
    spots = [(22.3 + rnd.uniform(0, 6) * METRE, 114.2 + rnd.uniform(0, 6) * METRE) for _ in range(2000)]
    schema = "visit_id long, driver_id string, arrive_time timestamp_ntz, leave_time timestamp_ntz, xcoord double, ycoord double"
    visits = spark.createDataFrame([(i, "d", at, at, *spot) for i, spot in enumerate(spots)], schema)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    written = lambda: {p: p.stat().st_size for folder in folders for p in pathlib.Path(folder).rglob("*.data")}
    before = written()
    assert {(r.xcoord, r.ycoord) for r in visit_places(visits).collect()} == {min(spots)}
    assert sum(size for path, size in written().items() if path not in before) < 5_000_000
