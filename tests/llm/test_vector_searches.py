"""Vector searches against brute force, on small made-up tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.llm import hard_negatives, nearest, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vec string, bin string, ids string"


def table(spark, pairs):
    """Made-up rows ``(vec_id, vector, label)`` with columns named like those of the searches."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], c, "x", "y", "z") for i, v, c in pairs], SCHEMA)


@pytest.fixture(scope="module")
def pairs():
    rng = np.random.default_rng(5)
    found = [(i, v, int(i % 4)) for i, v in enumerate(rng.normal(size=(900, 8)).astype(np.float32) / 3)]
    # A third of all rows are copies of one vector; some of them are asked for.
    found += [(1000 + i, found[3][1], i % 2) for i in range(450)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7]
    return found, found + [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(None, found[0][1], 1), (7, found[7][1], 3), (5100, found[9][1], None)]


def test_nearest_neighbours(spark, pairs):
    clean, odd = pairs
    got = {}
    for r in nearest.nearest(table(spark, odd), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    # For this search a label is not needed, so the row without one takes part.
    rows = [*clean, (5100, clean[9][1], None)]
    ids, vecs = np.array([i for i, _, _ in rows]), np.stack([v for _, v, _ in rows]).astype(float)
    assert sorted(got) == sorted(i for i in ids if i % 20 == 0)
    hits = 0
    for q, found in got.items():
        scores = vecs @ vecs[ids == q][0]
        others = [(-s, i) for s, i in zip(scores, ids) if i != q]
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in found]
        assert all(abs(r.score - scores[ids == r.vec_id][0]) < 1e-12 for r in found)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        # Which copies of a vector come first is fixed by their ids.
        hits += len({r.vec_id for r in found} & {i for _, i in sorted((round(s, 12), i) for s, i in others)[:5]})
    assert hits >= 0.9 * 5 * len(got)


def test_fewer_points_than_neighbours(spark):
    few = table(spark, [(0, [1, 0], 1), (1, [2, 0], 1), (2, [2, 0], 1)])
    got = nearest.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest.nearest(table(spark, [(0, [1, 0], 1)]), F.col("vec_id") == 0).collect() == []
    assert nearest.nearest(table(spark, []), F.lit(True)).columns == ["query_id", "rank", "vec_id", "score"]


def plain_negatives(rows, anchor, scale=256):
    whole = {i: np.floor(scale * np.asarray(v, dtype=np.float32).astype(float)).astype(int) for i, v, _ in rows}
    labels = {i: c for i, _, c in rows}
    out = []
    for a in (i for i in whole if anchor(i)):
        ranked = sorted((-int(whole[a] @ v), i) for i, v in whole.items() if i != a)
        for far, p in [x for x in ranked if labels[x[1]] == labels[a]][:5]:
            apart = [(-f, n) for f, n in ranked if labels[n] != labels[a] and 50 * -far <= 100 * -f <= 95 * -far]
            out += [(a, p, k + 1, n, -far, s) for k, (s, n) in enumerate(apart[:3])]
    return sorted(out)


def test_hard_negatives(spark, pairs):
    clean, odd = pairs
    odd = [r for r in odd if r != (7, clean[7][1], 3)] + [clean[8], clean[8]]
    rows = [*clean, (5002, [0.0] * 8, 1)]
    got = hard_negatives.hard_negatives(table(spark, odd), F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda i: i % 50 == 0)
    assert hard_negatives.hard_negatives(table(spark, []), F.lit(True)).count() == 0


def test_split_tree_loses_no_row():
    rng = np.random.default_rng(6)
    rows = np.floor(256 * np.concatenate([rng.normal(c, 0.05, size=(400, 3)) for c in (-1, 0, 2)]))
    tree = hard_negatives.SplitTree(rows)
    leaf = tree.leaf_of(rows)
    for node, at, far, near in tree.paths(rows):
        squares = (rows[at] ** 2).sum(axis=1)
        tree.least[node], tree.most[node] = squares.min(), squares.max()
        for child in np.unique(near) if tree.below[node] else ():
            tree.low[node][:, child], tree.high[node][:, child] = far[near == child].min(axis=0), far[near == child].max(axis=0)
    scores = rows[:50] @ rows.T
    low, high = np.quantile(scores, [0.9, 0.95], axis=1)
    kept = tree.leaves_within(rows[:50], low, high)
    for i, seen in enumerate(kept):
        assert set(leaf[(scores[i] >= low[i]) & (scores[i] <= high[i])]) <= set(seen)
    assert np.mean([len(s) for s in kept]) < 0.7 * len(set(leaf))


def test_large_leaves_fill_several_bins(spark):
    points = spark.createDataFrame([(leaf, bytes([leaf, i % 250, i // 250])) for leaf, n in enumerate((3, 4, 1000, 5)) for i in range(n)], "leaf int, vec binary")
    bins = vectors.Bins(points, rows=100)
    assert bins.first == {0: 0, 1: 0, 2: 1, 3: 11} and bins.parts == {0: 1, 1: 1, 2: 10, 3: 1}
    filled = bins.fill(points).groupBy("leaf", "bin").count().collect()
    assert {r.bin for r in filled if r.leaf == 2} == set(bins.of([2])) == set(range(1, 11))
    assert sum(r["count"] for r in filled) == 1012
