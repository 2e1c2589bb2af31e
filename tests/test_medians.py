"""Grouped medians against numpy, with one group holding most rows."""

import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from legwork.operators.medians import approx_median, exact_median


def _rows():
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(-50, 5000))) for _ in range(3000)]
    rows += [(f"g{i % 7}", rnd.random() * 100) for i in range(400)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("dup", 2.0), ("dup", 2.0), ("dup", 9.0)]
    return rows


def test_exact_median_matches_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.m for r in exact_median(df, "g", "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert abs(got[g] - float(np.median(vals))) < 1e-9, g


def test_approx_median_within_rank_bound(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in approx_median(df, "g", "v", "m").collect()}
    assert got["nulls"] is None
    for g in {g for g, _ in rows if g != "nulls"}:
        vals = sorted(v for h, v in rows if h == g and v is not None)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[g]]
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks), g
    assert df.filter(F.col("v").isNull()).count() == 1


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "hot", "hot", "hot"]), st.integers(-20, 20).map(float)),
        min_size=1,
        max_size=120,
    ),
    parts=st.integers(1, 6),
)
def test_exact_median_any_grouping_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r.g: r.m for r in exact_median(df, "g", "v", "m").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == float(np.median(vals)), g
