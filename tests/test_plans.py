"""Plan shape: no Python in the hot path, date filters reach the scan, no global sort in segments."""

from legwork.plans import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    for name in ["classify_lines", "classify_lines_strict", "flatten_legs", "segments", "driver_scorecard", "dwell_best"]:
        plan = _plan(getattr(Q, name)(spark, data_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_date_filter_pushed_to_scan(spark, data_dir):
    plan = _plan(Q.peak_hours_7d(spark, data_dir))
    assert "PushedFilters: [IsNotNull(arrive_time), GreaterThanOrEqual(arrive_time" in plan


def test_segments_have_no_global_sort(spark, data_dir):
    plan = _plan(Q.segments(spark, data_dir))
    assert "rangepartitioning" not in plan.lower()


def test_driver_reports_derive_the_segments_once(spark, data_dir):
    for name in ["driver_scorecard", "driver_daily_activity"]:
        assert _plan(getattr(Q, name)(spark, data_dir)).count("Window [") == 1, name
    # The speeds were ranked before; what is left to do needs no segments.
    assert "lag(" not in _plan(Q.speed_median(spark, data_dir))


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(Q.jobs_per_day_7d(spark, data_dir))
    assert "ReadSchema: struct<start_time:timestamp_ntz>" in plan
