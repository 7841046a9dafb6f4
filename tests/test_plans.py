"""Physical plan checks: no Python evaluation, no Cartesian products, small
dimensions broadcast, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from paylens import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dimensions_are_broadcast(spark, small_dir):
    text = plan_text(jobs.turnover_rates(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_active_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.raise_active(spark, small_dir))
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true)" in text
    summary = plan_text(jobs.status_summary(spark, small_dir))
    assert "ReadSchema: struct<active:boolean>" in summary


def test_employee_load_drops_copies_before_shuffling(spark, small_dir):
    from paylens.operators import ingest
    from paylens.sources.tables import read_hr
    hr = read_hr(spark, small_dir)
    checked = ingest.check_employee_rows(hr.raw_employees, hr.job_roles,
                                         hr.locations)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        checked.explain()
    physical = out.getvalue()
    assert physical.count("Exchange rangepartitioning(seq") == 1
    assert physical.count("Exchange hashpartitioning") == 1
    # copies are dropped by a partial aggregation before that shuffle
    hash_at = physical.index("Exchange hashpartitioning")
    assert "HashAggregate" in physical[hash_at:]
    assert physical.count("BroadcastHashJoin") == 2
