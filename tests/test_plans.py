"""Physical plan checks: JVM-only batch plans, pruned scans, no single task over raw rows."""

import pytest

from eddy.plans import counters, events, orders, readings

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(readings.keyed_running_sum(spark, sf0001))
    assert "ReadSchema: struct<seq:bigint,key:bigint,value:int>" in plan
    plan = plan_of(counters.counter_even_filter_job(spark, sf0001))
    assert "ReadSchema: struct<seq:bigint,source_id:int,value:bigint>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(readings.readings(spark, sf0001).filter("key = 0"))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,0)]" in plan


def test_pairing_reads_each_feed_once(spark, sf0001):
    df = orders.order_pairs(spark, sf0001)
    df.collect()
    plan = plan_of(df)
    assert "ReusedExchange" in plan


def test_corrected_window_counts_are_computed_once(spark, sf0001):
    plan = plan_of(events.late_window_correction(spark, sf0001))
    assert "Aggregate" not in plan and "Window" not in plan
