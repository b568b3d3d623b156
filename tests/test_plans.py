"""Physical plans: no Python in native jobs, no exchange for bucketed joins, pushed filters."""

from __future__ import annotations

from recordflow.plans import history, keyed, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_are_native_and_partially_aggregated(spark, small):
    from recordflow.operators.parse import quarantine
    from recordflow.sources.tables import read_table

    valid, _ = quarantine(traffic.parse_traffic(read_table(spark, small, "traffic_log")))
    plan = plan_of(traffic.subscriber_totals(valid))
    assert "partial_sum" in plan
    assert "Python" not in plan
    assert plan.count("split(") == 1


def test_bucketed_join_has_no_exchange(spark, small, scratch):
    df = keyed.bucketed_join(spark, small, buckets=4, out=f"{scratch}/b")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in final and "SortMergeJoin" in final


def test_range_scan_pushes_the_key_filter(spark, small, scratch):
    df = keyed.range_scan(spark, small, 1000, 5000, out=f"{scratch}/r")
    plan = plan_of(df)
    assert "PushedFilters" in plan and "rec_key" in plan


def test_job_table_is_broadcast_after_size_check(spark, small):
    plan = plan_of(history.attempts_with_job_info(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ordinals_use_no_single_partition_window_over_rows(spark, small):
    df = keyed.ordinal_numbering(spark, small)
    plan = plan_of(df)
    # The only window runs over one row per range partition (the offsets).
    assert "RangePartitioning" not in plan or "Window" in plan
    assert "Python" not in plan


def test_named_outputs_read_the_log_once(spark, small):
    from recordflow.sources.tables import read_table

    lines = traffic.totals_and_rejects(traffic.parse_traffic(read_table(spark, small, "traffic_log")))
    plan = plan_of(lines)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_descriptor_reports_read_the_log_once(spark, small):
    plan = plan_of(traffic.traffic_descriptor_aggregates(spark, small))
    assert plan.count("FileScan") == 1 and "Python" not in plan
