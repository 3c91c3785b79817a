"""Physical plans keep the properties the operators are built for."""

import re

import pytest

from ledgerlens.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["backdated_ids", "backdated_lateness", "backdated_by_day",
                                  "backdated_pairs", "backdated_pair_counts"])
def test_no_quadratic_join(spark, sf0001, name):
    plan = plan_text(getattr(reports, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_pending_dates_reach_the_calls_scan(spark, sf0001):
    plan = plan_text(reports.stat_oper(spark, sf0001))
    scan = [line for line in plan.splitlines() if "calls.parquet" in line][0]
    assert "PushedFilters: [In(call_date" in scan or "PushedFilters: [IsNotNull(call_date), In(call_date" in scan
    assert re.search(r"ReadSchema: struct<call_date:date,oper_id:int>", scan)


def test_single_partition_exchanges_only_see_aggregates(spark, sf0001):
    for name in ["backdated_ids", "sign_changes", "sign_changes_total", "assign_batches", "series_sign_summary"]:
        plan = plan_text(getattr(reports, name)(spark, sf0001))
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = "\n".join(lines[i + 1:i + 3])
                assert "HashAggregate" in below or "TakeOrderedAndProject" in below, (name, below)


def test_top_k_per_group_limits_before_shuffle(spark, sf0001):
    plan = plan_text(reports.top_operators_per_date(spark, sf0001))
    assert "WindowGroupLimit" in plan
