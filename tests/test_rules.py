"""Edge cases of each rule: backdating, pending lists, sign changes and batches."""

import datetime as dt

import pytest

from ledgerlens.operators import batching, calls, sequences
from ledgerlens.operators.pending import PendingDates
from tests.test_samples import RUN_AT, pending, sample_calls

d1, d2, d3 = dt.date(2023, 3, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 3)


@pytest.mark.parametrize("values,want", [([], 0), ([0, 0], 0), ([5], 0),
                                         ([2147483647, None, -2147483648], 1)])
def test_sign_change_edges(spark, values, want):
    pts = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)] or [(1, 0, 0)],
                                "series_id long, pos long, value int")
    if not values:
        pts = pts.limit(0)
        assert sequences.sign_changes(pts).count() == 0
    else:
        assert sequences.sign_changes(pts).first()["sign_changes"] == want
    lists = spark.createDataFrame([(1, values), (2, None)], "list_id long, vals array<int>")
    got = {r[0]: r[1] for r in sequences.sign_changes_array(lists).collect()}
    assert got == {1: want, 2: None}


def test_pending_date_listed_twice(spark):
    c = sample_calls(spark)
    twice = pending(spark, [dt.date(2022, 1, 20), dt.date(2022, 1, 18), dt.date(2022, 1, 18)])
    total = {r[0]: r[1] for r in calls.stat_total(c, twice, RUN_AT).collect()}
    assert total[dt.date(2022, 1, 18)] == 8
    once = PendingDates.snapshot(
        spark.createDataFrame([(dt.date(2022, 1, 18),), (dt.date(2022, 1, 18),)], "call_date date"), distinct=True)
    assert calls.stat_total(c, once, RUN_AT).first()["count"] == 4


def test_pending_without_calls_and_null_dates(spark):
    c = sample_calls(spark, extra=[(None, "X", "f.wav", 1)])
    p = PendingDates.snapshot(spark.createDataFrame([(dt.date(2030, 1, 1),), (None,)], "call_date date"))
    assert calls.stat_total(c, p, RUN_AT).count() == 0


def test_null_operator_is_its_own_group_and_last(spark):
    rows = [(dt.date(2022, 1, 20), "N1", "n.wav", None, dt.datetime(2022, 1, 21))]
    extra = spark.createDataFrame(rows, sample_calls(spark).schema)
    c = sample_calls(spark).unionByName(extra)
    p = pending(spark, [dt.date(2022, 1, 20)])
    oper = calls.stat_oper(c, p, RUN_AT).collect()
    assert oper[-1]["oper_id"] is None and oper[-1]["count"] == 1
    assert calls.stat_total(c, p, RUN_AT).first()["count"] == 7


def test_batch_edges(spark):
    q = spark.createDataFrame([(i, i) for i in range(10)], "pos long, value int")
    batches = [r["batch_no"] for r in batching.assign_batches(q, 4).orderBy("pos").collect()]
    assert batches == [0] * 4 + [1] * 4 + [2] * 2
    with pytest.raises(ValueError):
        batching.assign_batches(q, 0)
    assert batching.batched_map(q.limit(0), size=4).count() == 0


def test_batch_barrier_and_concurrency_limit():
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    import pandas as pd

    lock = threading.Lock()
    state = {"now": 0, "peak": 0, "seen": []}

    def f(v):
        with lock:
            state["now"] += 1
            state["peak"] = max(state["peak"], state["now"])
            state["seen"].append(v)
        time.sleep(0.02)
        with lock:
            state["now"] -= 1
        if v == 6:
            raise RuntimeError("made-up failure for the test")
        return v * 100

    pdf = pd.DataFrame({"pos": range(1, 13), "value": range(1, 13), "batch_no": [(i - 1) // 4 for i in range(1, 13)]})
    with ThreadPoolExecutor(max_workers=4) as pool:
        with pytest.raises(RuntimeError):
            batching.run_batches(pdf, f, pool)
    assert state["peak"] <= 4
    assert not any(v >= 9 for v in state["seen"])


def failing_on_six(v):
    if v == 6:
        raise RuntimeError("made-up failure for the test")
    return v * 100


def test_batched_map_job_fails_as_a_whole(spark):
    q = spark.createDataFrame([(i, i) for i in range(1, 13)], "pos long, value int").coalesce(1)
    with pytest.raises(Exception):
        batching.batched_map(q, failing_on_six, size=4).collect()
