"""Jobs that keep state: upserts, restartable rounds, audit rounds and the date-keyed history."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import incremental, restartable
from ledgerlens.plans.daily import run_daily_statistics
from ledgerlens.plans.history import HistoryRefresh
from ledgerlens.plans.ingest import read_latest_calls, upsert_calls
from ledgerlens.session import fresh_dir
from tests.test_samples import sample_calls

T0 = dt.datetime(2024, 1, 1)


def test_upsert_keeps_latest_and_is_idempotent(spark):
    rows = [
        (dt.date(2023, 1, 1), " ab1 ", "a.wav", 1, T0),
        (dt.date(2023, 1, 1), "AB1", "b.wav", 2, T0 + dt.timedelta(hours=1)),
        (dt.date(2023, 1, 2), "ab1", "c.wav", 3, T0 + dt.timedelta(hours=1)),
        (dt.date(2023, 1, 3), "  ", "d.wav", 4, T0),
        (dt.date(2023, 1, 3), None, "e.wav", 5, T0),
        (None, "zz", None, None, T0),
    ]
    df = spark.createDataFrame(rows, "call_date date, call_id string, audio_file string, oper_id int, "
                                     "received_at timestamp_ntz")
    target = fresh_dir(spark, "test-upsert")
    first = sorted(map(tuple, upsert_calls(spark, df, target).collect()), key=str)
    assert first == sorted([("AB1", dt.date(2023, 1, 2), "c.wav", 3, T0 + dt.timedelta(hours=1)),
                            ("ZZ", None, None, None, T0)], key=str)
    second = sorted(map(tuple, upsert_calls(spark, df, target).collect()), key=str)
    assert second == first
    spark.range(1).write.parquet(f"{target}/v3/unfinished")  # a merge that stopped half-way
    assert sorted(map(tuple, read_latest_calls(spark, target).collect()), key=str) == first
    assert sorted(map(tuple, upsert_calls(spark, df, target).collect()), key=str) == first


def counting_function(folder):
    def f(v):
        with open(os.path.join(folder, f"call-{os.getpid()}-{v}"), "a") as out:
            out.write("x")
        return v * 100
    return f


def test_restart_skips_finished_rounds(spark, tmp_path):
    queue = spark.createDataFrame([(i, i) for i in range(1, 41)], "pos long, value int")
    out = fresh_dir(spark, "test-restart")
    f = counting_function(str(tmp_path))
    assert not restartable.run_batched_map(spark, queue, out, f, size=4, batches_per_round=2, max_rounds=2)
    partial = restartable.read_results(spark, out).count()
    assert 0 < partial < 40
    assert restartable.run_batched_map(spark, queue, out, f, size=4, batches_per_round=2)
    got = restartable.read_results(spark, out).collect()
    assert [r["result"] for r in got] == [100 * i for i in range(1, 41)]
    calls = Counter(name.split("-")[-1] for name in os.listdir(tmp_path))
    assert sum(calls.values()) == 40
    with pytest.raises(ValueError, match="batches_per_round"):
        restartable.run_batched_map(spark, queue, out, f, size=5, batches_per_round=2)


def test_history_keeps_other_dates_and_empties_list(spark):
    calls = sample_calls(spark)
    history = HistoryRefresh(spark, fresh_dir(spark, "test-history"))
    history.refresh_all(calls, T0)
    pending = fresh_dir(spark, "test-pending")
    spark.createDataFrame([(dt.date(2022, 1, 20),), (dt.date(2022, 1, 20),)], "call_date date").write.parquet(pending)
    assert history.refresh_pending(calls, pending, T0 + dt.timedelta(days=1))
    stamps = {r["date"]: r["stat_date_time"] for r in history.read().collect()}
    assert stamps[dt.date(2022, 1, 20)] == "02.01.2024 00:00:00"
    assert stamps[dt.date(2022, 1, 17)] == "01.01.2024 00:00:00"
    assert spark.read.parquet(pending).count() == 0
    assert not history.refresh_pending(calls, pending, T0 + dt.timedelta(days=2))
    assert history.read().count() == 10


def test_lower_median_narrows_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(incremental, "DIRECT_SELECT_ROWS", 10)
    log = spark.range(1, 5001).selectExpr("id * 3 as entry_id", "current_date() as entry_date")
    assert incremental.lower_median_id(log) == 2500 * 3
    assert incremental.lower_median_id(log.where("entry_id <= 3 * 4999")) == 2500 * 3


def test_validation_reasons_and_quarantine(spark):
    from ledgerlens.plans.ingest import validate_calls_job

    t = dt.datetime(2023, 3, 1, 9)
    rows = [
        (None, "A", "a.wav", None, t),
        (dt.date(2023, 3, 1), "B", "b.wav", None, t),
        (dt.date(2023, 3, 1), " \t", "c.wav", 3, t),
        (dt.date(2023, 3, 1), "D", "", 4, t),
        (dt.date(2023, 3, 1), "D", "", 4, t),
    ]
    src = fresh_dir(spark, "test-validate-src")
    spark.createDataFrame(rows, "call_date date, call_id string, audio_file string, oper_id int, "
                                "received_at timestamp_ntz").write.parquet(src)
    base = fresh_dir(spark, "test-validate")
    accepted = validate_calls_job(spark, src, f"{base}/ok", f"{base}/bad").collect()
    assert [tuple(r) for r in accepted] == [(dt.date(2023, 3, 1), "D", "", 4, t)]
    reasons = sorted((r["call_id"], r["reason"]) for r in spark.read.parquet(f"{base}/bad").collect())
    assert reasons == [(" \t", "no_call_id"), ("A", "no_date"), ("B", "no_oper")]


def test_incremental_refresh_recomputes_only_touched_dates(spark):
    t = dt.datetime(2023, 3, 1)
    rows = [
        (dt.date(2023, 3, 1), "A", "a", 1, t), (dt.date(2023, 3, 1), "B", "b", 2, t),
        (dt.date(2023, 3, 2), "C", "c", 1, t + dt.timedelta(days=1)),
        (dt.date(2023, 3, 1), "D", "d", 1, t + dt.timedelta(days=5)),
        (dt.date(2023, 3, 6), "E", "e", None, t + dt.timedelta(days=5)),
    ]
    all_calls = spark.createDataFrame(rows, "call_date date, call_id string, audio_file string, oper_id int, "
                                            "received_at timestamp_ntz")
    early = all_calls.where(F.col("received_at") <= F.lit("2023-03-03 00:00:00").cast("timestamp_ntz"))
    history, state = fresh_dir(spark, "test-inc"), fresh_dir(spark, "test-inc-state")
    incremental.incremental_refresh(spark, early, history, state, T0)
    touched = incremental.incremental_refresh(spark, all_calls, history, state, T0 + dt.timedelta(days=1))
    assert touched == [dt.date(2023, 3, 1), dt.date(2023, 3, 6)]
    got = sorted(tuple(r) for r in incremental.read_history(spark, history).collect())
    assert got == sorted([
        (dt.date(2023, 3, 1), 1, 2, "02.01.2024 00:00:00"), (dt.date(2023, 3, 1), 2, 1, "02.01.2024 00:00:00"),
        (dt.date(2023, 3, 2), 1, 1, "01.01.2024 00:00:00"), (dt.date(2023, 3, 6), None, 1, "02.01.2024 00:00:00"),
    ], key=str)


def test_history_drops_a_refreshed_date_without_calls(spark):
    calls = sample_calls(spark)
    path = fresh_dir(spark, "test-stale")
    incremental.refresh_history(calls, None, path, T0)
    dates = sorted({r.date for r in incremental.read_history(spark, path).collect()})
    left = calls.where(F.col("call_date") != dates[0])
    incremental.refresh_history(left, dates[:1], path, T0)
    assert sorted({r.date for r in incremental.read_history(spark, path).collect()}) == dates[1:]
    incremental.refresh_history(left.where(F.col("call_date") != dates[1]), None, path, T0)
    assert sorted({r.date for r in incremental.read_history(spark, path).collect()}) == dates[2:]


def test_daily_statistics_count_latest_versions_and_empty_the_list(spark):
    day, other = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    rows = [(day, "a1", "x.wav", 7, T0), (day, " A1", "x.wav", 8, T0 + dt.timedelta(hours=1)), (day, "b2", None, 7, T0),
            (day, "b2", None, 7, T0), (day, "c3", None, 7, T0), (other, "C3", None, 7, T0 + dt.timedelta(hours=1)),
            (None, "d4", None, 7, T0), (day, "e5", None, None, T0), (day, " ", None, 7, T0)]
    calls = spark.createDataFrame(rows, "call_date date, call_id string, audio_file string, oper_id int, "
                                        "received_at timestamp_ntz")
    base = fresh_dir(spark, "test-daily")
    spark.createDataFrame([(day,), (day,), (None,)], "call_date date").write.parquet(f"{base}/pending")
    got = run_daily_statistics(spark, calls, f"{base}/pending", base, T0)
    want = [(day, 8, 1, "01.01.2024 00:00:00"), (day, 7, 1, "01.01.2024 00:00:00")]
    assert [tuple(r) for r in got.collect()] == want
    assert sorted(map(tuple, spark.read.parquet(f"{base}/stat_oper").collect())) == sorted(want)
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{base}/stat_total").collect()] == [(day, 2)]
    assert sorted(r.reason for r in spark.read.parquet(f"{base}/rejected").collect()) == ["no_call_id", "no_date", "no_oper"]
    assert spark.read.parquet(f"{base}/pending").count() == 0
