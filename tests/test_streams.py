"""Streams over small files that the tests write, with stops and restarts between waves."""

import datetime as dt

import pytest

from ledgerlens.session import fresh_dir
from ledgerlens.streaming import audit, batching, ingest, signs
from ledgerlens.streaming.common import only_partitions, run_until_caught_up


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("shift", [16, 1])
def test_sign_stream_handles_late_positions(spark, shift):
    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    schema = "series_id long, pos long, value int"
    land(spark, [(1, 1, 5), (1, 3, 7), (2, 1, 0), (1, 6, -1), (1, 9, 2)], schema, src)
    run_until_caught_up(signs.start_sign_counts(spark, src, out, cp, shift=shift))
    land(spark, [(1, 2, -4), (1, 3, 7), (2, 2, 3), (1, 7, 0), (1, 8, 4)], schema, src)
    run_until_caught_up(signs.start_sign_counts(spark, src, out, cp, shift=shift))
    got = {r[0]: r[1] for r in signs.read_sign_counts(spark, out).collect()}
    assert got == {1: 4, 2: 0}


def test_ingest_keeps_each_row_once_across_files_and_restarts(spark):
    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    t = dt.datetime(2023, 3, 1, 8)
    a = (dt.date(2023, 3, 1), "A1", "x.wav", 1, t)
    b = (None, " b2 ", None, None, t)
    schema = "call_date date, call_id string, audio_file string, oper_id int, received_at timestamp_ntz"
    land(spark, [a, a, b], schema, src)
    run_until_caught_up(ingest.start_ingest(spark, src, out, cp))
    land(spark, [a, b, (dt.date(2023, 3, 2), "C3", "ü.wav", 2, t)], schema, src)
    run_until_caught_up(ingest.start_ingest(spark, src, out, cp))
    assert sorted(map(tuple, ingest.read_ingested(spark, out).collect()), key=str) == sorted(
        [a, b, (dt.date(2023, 3, 2), "C3", "ü.wav", 2, t)], key=str)


def test_audit_stream_catches_out_of_order_ids(spark):
    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    schema = "entry_id long, entry_date date"
    d = dt.date(2023, 1, 1)
    land(spark, [(10, d + dt.timedelta(days=5)), (11, d + dt.timedelta(days=6))], schema, src)
    run_until_caught_up(audit.start_backdating_audit(spark, src, out, cp))
    land(spark, [(5, d + dt.timedelta(days=9)), (12, d + dt.timedelta(days=1))], schema, src)
    run_until_caught_up(audit.start_backdating_audit(spark, src, out, cp))
    assert [r[0] for r in audit.read_flagged(spark, out).collect()] == [10, 11, 12]


def test_batched_stream_numbers_across_micro_batches(spark):
    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    schema = "pos long, value int"
    land(spark, [(1, 1), (2, 2), (3, 3)], schema, src)
    run_until_caught_up(batching.start_batched_map(spark, src, out, cp, size=2))
    land(spark, [(4, None), (5, 5)], schema, src)
    run_until_caught_up(batching.start_batched_map(spark, src, out, cp, size=2))
    got = [tuple(r) for r in batching.read_batched_results(spark, out).collect()]
    assert got == [(1, 1, 0, 100), (2, 2, 0, 200), (3, 3, 1, 300), (4, None, 1, None), (5, 5, 2, 500)]


def test_daily_counts_keep_late_rows_apart(spark):
    from ledgerlens.streaming import counts

    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    schema = "call_date date, call_id string, audio_file string, oper_id int, received_at timestamp_ntz"
    d = dt.date(2023, 3, 1)
    land(spark, [(d, "A", "a.wav", 1, dt.datetime(2023, 3, 1, 9)), (d, "B", "b.wav", 1, dt.datetime(2023, 3, 4, 0))],
         schema, src)
    run_until_caught_up(counts.start_daily_counts(spark, src, out, cp))
    land(spark, [(d, "A", "a.wav", 1, dt.datetime(2023, 3, 3, 23, 59)), (None, "C", "c.wav", 2, dt.datetime(2023, 3, 9)),
                 (dt.date(2023, 3, 8), "D", "d.wav", 2, dt.datetime(2023, 3, 9))], schema, src)
    run_until_caught_up(counts.start_daily_counts(spark, src, out, cp))
    got = {r["date"]: (r["on_time"], r["late"], r["final"]) for r in counts.read_daily_counts(spark, out).collect()}
    assert got == {d: (2, 1, True), dt.date(2023, 3, 8): (1, 0, False)}
    late = spark.read.parquet(f"{out}/late").collect()
    assert [r["call_id"] for r in late] == ["B"]


def test_daily_counts_keep_no_copy_of_a_micro_batch(spark, monkeypatch):
    """Keeping every row in memory takes longer than reading the few late ones again."""
    from ledgerlens.streaming import counts

    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    d = dt.date(2023, 3, 1)
    land(spark, [(d, "A", "a.wav", 1, dt.datetime(2023, 3, 1, 9)), (d, "B", "b.wav", 1, dt.datetime(2023, 3, 5))],
         "call_date date, call_id string, audio_file string, oper_id int, received_at timestamp_ntz", src)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    run_until_caught_up(counts.start_daily_counts(spark, src, out, cp))
    assert [tuple(r)[:3] for r in counts.read_daily_counts(spark, out).collect()] == [(d, 1, 1)] and not kept


def test_pending_counts_stream_upserts_per_micro_batch(spark):
    from ledgerlens.streaming import counts

    src, out, cp = (fresh_dir(spark, n) for n in ("src", "out", "cp"))
    schema = "call_date date, call_id string, audio_file string, oper_id int, received_at timestamp_ntz"
    d1, d2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    t = dt.datetime(2023, 3, 3)
    pending = spark.createDataFrame([(d1,), (d1,), (None,)], "call_date date")
    land(spark, [(d1, "A", "a", 1, t), (d2, "B", "b", 1, t)], schema, src)
    run_until_caught_up(counts.start_pending_counts(spark, src, pending, out, cp))
    land(spark, [(d1, "C", "c", 1, t), (d1, "D", "d", None, t)], schema, src)
    run_until_caught_up(counts.start_pending_counts(spark, src, pending, out, cp))
    got = sorted(map(tuple, counts.read_pending_counts(spark, out).collect()), key=str)
    assert got == sorted([(d1, 1, 4), (d1, None, 2)], key=str)


def test_a_micro_batch_reads_only_the_partitions_it_touches(spark, capsys):
    stored = fresh_dir(spark, "test-partitions")
    spark.range(100).selectExpr("id", "id % 10 AS bucket").write.partitionBy("bucket").parquet(stored)
    touched = spark.createDataFrame([(3,), (7,), (3,)], "bucket long")
    found = only_partitions(spark.read.schema("id long, bucket long").parquet(stored), touched, "bucket")
    assert found.count() == 20
    found.explain()
    assert "PartitionFilters: [bucket" in capsys.readouterr().out


def test_log_folders_follow_the_rows_not_the_ids(spark):
    """Ids lie a million apart; the last one comes too late and in a second run of the stream."""
    source, out, checkpoint = (fresh_dir(spark, f"sparse-{x}") for x in ("in", "out", "checkpoint"))
    rows = spark.range(1, 41).selectExpr("id * 1000000 AS entry_id", "DATE'2023-01-01' + CAST(id AS INT) AS entry_date")
    for part in (rows, spark.sql("SELECT 50000000L AS entry_id, DATE'2023-01-05' AS entry_date")):
        part.coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(audit.start_backdating_audit(spark, source, out, checkpoint))
    assert [r[0] for r in audit.read_flagged(spark, out).collect()] == [50000000]
    assert spark.read.parquet(f"{out}/log").select("bucket").distinct().count() == 1
