"""Operators on tables derived from the events table, against counts computed independently.

The derivation shifts every tenth event two days and the next one a day back
(so some rows are backdated), maps values to small signed integers, and reads
events as calls with every third day of the month pending.
"""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import calls, sequences
from ledgerlens.operators.pending import PendingDates
from tests.conftest import data_root

EXPECTED = {
    "sf0.001": dict(ids=191, text_ids=269, pairs_below_500=2861, zeros=92, total_flips=465, series_flips=483,
                    pending_calls=356, total_rows=10, oper_rows=133),
    "sf0.01": dict(ids=1994, text_ids=2792, pairs_below_500=16574, zeros=1006, total_flips=4514, series_flips=4411,
                   pending_calls=3317, total_rows=10, oper_rows=1337),
}


@pytest.fixture(scope="module", params=sorted(EXPECTED))
def derived(request, spark):
    events = spark.read.parquet(os.path.join(data_root(), request.param, "events.parquet"))
    shift = F.when(F.col("event_id") % 10 == 0, 2).when(F.col("event_id") % 10 == 1, 1).otherwise(0)
    ledger = events.select(F.col("event_id").alias("entry_id"),
                           F.date_sub(F.to_date("ts"), shift).alias("entry_date"))
    series = events.select(F.col("user_id").alias("series_id"), F.col("event_id").alias("pos"),
                           (F.floor(F.col("value") / 10).cast("int") - 3).alias("value"))
    call_rows = events.select(F.to_date("ts").alias("call_date"), F.col("event_id").cast("string").alias("call_id"),
                              F.concat(F.lit("rec_"), F.col("event_id"), F.lit(".wav")).alias("audio_file"),
                              F.col("user_id").cast("int").alias("oper_id"),
                              F.col("ts").cast("timestamp_ntz").alias("received_at"))
    pending = call_rows.select("call_date").distinct().where(F.dayofmonth("call_date") % 3 == 0)
    return request.param, ledger, series, call_rows, pending


def test_sign_counts(derived):
    sf, _, series, _, _ = derived
    want = EXPECTED[sf]
    assert series.where(F.col("value") == 0).count() == want["zeros"]
    assert sequences.sign_changes_total(series).first()[0] == want["total_flips"]
    assert sequences.sign_changes(series).agg(F.sum("sign_changes")).first()[0] == want["series_flips"]


def test_statistics_counts(derived):
    sf, _, _, call_rows, pending = derived
    want = EXPECTED[sf]
    snap = PendingDates.snapshot(pending)
    assert calls.calls_on_pending_dates(call_rows, snap).count() == want["pending_calls"]
    assert calls.stat_total(call_rows, snap, "2024-02-01 09:05:07").count() == want["total_rows"]
    assert calls.stat_oper(call_rows, snap, "2024-02-01 09:05:07").count() == want["oper_rows"]
