"""Exchange-log and account reports on small rows worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.operators import attendance, completion, exchange, sequences, settlement

LOG = "call_id string, oper_id long, started_at timestamp_ntz, talk_s int"


def at(day, hour, minute=0, second=0):
    return dt.datetime(2023, 3, day, hour, minute, second)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_peak_counts_calls_from_the_day_before(spark):
    log = spark.createDataFrame([
        ("A", 1, at(1, 23, 59, 50), 30), ("B", 2, at(2, 0, 0, 10), 5), ("B", 2, at(2, 0, 0, 10), 5),
        ("C", 3, at(2, 0, 0, 20), 5), ("D", None, at(2, 0, 0, 5), 0), ("E", 4, at(2, 0, 0, 6), None)], LOG)
    # A ends as C starts, and the repeated B is one call.
    assert rows(exchange.peak_concurrent_calls(log)) == [
        (dt.date(2023, 3, 1), 1, at(1, 23, 59, 50)), (dt.date(2023, 3, 2), 2, at(2, 0, 0, 10))]


@pytest.mark.parametrize("load, wait_s, needed", [(10, 20, 14), (0.001, 20, 1), (2, 0, 4)])
def test_operators_needed(load, wait_s, needed):
    assert exchange.operators_needed(load, 180, 0.8, wait_s) == needed


def test_reconciliation_ignores_case_spaces_and_unanswered_calls(spark):
    log = spark.createDataFrame([
        ("AB", 1, at(1, 9), 5), ("cd", 1, at(1, 9), 5), ("CD ", None, at(1, 8), 0), ("EF", None, at(1, 9), 0),
        (" ", 1, at(1, 9), 5), (None, 1, at(1, 9), 5)], LOG)
    calls = spark.createDataFrame(
        [(" ab", at(2, 1)), ("gh", at(2, 3)), ("GH", at(2, 2)), ("", at(2, 2))], "call_id string, received_at timestamp_ntz")
    assert rows(exchange.reconcile_records(calls, log)) == [
        ("CD", "no_record", 2, at(1, 8)), ("GH", "no_call", 2, at(2, 2))]


def test_shift_load_and_what_it_sets_apart(spark):
    shifts = spark.createDataFrame([
        (1, "x", at(1, 22), at(2, 6)), (2, "x", at(1, 22), at(2, 6)), (2, "x", at(1, 22), at(2, 6)),
        (1, None, at(3, 8), at(3, 9)), (1, "x", at(3, 9), at(3, 8)), (None, "x", at(3, 8), at(3, 9))],
        "oper_id long, team string, shift_start timestamp_ntz, shift_end timestamp_ntz")
    log = spark.createDataFrame([
        ("A", 1, at(2, 5, 59), 7), ("B", 2, at(1, 22), None), ("C", 2, at(2, 6), 9), ("D", None, at(2, 1), 0)], LOG)
    usable, unusable = exchange.split_shifts(shifts)
    load = {(r.team, r.shift_start): (r.opers, r.calls, r.talk_s) for r in exchange.shift_load(log, usable).collect()}
    assert load == {("x", at(1, 22)): (2, 2, 7), (None, at(3, 8)): (1, 0, 0)}
    assert {r.call_id for r in exchange.off_duty_calls(log, usable).collect()} == {"C"}
    assert {r.reason for r in unusable.collect()} == {"ends_before_start", "no_oper"}


@pytest.mark.parametrize("buckets", [1, 5])
def test_overdraft_periods(spark, buckets):
    moves = [5, -6, None, 1, -3, 2, 9, -20]  # balances 5 -1 -1 0 -3 -1 8 -12
    points = spark.createDataFrame([(1, i, v) for i, v in enumerate(moves)], "series_id long, pos long, value int")
    assert rows(sequences.overdraft_periods(points, buckets)) == [
        (1, 1, 1, 2, 2, -1, False), (1, 2, 4, 5, 2, -3, False), (1, 3, 7, 7, 1, -12, True)]


SHIFTS = "oper_id long, team string, shift_start timestamp_ntz, shift_end timestamp_ntz"


def test_a_far_off_shift_end_makes_no_rows_for_days_without_calls(spark):
    usable = spark.createDataFrame([(1, "x", at(1, 8), dt.datetime(9999, 12, 31)), (2, "x", dt.datetime(1, 1, 2), at(1, 9))], SHIFTS)
    log = spark.createDataFrame([("A", 1, at(2, 5), 7), ("B", 1, at(1, 7), 7), ("C", 2, at(1, 8), 1)], LOG)
    assert exchange._on_duty(log, log, usable)[1].count() == 3
    assert {r.call_id for r in exchange.off_duty_calls(log, usable).collect()} == {"B"}


def test_timesheet_counts_every_moment_once(spark):
    """A shift over a Sunday night, one that overlaps it, and calls that overlap each other and the end of the shift."""
    shifts = spark.createDataFrame([
        (1, "x", at(5, 22), at(6, 2)), (1, "y", at(6, 1), at(6, 3)), (1, "y", at(6, 1), at(6, 3)), (2, "x", at(6, 3), at(6, 2)), (2, "x", at(6, 3), None)], SHIFTS)
    log = spark.createDataFrame([
        ("A", 1, at(6, 2, 59), 120), ("B", 1, at(6, 2, 59, 30), 120), ("B", 1, at(6, 2, 59, 30), 120), ("C", 2, at(7, 9), 5), ("D", 2, at(7, 9), None), ("E", None, at(6, 2), 0)], LOG)
    first, second = dt.date(2023, 2, 27), dt.date(2023, 3, 6)
    assert rows(attendance.timesheet(log, shifts)) == [(1, first, 7200.0, 0.0, 0.0), (1, second, 10800.0, 60.0, 90.0), (2, second, 0.0, 0.0, 5.0)]


def test_missed_calls_see_who_is_free(spark):
    shifts = spark.createDataFrame([(1, "x", at(1, 22), at(2, 6)), (1, "y", at(2, 0), at(2, 1)), (2, "x", at(1, 22), at(2, 6)), (3, "x", at(2, 5), None)], SHIFTS)
    log = spark.createDataFrame([
        ("A", 1, at(2, 0, 30), 60), ("M", None, at(2, 0, 30), 0), ("M", None, at(2, 0, 30), 0), (None, None, at(2, 0, 31), 0), ("N", None, at(2, 6), 0),
        ("P", None, at(1, 22), None)], LOG)
    found = {(r.call_id, r.started_at): (r.on_duty, r.free) for r in attendance.missed_calls(log, shifts).collect()}
    assert found == {("M", at(2, 0, 30)): (2, 1), (None, at(2, 0, 31)): (2, 2), ("N", at(2, 6)): (0, 0), ("P", at(1, 22)): (2, 2)}


@pytest.mark.parametrize("buckets", [1, 5])
def test_oldest_money_is_settled_first(spark, buckets):
    moves = [(1, 1, 5), (1, 2, -3), (1, 3, -4), (1, 4, 6), (1, 4, 6), (1, 5, 0), (2, 6, -2147483648), (2, 7, None), (2, 8, 8), (3, 9, 1)]
    parts = settlement.fifo_parts(spark.createDataFrame(moves, "series_id long, pos long, value int"), buckets)
    assert rows(settlement.settled(parts)) == [(1, 1, 2, 3), (1, 1, 3, 2), (1, 4, 3, 2), (2, 8, 6, 8)]
    assert rows(settlement.open_units(parts)) == [(1, 4, 4), (2, 6, -2147483640), (3, 9, 1)]


def test_incomplete_records_take_the_only_call_that_fits(spark):
    log = spark.createDataFrame([
        ("AA", 1, at(1, 9), 5), ("AA", 1, at(1, 8), 5), ("BB", 1, at(1, 9), 5), ("BB", 2, at(1, 9), 5), ("CC", 3, at(1, 9), 5), ("DD", 3, at(1, 12), 5), ("EE", None, at(1, 9), 0)], LOG)
    day = dt.date(2023, 3, 1)
    calls = spark.createDataFrame([
        (None, " aa", "1", 1, at(2, 9)), (None, " aa", "1", 1, at(2, 9)), (day, "bb", "2", None, at(2, 9)), (None, "Bb", "3", 2, at(2, 9)), (day, None, "4", 3, at(1, 10)),
        (day, " ", "5", 3, at(2, 9)), (None, "ee", "6", None, at(2, 9)), (None, None, "7", None, at(1, 9)), (day, "AA", "8", 1, at(2, 9)), (None, "aa", "9", 2, at(2, 9))],
        "call_date date, call_id string, audio_file string, oper_id int, received_at timestamp_ntz")
    found = {r.audio_file: (r.call_id, r.call_date, r.oper_id, r.status) for r in completion.complete_records(calls, log).collect()}
    assert found == {
        "1": ("AA", day, 1, "completed"), "2": ("bb", day, None, "ambiguous"), "3": ("BB", day, 2, "completed"), "4": ("CC", day, 3, "completed"), "5": (" ", day, 3, "ambiguous"),
        "6": ("ee", None, None, "unknown"), "7": ("CC", day, 3, "completed"), "9": ("aa", None, 2, "unknown")}


def test_roster_gaps_take_the_emptiest_moment_of_an_hour(spark):
    """Operator 1 leaves at 8:30 and 2 comes at 8:40; a repeated, an overlapping and an endless shift count once."""
    shifts = spark.createDataFrame([
        (1, "x", at(6, 7), at(6, 8, 30)), (1, "y", at(6, 7, 30), at(6, 8)), (2, "x", at(6, 8, 40), at(7, 9, 20)), (2, "x", at(6, 8, 40), at(7, 9, 20)),
        (3, "x", at(7, 9), dt.datetime(9999, 12, 31)), (None, "x", at(6, 7), at(6, 9)), (4, "x", at(8, 7), at(8, 7))], SHIFTS)
    log = spark.createDataFrame([(str(h), 1, at(day, h), 60) for day in (6, 7) for h in (7, 8, 9)], LOG)
    first, second = dt.date(2023, 3, 6), dt.date(2023, 3, 7)
    assert rows(attendance.roster_gaps(log, shifts)) == [
        (first, 7, 1, 1, 0), (first, 8, 1, 0, -1), (first, 9, 1, 1, 0), (second, 7, 1, 1, 0), (second, 8, 1, 1, 0), (second, 9, 1, 1, 0)]
