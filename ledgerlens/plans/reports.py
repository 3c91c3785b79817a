"""Batch reports over a folder of tables.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns the report as a lazy DataFrame; nothing is collected.  Parameters
that a report needs (run time, cut-off dates, sizes) have keyword defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (attendance, backdating, batching, calls, completion, estimates, exchange, relational, sequences,
                                  settlement)
from ledgerlens.operators.pending import PendingDates
from ledgerlens.sources.tables import read_table

# Run time stamped on statistics when the caller gives none, so reruns compare equal.
DEFAULT_RUN_AT = _dt.datetime(2024, 2, 1, 9, 5, 7)


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "calls")


def _pending(spark: SparkSession, folder: str, distinct: bool = False) -> PendingDates:
    return PendingDates.snapshot(read_table(spark, folder, "pending_dates"), distinct=distinct)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insert_log")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_points")


# Call statistics -----------------------------------------------------------

def stat_total(spark: SparkSession, folder: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    return calls.stat_total(_calls(spark, folder), _pending(spark, folder), run_at)


def stat_oper(spark: SparkSession, folder: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    return calls.stat_oper(_calls(spark, folder), _pending(spark, folder), run_at)


def stat_total_dedup_pending(spark: SparkSession, folder: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    return calls.stat_total(_calls(spark, folder), _pending(spark, folder, distinct=True), run_at)


def calls_on_pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    return calls.calls_on_pending_dates(_calls(spark, folder), _pending(spark, folder))


def pending_date_status(spark: SparkSession, folder: str) -> DataFrame:
    return calls.pending_date_status(_calls(spark, folder), _pending(spark, folder))


def calls_per_date(spark: SparkSession, folder: str) -> DataFrame:
    return calls.calls_per_date(_calls(spark, folder))


def calls_per_date_oper(spark: SparkSession, folder: str) -> DataFrame:
    return calls.calls_per_date_oper(_calls(spark, folder))


def stamp_run_time(spark: SparkSession, folder: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    return calls.stamp_run_time(calls.calls_per_date(_calls(spark, folder)), run_at)


def sort_calls_desc(spark: SparkSession, folder: str) -> DataFrame:
    return calls.sort_calls_desc(_calls(spark, folder))


def empty_like(spark: SparkSession, folder: str) -> DataFrame:
    return calls.empty_like(_calls(spark, folder))


def oper_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    return calls.oper_daily_share(_calls(spark, folder))


def top_operators_per_date(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return calls.top_operators_per_date(_calls(spark, folder), k)


def oper_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return calls.oper_activity_span(_calls(spark, folder))


def oper_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    return calls.oper_rolling_7day(_calls(spark, folder))


def duplicate_call_ids(spark: SparkSession, folder: str) -> DataFrame:
    return calls.duplicate_call_ids(_calls(spark, folder))


def late_calls(spark: SparkSession, folder: str, min_days: int = 2) -> DataFrame:
    return calls.late_calls(_calls(spark, folder), min_days)


def stale_stat_dates(spark: SparkSession, folder: str,
                     refreshed_at=_dt.datetime(2023, 4, 20)) -> DataFrame:
    return calls.stale_stat_dates(_calls(spark, folder), _pending(spark, folder, distinct=True), refreshed_at)


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The per-operator statistics question asked in SQL over two registered views."""
    _calls(spark, folder).createOrReplaceTempView("calls")
    read_table(spark, folder, "pending_dates").createOrReplaceTempView("pending_dates")
    return spark.sql(PENDING_OPER_COUNTS_SQL)


# The per-operator statistics question over views named calls and pending_dates.
PENDING_OPER_COUNTS_SQL = """
SELECT c.call_date AS date, c.oper_id, COUNT(*) AS count
FROM calls c
JOIN pending_dates p ON c.call_date = p.call_date
GROUP BY c.call_date, c.oper_id
ORDER BY date DESC, c.oper_id DESC NULLS LAST
"""


# Estimates -----------------------------------------------------------------

def approx_distinct_call_ids(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_call_ids(_calls(spark, folder))


def heavy_hitter_operators(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_hitter_operators(_calls(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_arrival_delay_quantiles(_calls(spark, folder))


def audio_review_sample(spark: SparkSession, folder: str, k: int = 3, seed: int = 20230206) -> DataFrame:
    return estimates.audio_review_sample(_calls(spark, folder), k, seed)


def daily_volume_forecast(spark: SparkSession, folder: str,
                          cutoff: _dt.date = _dt.date(2023, 4, 17)) -> DataFrame:
    return estimates.daily_volume_forecast(_calls(spark, folder), cutoff)


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.volume_anomalies(_calls(spark, folder))


def operator_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return estimates.operator_profile_clusters(_calls(spark, folder), k)


# Insert-log audit ----------------------------------------------------------

def backdated_ids(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.backdated_ids(_log(spark, folder))


def backdated_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.backdated_lateness(_log(spark, folder))


def backdated_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.backdated_by_day(_log(spark, folder))


def backdated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.backdated_pairs(_log(spark, folder))


def backdated_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.backdated_pair_counts(_log(spark, folder))


def min_backdated_removals(spark: SparkSession, folder: str) -> DataFrame:
    return backdating.min_backdated_removals(_log(spark, folder))


def distinct_entry_ids(spark: SparkSession, folder: str) -> DataFrame:
    return relational.distinct_ids(_log(spark, folder))


def sort_log_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return relational.sort_by_id(_log(spark, folder))


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    return relational.project_alias(_log(spark, folder))


def row_to_text(spark: SparkSession, folder: str) -> DataFrame:
    return relational.rows_as_text(_log(spark, folder))


def backdated_ids_sheet_typed(spark: SparkSession, folder: str) -> DataFrame:
    parsed = relational.parse_log_cells(read_table(spark, folder, "log_sheet"))
    return backdating.backdated_ids(parsed)


# Series --------------------------------------------------------------------

def sign_changes(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sign_changes(_points(spark, folder))


def sign_changes_total(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sign_changes_total(_points(spark, folder))


def sign_changes_array(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sign_changes_array(read_table(spark, folder, "series_lists"))


def filter_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.filter_nonzero(_points(spark, folder))


def adjacent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.adjacent_pairs(_points(spark, folder))


def count_opposite_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.count_opposite_pairs(_points(spark, folder))


def sign_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sign_change_events(_points(spark, folder))


def sign_runs(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sign_runs(_points(spark, folder))


def top_flipping_series(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.top_flipping_series(_points(spark, folder))


def series_sign_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.series_sign_summary(_points(spark, folder))


# Work queue ----------------------------------------------------------------

def assign_batches(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    return batching.assign_batches(read_table(spark, folder, "work_queue"), size).select(
        "pos", "row_no", "batch_no"
    )


def batched_map(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    return batching.batched_map(read_table(spark, folder, "work_queue"), batching.multiply_by_100, size)


def reference_sql(name: str) -> str | None:
    """Brute-force SQL (DuckDB dialect) stating what report ``name`` returns, if one exists.

    The statements read views named after the tables and are used to test the
    Spark plans on small inputs.
    """
    from importlib import resources

    path = resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


# Jobs that keep output tables, each run in a fresh folder under the checkpoint root ---

def log_sheet_parse(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed log cells with a status; unreadable rows are also written to a quarantine table."""
    from ledgerlens.plans.audit import parse_log_sheet
    from ledgerlens.session import fresh_dir

    target = quarantine_path or fresh_dir(spark, "log-quarantine")
    return parse_log_sheet(read_table(spark, folder, "log_sheet"), target)


def calls_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted calls (each distinct row once); rejected rows go to a quarantine table."""
    from ledgerlens.plans.ingest import validate_calls_job
    from ledgerlens.session import fresh_dir

    base = fresh_dir(spark, "calls-validated")
    return validate_calls_job(spark, f"{folder.rstrip('/')}/calls.parquet", f"{base}/accepted", f"{base}/quarantine")


def calls_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Calls merged into an empty latest-version table keyed by normalised call reference."""
    from ledgerlens.plans.ingest import upsert_calls
    from ledgerlens.session import fresh_dir

    return upsert_calls(spark, _calls(spark, folder), fresh_dir(spark, "calls-latest"))


def backdated_ids_incremental(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Two audit rounds over stored state: ids up to ``cut`` (default the lower median id), then the rest."""
    from ledgerlens.plans.incremental import audit_round, flagged_ids, lower_median_id
    from ledgerlens.session import fresh_dir

    log = _log(spark, folder)
    k = cut if cut is not None else lower_median_id(log)
    state = fresh_dir(spark, "audit-state")
    audit_round(spark, log, state, 1, k)
    audit_round(spark, log, state, 2, None)
    return flagged_ids(spark, state)


def late_share_by_oper(spark: SparkSession, folder: str, min_days: int = 2) -> DataFrame:
    """Operators whose call records tend to arrive late."""
    return calls.late_share_by_oper(_calls(spark, folder), min_days)


def backdated_rows_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook export: readable log rows and how many of them are backdated."""
    parsed = relational.parse_log_cells(read_table(spark, folder, "log_sheet"))
    return backdating.backdated_rows_by_source(parsed, "book")


def calls_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per operator on each weekday, for staffing."""
    return calls.calls_weekday_profile(_calls(spark, folder))


def longest_sign_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' longest stretch of same-signed values."""
    return sequences.longest_sign_run(_points(spark, folder))


def overdraft_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches during which an account's running balance is below zero."""
    return sequences.overdraft_periods(_points(spark, folder))


# Exchange log ---------------------------------------------------------------

def _exchange(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exchange_log")


def calls_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of each operator by hour of day, for staffing by shift."""
    return exchange.calls_hourly_profile(_exchange(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls in progress at once on each day, and when, to size phone lines."""
    return exchange.peak_concurrent_calls(_exchange(spark, folder))


def staffing_requirement(spark: SparkSession, folder: str, target: float = 0.8, wait_s: float = 20) -> DataFrame:
    """Operators that each hour of the week needs so that most callers are answered quickly."""
    return exchange.staffing_requirement(_exchange(spark, folder), target, wait_s)


def call_record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Answered calls whose record never came, and records of calls that the exchange doesn't know."""
    return exchange.reconcile_records(_calls(spark, folder), _exchange(spark, folder))


def shift_load_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How busy each team's shifts are.

    Also writes two new tables under ``out``: ``off_duty`` (answered calls of
    operators who weren't on duty) and ``bad_shifts`` (unusable roster rows).
    """
    from ledgerlens.session import fresh_dir

    out = out or fresh_dir(spark, "shift-load")
    usable, unusable = exchange.split_shifts(read_table(spark, folder, "shifts"))
    unusable.write.parquet(f"{out}/bad_shifts")
    exchange.off_duty_calls(_exchange(spark, folder), usable).write.parquet(f"{out}/off_duty")
    return exchange.shift_load(_exchange(spark, folder), usable)


def backdated_pairs_by_book(spark: SparkSession, folder: str, min_id: int | None = None,
                            max_id: int | None = None) -> DataFrame:
    """Rows of one workbook that contradict each other: a later id with an earlier date."""
    parsed = relational.parse_log_cells(read_table(spark, folder, "log_sheet"))
    return backdating.backdated_pairs_by_book(parsed, min_id, max_id)


def operator_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Each operator's hours per week, for payroll."""
    return attendance.timesheet(_exchange(spark, folder), read_table(spark, folder, "shifts"))


def missed_call_review(spark: SparkSession, folder: str) -> DataFrame:
    """Operators on duty and free at each unanswered call, to tell understaffing from faulty routing."""
    return attendance.missed_calls(_exchange(spark, folder), read_table(spark, folder, "shifts"))


def roster_gaps(spark: SparkSession, folder: str, target: float = 0.8, wait_s: float = 20) -> DataFrame:
    """Hours of the roster with too few or too many operators for the calls that they get."""
    return attendance.roster_gaps(_exchange(spark, folder), read_table(spark, folder, "shifts"), target, wait_s)


def final_count_estimate(spark: SparkSession, folder: str, at=_dt.datetime(2023, 4, 15)) -> DataFrame:
    """Calls that each date will have once its late records are in, so that fresh statistics aren't read as too low."""
    return estimates.final_count_estimate(_calls(spark, folder), at)


def fifo_settlement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Money out settled against money in, oldest first; what stays open is written to a new table under ``out``."""
    from ledgerlens.session import fresh_dir, reliable_checkpoint

    parts = reliable_checkpoint(settlement.fifo_parts(_points(spark, folder)))
    settlement.open_units(parts).write.parquet(f"{out or fresh_dir(spark, 'settlement')}/open")
    return settlement.settled(parts)


def complete_call_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Incomplete call records filled in from the exchange's log.

    Also writes two new tables under ``out``: ``completed``, and ``set_apart`` (ambiguous and unknown ones).
    """
    from ledgerlens.session import fresh_dir, reliable_checkpoint

    out = out or fresh_dir(spark, "completed-records")
    records = reliable_checkpoint(completion.complete_records(_calls(spark, folder), _exchange(spark, folder)))
    records.where("status = 'completed'").write.parquet(f"{out}/completed")
    records.where("status <> 'completed'").write.parquet(f"{out}/set_apart")
    return records
