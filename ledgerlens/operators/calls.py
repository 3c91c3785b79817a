"""Call statistics: counts per date and operator, shares, rankings and checks.

Every count is aggregated before any join or sort, so shuffles carry partial
aggregates (map-side combine) rather than call rows, and a hot operator or
date adds rows to one aggregate instead of one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized_call_id, stamp_column, strip_ws
from ledgerlens.operators.pending import PendingDates

CALL_COLUMNS = ["call_date", "call_id", "audio_file", "oper_id", "received_at"]


def _n():
    return F.count(F.lit(1))


def calls_per_date(calls: DataFrame) -> DataFrame:
    """(date, count) for every non-null call date, repeated rows each time."""
    return (
        calls.where(F.col("call_date").isNotNull())
        .groupBy(F.col("call_date").alias("date"))
        .agg(_n().alias("count"))
    )


def calls_per_date_oper(calls: DataFrame) -> DataFrame:
    """(date, oper_id, count); a null operator is its own group, null dates are dropped."""
    return (
        calls.where(F.col("call_date").isNotNull())
        .groupBy(F.col("call_date").alias("date"), "oper_id")
        .agg(_n().alias("count"))
    )


def stamp_run_time(df: DataFrame, run_at, name: str = "stat_date_time") -> DataFrame:
    """Add the run time as dd.MM.yyyy HH:mm:ss text, the same in every row."""
    return df.withColumn(name, stamp_column(run_at))


def calls_on_pending_dates(calls: DataFrame, pending: PendingDates) -> DataFrame:
    """Each call once per pending row of its date (a date listed k times repeats its calls k times)."""
    paired = pending.join_weights(pending.restrict(calls), "call_date")
    return (
        paired.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))))
        .select(*CALL_COLUMNS)
    )


def stat_oper_counts(calls: DataFrame, pending: PendingDates) -> DataFrame:
    """Unordered (date, oper_id, count) pairs of calls with pending rows.

    Calls are filtered to pending dates in the scan, counted per (date,
    operator), and only then multiplied by how often the date is listed.
    """
    per = (
        pending.restrict(calls)
        .groupBy(F.col("call_date").alias("date"), "oper_id")
        .agg(_n().alias("n"))
    )
    return (
        pending.join_weights(per, "date")
        .select("date", "oper_id", (F.col("n") * F.col("k")).cast("long").alias("count"))
    )


def totals_from_oper_counts(oper_counts: DataFrame) -> DataFrame:
    """Per-date totals as the sum of per-operator counts (the two always agree)."""
    return oper_counts.groupBy("date").agg(F.sum("count").cast("long").alias("count"))


def order_stat_oper(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date").desc_nulls_last(), F.col("oper_id").desc_nulls_last())


def stat_oper(calls: DataFrame, pending: PendingDates, run_at) -> DataFrame:
    """(date, oper_id, count, stat_date_time), date and operator descending, null operator last."""
    return stamp_run_time(order_stat_oper(stat_oper_counts(calls, pending)), run_at)


def stat_total(calls: DataFrame, pending: PendingDates, run_at) -> DataFrame:
    """(date, count, stat_date_time), newest date first."""
    totals = totals_from_oper_counts(stat_oper_counts(calls, pending))
    return stamp_run_time(totals.orderBy(F.col("date").desc()), run_at)


def pending_date_status(calls: DataFrame, pending: PendingDates) -> DataFrame:
    """Every distinct pending date with times listed, its call count (0 if none) and has_calls."""
    counts = (
        pending.restrict(calls)
        .groupBy(F.col("call_date").alias("date"))
        .agg(_n().alias("calls"))
    )
    out = pending.weights.join(counts, "date", "left")
    return out.select(
        "date",
        F.col("k").cast("long").alias("times_listed"),
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        (F.coalesce("calls", F.lit(0)) > 0).alias("has_calls"),
    )


def sort_calls_desc(calls: DataFrame) -> DataFrame:
    """All calls, newest date first, then operator descending, nulls last in both.

    The hash of the row comes last, so that the calls of a busy operator's day spread over several tasks.
    """
    return calls.orderBy(F.col("call_date").desc_nulls_last(), F.col("oper_id").desc_nulls_last(), F.xxhash64(*calls.columns))


def _kept_oper_day(calls: DataFrame) -> DataFrame:
    return (
        calls.where(F.col("call_date").isNotNull() & F.col("oper_id").isNotNull())
        .groupBy(F.col("call_date").alias("date"), "oper_id")
        .agg(_n().alias("calls"))
    )


def oper_daily_share(calls: DataFrame) -> DataFrame:
    """Each operator's share of the day's calls (rows with null date or operator ignored)."""
    per = _kept_oper_day(calls)
    day = Window.partitionBy("date")
    return per.select(
        "date", "oper_id", "calls",
        F.sum("calls").over(day).cast("long").alias("day_calls"),
    ).withColumn("share", F.col("calls") / F.col("day_calls"))


def top_operators_per_date(calls: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest operators of each date, ties to the smaller id."""
    per = _kept_oper_day(calls)
    w = Window.partitionBy("date").orderBy(F.col("calls").desc(), F.col("oper_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int"), "oper_id", "calls")
    )


def oper_activity_span(calls: DataFrame) -> DataFrame:
    """Per operator: first and last call date, active days and total calls."""
    per = _kept_oper_day(calls)
    return per.groupBy("oper_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("calls").cast("long").alias("calls"),
    )


def oper_rolling_7day(calls: DataFrame, days: int = 7) -> DataFrame:
    """Per operator and active day: that day's calls and calls over the ``days`` calendar days ending then."""
    per = _kept_oper_day(calls).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("oper_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return per.select(
        "oper_id", "date", "calls", F.sum("calls").over(w).cast("long").alias("calls_7d")
    )


def duplicate_call_ids(calls: DataFrame) -> DataFrame:
    """Call references held by two or more rows, compared without case or outer spaces.

    Most references are unique, so rows are first counted per normalised key
    (only the key is shuffled, combined map-side); only rows of repeated keys
    go on to the per-row comparison, whose aggregates reuse the key
    partitioning.
    """
    keyed = calls.where(F.col("call_id").isNotNull()).withColumn(
        "_key", normalized_call_id(F.col("call_id"))
    )
    repeated = keyed.groupBy("_key").agg(_n().alias("_n")).where(F.col("_n") >= 2).select("_key")
    rows = keyed.join(repeated, "_key", "left_semi")
    distinct_rows = rows.groupBy("_key", *CALL_COLUMNS).agg(_n().alias("_rows"))
    return distinct_rows.groupBy(F.col("_key").alias("call_id")).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("oper_id").alias("n_opers"),
    )


def late_calls(calls: DataFrame, min_days: int = 2) -> DataFrame:
    """Calls whose record arrived ``min_days`` or more calendar days after the call date."""
    days_late = F.datediff(F.to_date("received_at"), F.col("call_date"))
    return (
        calls.where(F.col("call_date").isNotNull())
        .select("call_date", "call_id", "oper_id", "received_at", days_late.cast("int").alias("days_late"))
        .where(F.col("days_late") >= min_days)
    )


def ntz_literal(value) -> "F.Column":
    """A zone-free timestamp literal from a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def stale_stat_dates(calls: DataFrame, pending: PendingDates, refreshed_at) -> DataFrame:
    """Pending dates (each once) with calls received after ``refreshed_at``: count and latest arrival."""
    late = pending.restrict(calls).where(F.col("received_at") > ntz_literal(refreshed_at))
    return late.groupBy(F.col("call_date").alias("date")).agg(
        _n().alias("late_rows"), F.max("received_at").alias("last_received")
    )


def tag_rejected(calls: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check (no_date, no_oper, no_call_id), null for usable rows."""
    reason = (
        F.when(F.col("call_date").isNull(), F.lit("no_date"))
        .when(F.col("oper_id").isNull(), F.lit("no_oper"))
        .when(F.col("call_id").isNull() | (strip_ws(F.col("call_id")) == ""), F.lit("no_call_id"))
    )
    return calls.withColumn("reason", reason)


def validate_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into (accepted rows, each distinct row once; rejected rows with ``reason``)."""
    tagged = tag_rejected(calls)
    accepted = tagged.where(F.col("reason").isNull()).select(*CALL_COLUMNS).distinct()
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def latest_versions(calls: DataFrame) -> DataFrame:
    """One row per normalised call reference: the version with the greatest
    (received_at, oper_id, audio_file, call_date), nulls lowest.

    ``max_by`` is an aggregate, so a reference delivered very often is reduced
    map-side instead of sorted in one task.
    """
    keyed = calls.withColumn("call_id", normalized_call_id(F.col("call_id"))).where(
        F.col("call_id").isNotNull() & (F.col("call_id") != "")
    )
    def nulls_low(c: str):
        return F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v"))

    order = F.struct(
        nulls_low("received_at"), nulls_low("oper_id"), nulls_low("audio_file"), nulls_low("call_date")
    )
    best = keyed.groupBy("call_id").agg(
        F.max_by(F.struct("call_date", "audio_file", "oper_id", "received_at"), order).alias("v")
    )
    return best.select("call_id", "v.call_date", "v.audio_file", "v.oper_id", "v.received_at")


def empty_like(df: DataFrame) -> DataFrame:
    """Zero rows with ``df``'s columns and types; Spark plans it as an empty relation."""
    return df.limit(0)


def late_share_by_oper(calls: DataFrame, min_days: int = 2) -> DataFrame:
    """Per operator: calls, calls whose record arrived ``min_days`` or more days late, and their share."""
    days_late = F.datediff(F.to_date("received_at"), F.col("call_date"))
    kept = calls.where(F.col("call_date").isNotNull() & F.col("oper_id").isNotNull())
    return (
        kept.groupBy("oper_id")
        .agg(_n().alias("calls"), F.count_if(days_late >= min_days).alias("late_calls"))
        .withColumn("late_share", F.col("late_calls") / F.col("calls"))
    )


def calls_weekday_profile(calls: DataFrame) -> DataFrame:
    """Per operator: calls on each weekday (Monday to Sunday) and in total, for staffing.

    Counts are combined map-side per (operator, weekday) before the pivot, so
    the pivot works on at most seven rows per operator.
    """
    kept = calls.where(F.col("call_date").isNotNull() & F.col("oper_id").isNotNull())
    per = kept.groupBy("oper_id", F.dayofweek("call_date").alias("_dow")).agg(_n().alias("_n"))
    wide = per.groupBy("oper_id").pivot("_dow", list(range(1, 8))).agg(F.sum("_n"))
    names = {2: "mon", 3: "tue", 4: "wed", 5: "thu", 6: "fri", 7: "sat", 1: "sun"}
    order = [2, 3, 4, 5, 6, 7, 1]
    cols = [F.coalesce(F.col(str(d)), F.lit(0)).cast("long").alias(names[d]) for d in order]
    total = sum((F.coalesce(F.col(str(d)), F.lit(0)) for d in order), F.lit(0)).cast("long").alias("calls")
    return wide.select("oper_id", *cols, total)
