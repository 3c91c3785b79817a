"""Reports on the telephone exchange's log: load by hour, lines in use, staffing, shifts, missing records.

The exchange may write a row twice, so rows equal in every column count once.
Moments are whole seconds: per-second aggregates bound what one task can get of
a busy operator or day.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized_call_id
from ledgerlens.session import ship_package


def calls_hourly_profile(log: DataFrame) -> DataFrame:
    """(oper_id, hour, calls): calls of each operator by the hour of day in which they started."""
    answered = log.where(F.col("oper_id").isNotNull()).distinct()
    return answered.groupBy("oper_id", F.hour("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("calls"))


def peak_concurrent_calls(log: DataFrame) -> DataFrame:
    """(date, peak, peak_at): the most calls in progress at a call's start on each day, and the first such moment.

    Starts and ends are netted per moment, so a day holds at most 86,400 rows.
    The running sum goes through one day at a time; calls still in progress
    from earlier days come in as a carry from the table of daily totals.
    """
    talks = log.where(F.col("talk_s") > 0).distinct()
    starts = talks.select(F.col("started_at").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("start"))
    ends = talks.select(F.timestamp_add("SECOND", "talk_s", "started_at").alias("at"), F.lit(-1).alias("step"),
                        F.lit(0).alias("start"))
    moments = (
        starts.unionByName(ends)
        .groupBy(F.to_date("at").alias("date"), "at")
        .agg(F.sum("step").alias("step"), F.max("start").alias("start"))
    )
    days = moments.groupBy("date").agg(F.sum("step").alias("step"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("date", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carry"))
    day = Window.partitionBy("date")
    running = F.sum("step").over(day.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    busy = (
        moments.withColumn("running", running)
        .join(carry, "date")
        .where(F.col("start") == 1)
        .withColumn("calls", (F.col("carry") + F.col("running")).cast("long"))
        .withColumn("peak", F.max("calls").over(day))
    )
    return busy.where(F.col("calls") == F.col("peak")).groupBy("date", "peak").agg(F.min("at").alias("peak_at"))


def operators_needed(load: float, mean_talk_s: float, target: float, wait_s: float) -> int:
    """Fewest operators above ``load`` (in erlangs) that answer a share ``target`` of callers within ``wait_s`` seconds."""
    n, blocked = 0, 1.0  # Erlang B with n operators, then Erlang C from it
    while True:
        n += 1
        blocked = load * blocked / (n + load * blocked)
        if n > load:
            waits = n * blocked / (n - load * (1 - blocked))
            if 1 - waits * math.exp(-(n - load) * wait_s / mean_talk_s) >= target:
                return n


def staffing_requirement(log: DataFrame, target: float = 0.8, wait_s: float = 20) -> DataFrame:
    """Operators that each hour of the week needs, from its mean number and length of calls.

    The log is reduced to one row for each date and hour; Python only sees the
    168 hours of a week.  Unanswered calls count; hours without a talk give no row.
    """
    ship_package()
    talked = F.when(F.col("talk_s") > 0, F.col("talk_s"))
    hours = (
        log.distinct()
        .groupBy(F.to_date("started_at").alias("date"), F.hour("started_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(talked).alias("talk_s"), F.count(talked).alias("talks"))
        .withColumn("weekday", F.weekday("date") + 1)
    )
    days = hours.groupBy("weekday").agg(F.count_distinct("date").alias("days"))
    week = (
        hours.groupBy("weekday", "hour")
        .agg(*[F.sum(c).alias(c) for c in ("calls", "talk_s", "talks")])
        .where(F.col("talks") > 0)
        .join(days, "weekday")
        .select("weekday", "hour", (F.col("calls") / F.col("days")).alias("calls_per_hour"),
                (F.col("talk_s") / F.col("talks")).alias("mean_talk_s"))
    )

    @F.pandas_udf("long")
    def needed(calls_per_hour: pd.Series, mean_talk_s: pd.Series) -> pd.Series:
        return pd.Series([operators_needed(c * m / 3600, m, target, wait_s)
                          for c, m in zip(calls_per_hour, mean_talk_s)], dtype="int64")

    return week.withColumn("operators", needed("calls_per_hour", "mean_talk_s"))


def split_shifts(shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, unusable rows with ``reason``), each distinct row once."""
    reason = (
        F.when(F.col("oper_id").isNull(), "no_oper")
        .when(F.col("shift_end").isNull(), "no_end")
        .when(F.col("shift_end") <= F.col("shift_start"), "ends_before_start")
    )
    tagged = shifts.distinct().withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _on_duty(log: DataFrame, calls: DataFrame, usable: DataFrame) -> tuple[DataFrame, DataFrame, list]:
    """Both sides keyed by operator and day, with the condition that a call starts within the shift.

    A shift has no rows for days before the first call or after the last, however far off it ends.
    """
    logged = log.agg(F.min(F.to_date("started_at")).alias("first"), F.max(F.to_date("started_at")).alias("last"))
    shift = usable.select(
        F.col("oper_id").alias("_oper"), "team", "shift_start", "shift_end",
        F.greatest(F.to_date("shift_start"), logged.select("first").scalar()).alias("_first"),
        F.least(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), "shift_end")), logged.select("last").scalar()).alias("_last"),
    ).where(F.col("_first") <= F.col("_last")).withColumn("_day", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    match = [
        F.col("oper_id") == F.col("_oper"), F.to_date("started_at") == F.col("_day"),
        F.col("started_at") >= F.col("shift_start"), F.col("started_at") < F.col("shift_end"),
    ]
    return calls.where(F.col("oper_id").isNotNull()), shift, match


def off_duty_calls(log: DataFrame, usable: DataFrame) -> DataFrame:
    """Answered calls, each distinct row once, that started in no shift of their operator."""
    calls, shift, match = _on_duty(log, log.distinct(), usable)
    return calls.join(shift, match, "left_anti")


def shift_load(log: DataFrame, usable: DataFrame) -> DataFrame:
    """(team, shift_start, shift_end, opers, calls, talk_s) for every shift, also without calls.

    Calls are summed per operator and second, then joined on operator and day,
    so an operator who takes a large part of all calls is spread over their days.
    """
    per_second = log.distinct().groupBy("oper_id", "started_at").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce("talk_s", F.lit(0))).alias("talk_s"))
    calls, shift, match = _on_duty(log, per_second, usable)
    group = ["team", "shift_start", "shift_end"]
    staffed = usable.select(*group, F.lit(1).alias("opers"), F.lit(0).alias("calls"), F.lit(0).alias("talk_s"))
    loaded = calls.join(shift, match).select(*group, F.lit(0).alias("opers"), "calls", "talk_s")
    return staffed.unionByName(loaded).groupBy(*group).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("opers", "calls", "talk_s")])


def reconcile_records(calls: DataFrame, log: DataFrame) -> DataFrame:
    """References that only one side knows: (call_id, problem, n_rows, first_at).

    ``no_record``: the exchange has an answered call whose record never came.
    ``no_call``: a record of a call that the exchange doesn't know.  Both tables
    go through one aggregate by reference, which combines repeats before the shuffle.
    """
    def side(df: DataFrame, at: str, answered, in_log: bool) -> DataFrame:
        return df.select(normalized_call_id(F.col("call_id")).alias("call_id"), F.col(at).alias("at"),
                         answered.alias("answered"), F.lit(in_log).alias("in_log"))

    both = side(log, "started_at", F.col("oper_id").isNotNull(), True).unionByName(
        side(calls, "received_at", F.lit(False), False)).where(F.col("call_id") != "")
    refs = both.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("at").alias("first_at"), F.max("answered").alias("answered"),
        F.max("in_log").alias("logged"), F.min("in_log").alias("only_logged"))
    problem = F.when(F.col("only_logged") & F.col("answered"), "no_record").when(~F.col("logged"), "no_call")
    return refs.select("call_id", problem.alias("problem"), "n_rows", "first_at").where(F.col("problem").isNotNull())
