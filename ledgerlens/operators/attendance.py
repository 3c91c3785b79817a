"""Time that operators spend on duty and in calls.

Shifts and calls of one operator may overlap.  Their starts and ends are netted for each moment, and
a running sum over an operator's week tells what holds between two moments.  So every moment counts
once, and a busy operator is spread over their weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.exchange import split_shifts, staffing_requirement


def _monday(moment: Column) -> Column:
    day = F.to_date(moment)
    return F.date_sub(day, F.weekday(day))


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6


def duty_and_talk(log: DataFrame, shifts: DataFrame) -> DataFrame:
    """(oper_id, week, start, end, on_duty, talking): stretches in which an operator is on duty, in a call or both.

    Unusable roster rows and calls without an operator or length are left out.  Stretches of one
    operator don't overlap; week is the Monday of the week that they lie in.
    """
    duty = split_shifts(shifts)[0].select("oper_id", F.col("shift_start").alias("start"), F.col("shift_end").alias("end"), F.lit(1).alias("duty"), F.lit(0).alias("talk"))
    talks = log.where(F.col("oper_id").isNotNull() & (F.col("talk_s") > 0)).select(
        "oper_id", F.col("started_at").alias("start"), F.timestamp_add("SECOND", "talk_s", "started_at").alias("end"), F.lit(0).alias("duty"), F.lit(1).alias("talk"))
    last = F.timestamp_add("MICROSECOND", F.lit(-1), "end")
    weekly = duty.unionByName(talks).withColumn("week", F.explode(F.sequence(_monday(F.col("start")), _monday(last), F.expr("INTERVAL 7 DAYS"))))
    begins, ends = F.greatest("start", F.col("week").cast("timestamp_ntz")), F.least("end", F.date_add("week", 7).cast("timestamp_ntz"))
    moments = weekly.select("oper_id", "week", F.explode(F.array(
        F.struct(begins.alias("start"), F.col("duty"), F.col("talk")), F.struct(ends.alias("start"), (-F.col("duty")).alias("duty"), (-F.col("talk")).alias("talk")))).alias("m"))
    netted = moments.groupBy("oper_id", "week", "m.start").agg(F.sum("m.duty").alias("duty"), F.sum("m.talk").alias("talk"))
    w = Window.partitionBy("oper_id", "week").orderBy("start")
    return netted.select(
        "oper_id", "week", "start", F.lead("start").over(w).alias("end"),
        *((F.sum(c).over(w) > 0).alias(name) for c, name in (("duty", "on_duty"), ("talk", "talking")))).where(F.col("on_duty") | F.col("talking"))


def timesheet(log: DataFrame, shifts: DataFrame) -> DataFrame:
    """(oper_id, week, duty_s, duty_talk_s, extra_s): seconds on duty, of these in calls, and in calls off duty."""
    duty, talking, length = F.col("on_duty"), F.col("talking"), _seconds("start", "end")
    return duty_and_talk(log, shifts).groupBy("oper_id", "week").agg(
        *(F.sum(F.when(held, length).otherwise(0.0)).alias(name)
          for held, name in ((duty, "duty_s"), (duty & talking, "duty_talk_s"), (~duty & talking, "extra_s"))))


def missed_calls(log: DataFrame, shifts: DataFrame) -> DataFrame:
    """(call_id, started_at, on_duty, free): each unanswered call with the operators on duty and the free ones among them.

    The numbers change only where some operator's stretch starts or ends.  These changes are summed
    up for each moment, then day by day, with a carry from the days before.
    """
    missed = log.where(F.col("oper_id").isNull()).distinct().select("call_id", "started_at")
    changes = duty_and_talk(log, shifts).where("on_duty").select((~F.col("talking")).cast("int").alias("free"), F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("m"))
    moments = changes.select("m.at", F.col("m.step").alias("on_duty"), (F.col("free") * F.col("m.step")).alias("free")).unionByName(
        missed.select(F.col("started_at").alias("at"), F.lit(0).alias("on_duty"), F.lit(0).alias("free"))).groupBy(
        F.to_date("at").alias("date"), "at").agg(F.sum("on_duty").alias("on_duty"), F.sum("free").alias("free"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carry = moments.groupBy("date").agg(F.sum("on_duty").alias("on_duty"), F.sum("free").alias("free")).select(
        "date", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("on_duty", "free")))
    day = Window.partitionBy("date").orderBy("at")
    known = moments.select("date", "at", *(F.sum(c).over(day).alias(c) for c in ("on_duty", "free"))).join(carry, "date").select(
        F.col("at").alias("started_at"), *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("on_duty", "free")))
    return missed.join(known, "started_at").select("call_id", "started_at", "on_duty", "free")


def roster_gaps(log: DataFrame, shifts: DataFrame, target: float = 0.8, wait_s: float = 20) -> DataFrame:
    """(date, hour, needed, on_duty, gap): operators that each hour needs, and the fewest on duty at any moment of it.

    Covers the dates on which a shift starts and the hours that have calls to learn the need from.  Changes
    in the number on duty are summed up within each hour, with a carry from the table of hours before, so
    one task gets the moments of an hour.  Shifts count up to the end of the last date, however far off they end.
    """
    usable = split_shifts(shifts)[0]
    dates = usable.select(F.to_date("shift_start").alias("date")).distinct()
    known_end = F.date_add(dates.agg(F.max("date")).scalar(), 1).cast("timestamp_ntz")
    duty = duty_and_talk(log.where(F.lit(False)), usable.withColumn("shift_end", F.least("shift_end", known_end)))
    changes = duty.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.lit(False).alias("asked")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("asked")))).alias("m")).select("m.*")
    starts = dates.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).select(
        F.timestamp_add("HOUR", "hour", F.col("date").cast("timestamp_ntz")).alias("at"), F.lit(0).alias("step"), F.lit(True).alias("asked"))
    moments = changes.unionByName(starts).groupBy("at").agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    hour = Window.partitionBy("date", "hour").orderBy("at")
    hours = (
        moments.withColumns({"date": F.to_date("at"), "hour": F.hour("at")})
        .withColumn("running", F.sum("step").over(hour))
        .groupBy("date", "hour").agg(F.sum("step").alias("step"), F.min("running").alias("lowest"), F.max("asked").alias("asked"))
    )
    earlier = Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    staffed = hours.withColumn("on_duty", F.coalesce(F.sum("step").over(earlier), F.lit(0)) + F.col("lowest")).where("asked")
    needed = staffing_requirement(log, target, wait_s).select("weekday", "hour", F.col("operators").alias("needed"))
    return staffed.withColumn("weekday", F.weekday("date") + 1).join(F.broadcast(needed), ["weekday", "hour"]).select(  # 168 rows at most
        "date", "hour", "needed", "on_duty", (F.col("on_duty") - F.col("needed")).alias("gap"))
