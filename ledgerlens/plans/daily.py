"""The daily statistics job on real deliveries: bad records set aside, each call counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized_call_id, run_stamp
from ledgerlens.operators.calls import (latest_versions, order_stat_oper, stamp_run_time, stat_oper_counts, tag_rejected,
                                        totals_from_oper_counts)
from ledgerlens.operators.pending import PendingDates
from ledgerlens.plans.incremental import replace_partitions
from ledgerlens.session import parse_run_at, reliable_checkpoint


def run_daily_statistics(spark: SparkSession, calls: DataFrame, pending_path: str, out: str, run_at=None) -> DataFrame:
    """Count the latest version of each call on the pending dates, newest date first, and return the statistics.

    Writes under ``out``: ``rejected`` (unusable rows with their reason, one
    partition for each run), ``stat_oper`` and ``stat_total`` (both replaced).
    Only calls with some version on a pending date are brought to their latest version.
    The pending list, a Parquet table, is emptied last: a run that stops
    earlier can simply start again.  A date listed twice counts once.
    """
    run_at = parse_run_at(run_at)
    pending = spark.read.parquet(pending_path)
    snap = PendingDates.snapshot(pending, distinct=True)
    tagged = tag_rejected(calls)
    rejected = tagged.where(F.col("reason").isNotNull())
    replace_partitions(rejected.withColumn("run", F.lit(run_stamp(run_at))), f"{out}/rejected", "run")
    usable = tagged.where(F.col("reason").isNull())
    reference = normalized_call_id(F.col("call_id"))
    asked = snap.restrict(usable).select(reference.alias("asked")).distinct()
    current = latest_versions(usable.join(asked, reference == F.col("asked"), "left_semi"))
    counts = reliable_checkpoint(stat_oper_counts(current, snap))
    by_oper = stamp_run_time(order_stat_oper(counts), run_at)
    by_oper.write.mode("overwrite").parquet(f"{out}/stat_oper")
    totals = totals_from_oper_counts(counts).orderBy(F.col("date").desc())
    stamp_run_time(totals, run_at).write.mode("overwrite").parquet(f"{out}/stat_total")
    reliable_checkpoint(pending.limit(0)).write.mode("overwrite").parquet(pending_path)
    return by_oper
