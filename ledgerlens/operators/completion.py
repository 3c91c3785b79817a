"""Delivered call records with a missing date, operator or reference, filled in from the exchange's log."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized_call_id
from ledgerlens.operators.calls import CALL_COLUMNS
from ledgerlens.session import reliable_checkpoint

PARTS = ("reference", "date", "oper")


def complete_records(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Each distinct incomplete row of ``calls`` once, completed if exactly one call of the log fits, with ``status``.

    A call fits if it agrees in what the record has and started before the record arrived.  A record
    without a reference can only belong to a call whose reference no record has.  status is completed,
    ambiguous (several fit) or unknown.

    Whether one or several calls fit shows in the two earliest of those that agree, so each group of
    calls is cut down to two before it meets the records.
    """
    reference = F.nullif(normalized_call_id(F.col("call_id")), F.lit(""))
    records = calls.select(*CALL_COLUMNS, reference.alias("reference"), F.col("call_date").alias("date"), F.col("oper_id").cast("long").alias("oper"))
    incomplete = reliable_checkpoint(records.where(F.greatest(*(F.col(c).isNull() for c in PARTS))).distinct())
    known = log.select(reference.alias("reference"), F.to_date("started_at").alias("date"), F.col("oper_id").cast("long").alias("oper"), "started_at")
    all_calls = reliable_checkpoint(known.dropna().groupBy(*PARTS).agg(F.min("started_at").alias("start")))
    unclaimed = reliable_checkpoint(all_calls.join(records.select("reference").dropna(), "reference", "left_anti"))
    filled = []
    for has in product((True, False), repeat=3):
        if not all(has):
            given = [c for c, h in zip(PARTS, has) if h]
            own = incomplete.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() == F.lit(h) for c, h in zip(PARTS, has))))
            filled.append(_filled(own, all_calls if has[0] else unclaimed, given))
    return reduce(DataFrame.unionByName, filled)


def _filled(records: DataFrame, found: DataFrame, given: list[str]) -> DataFrame:
    keyed = found.withColumn("all", F.lit(0))
    by = ["all", *given]
    two = keyed.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("start", *PARTS))).where(F.col("place") <= 2)
    first = F.min_by(F.struct(*PARTS), "place")
    earliest = two.groupBy(*by).agg(first.alias("call"), F.min("start").alias("first"), F.max(F.when(F.col("place") == 2, F.col("start"))).alias("second"))
    joined = records.withColumn("all", F.lit(0)).join(earliest, by, "left")
    fits = F.col("first") <= F.col("received_at")
    status = F.when(F.col("second") <= F.col("received_at"), "ambiguous").when(fits, "completed").otherwise("unknown")
    done = F.col("status") == "completed"
    return joined.withColumn("status", status).select(
        F.when(done, F.col("call.date")).otherwise(F.col("call_date")).alias("call_date"),
        F.when(done, F.col("call.reference")).otherwise(F.col("call_id")).alias("call_id"), "audio_file",
        F.when(done, F.col("call.oper")).otherwise(F.col("oper_id").cast("long")).alias("oper_id"), "received_at", "status")
