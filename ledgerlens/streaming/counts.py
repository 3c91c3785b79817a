"""Streaming call counts: on-time and late counts per call date, and per-operator
counts for the pending dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.calls import stat_oper_counts
from ledgerlens.operators.pending import PendingDates
from ledgerlens.plans.ingest import CALLS_SCHEMA
from ledgerlens.streaming.common import file_stream, write_batch_partition


DAILY_COUNTS = "date date, on_time long, late long, max_received timestamp_ntz, batch_id long"
PENDING_COUNTS = "date date, oper_id int, count long, batch_id long"


def is_late(lateness_days: int) -> F.Column:
    """A row is late when it arrived at or after call_date + ``lateness_days`` at 00:00.

    The split depends only on the row's own values, never on arrival order.
    """
    deadline = F.date_add(F.col("call_date"), lateness_days).cast("timestamp_ntz")
    return F.col("received_at") >= deadline


def start_daily_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                       lateness_days: int = 3, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: on-time and late counts per date, and the late rows in a side table.

    Both go to partitions named by the micro-batch id (``out``/counts and
    ``out``/late), so a replayed micro-batch rewrites its own output.  A
    date's counts are final once the latest arrival seen passes its deadline:
    no on-time row for it can still arrive.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read again for the late rows: that costs less than keeping every row of the micro-batch.
        rows = batch.where(F.col("call_date").isNotNull()).withColumn("_late", is_late(lateness_days))
        counts = rows.groupBy(F.col("call_date").alias("date")).agg(
            F.count_if(~F.col("_late")).alias("on_time"),
            F.count_if(F.col("_late")).alias("late"),
            F.max("received_at").alias("max_received"),
        )
        write_batch_partition(counts, f"{out}/counts", batch_id)
        write_batch_partition(rows.where(F.col("_late")).drop("_late"), f"{out}/late", batch_id)

    stream = file_stream(spark, source, CALLS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, out: str, lateness_days: int = 3) -> DataFrame:
    """(date, on_time, late) summed over micro-batches, with ``final`` marking settled dates."""
    counts = spark.read.schema(DAILY_COUNTS).parquet(f"{out}/counts")
    seen = counts.agg(F.max("max_received")).first()[0]
    per_date = counts.groupBy("date").agg(
        F.sum("on_time").cast("long").alias("on_time"), F.sum("late").cast("long").alias("late")
    )
    return per_date.withColumn(
        "final", F.date_add("date", lateness_days).cast("timestamp_ntz") <= F.lit(seen)
    )


def start_pending_counts(spark: SparkSession, source: str, pending: DataFrame, out: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep (date, oper_id, count) current for the pending dates.

    The pending list is read once when the stream starts.  Each micro-batch
    writes its own counts to its own partition and readers sum them, so a
    replayed micro-batch replaces what it wrote and earlier counts are never
    rewritten.
    """
    snap = PendingDates.snapshot(pending)

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(stat_oper_counts(batch, snap.for_session(batch.sparkSession)), f"{out}/counts", batch_id)

    stream = file_stream(spark, source, CALLS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_pending_counts(spark: SparkSession, out: str) -> DataFrame:
    """(date, oper_id, count) summed over micro-batches."""
    parts = spark.read.schema(PENDING_COUNTS).parquet(f"{out}/counts")
    return parts.groupBy("date", "oper_id").agg(F.sum("count").alias("count"))
