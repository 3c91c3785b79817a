"""Flag backdated inserts while the insert log streams in.

Rows may arrive in any order.  The received log is stored partitioned by id
bucket (id >> ``shift``), with a small table of the latest date per bucket.  The
first rows settle ``shift``: however far apart ids lie, a bucket holds many rows,
so the number of folders follows the number of rows.  New rows can change flags in two ways only, and each micro-batch
re-audits just those rows:

1. a new row is flagged by rows with smaller ids: its bucket's stored rows
   (read alone, thanks to partition pruning) give the running maximum inside
   the bucket, and the per-bucket table gives the carry from earlier buckets;
2. an older row with a larger id and an earlier date than some new row is now
   flagged: candidates are stored rows above the smallest new id and before
   the latest new date (pushed-down filters), checked against the running
   maximum of the new rows' dates.

Flags only ever turn on, so each micro-batch appends the ids flagged for the
first time.  A replayed micro-batch stores its rows again, which changes no
maximum, and rewrites its own partition of flagged ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.ordered import prior_max
from ledgerlens.session import reliable_checkpoint
from ledgerlens.streaming.common import file_stream, only_partitions, path_exists, write_batch_partition

LOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entry_date", T.DateType()),
])
STORED_LOG = "entry_id long, entry_date date, bucket long"
BUCKET_MAX = "bucket long, bucket_max date"
FLAGGED = "entry_id long, batch_id long"
LAYOUT = "shift int"
ROWS_PER_BUCKET = 250_000
FORMER_SHIFT = 16  # of stored logs without a layout


def _settled_shift(session: SparkSession, out: str, low: int, high: int, n: int) -> int:
    """The shift of the log stored in ``out``; a new log gets one by the ids of its first ``n`` rows."""
    path = f"{out}/layout"
    settled = session.read.schema(LAYOUT).parquet(path).first() if path_exists(session, path) else None
    if settled is not None:
        return settled["shift"]
    shift = FORMER_SHIFT if path_exists(session, f"{out}/log") else min(62, math.ceil(math.log2(max(1, (high - low + 1) * ROWS_PER_BUCKET / n))))
    session.createDataFrame([(shift,)], LAYOUT).coalesce(1).write.mode("overwrite").parquet(path)
    return shift


def _flag_new_rows(stored: DataFrame, bucket_max: DataFrame, touched: DataFrame) -> DataFrame:
    detail = only_partitions(stored, touched, "bucket")
    per_id = detail.groupBy("bucket", "entry_id").agg(
        F.min("entry_date").alias("_lo"), F.max("entry_date").alias("_hi")
    )
    inner = Window.partitionBy("bucket").orderBy("entry_id").rangeBetween(Window.unboundedPreceding, -1)
    per_bucket = bucket_max.groupBy("bucket").agg(F.max("bucket_max").alias("_bmax"))
    carry = prior_max(per_bucket, "bucket", "_bmax", "_before").join(touched, "bucket", "left_semi")
    return (
        per_id.withColumn("_local", F.max("_hi").over(inner))
        .join(carry.select("bucket", "_before"), "bucket", "left")
        .where(F.col("_lo") < F.greatest("_local", "_before"))
        .select("entry_id")
    )


def _flag_older_rows(stored: DataFrame, new: DataFrame, low: int, latest, shift: int) -> DataFrame:
    candidates = stored.where(
        (F.col("bucket") >= F.lit(low >> shift)) & (F.col("entry_id") > F.lit(low))
        & (F.col("entry_date") < F.lit(latest))
    ).select("entry_id", "entry_date", F.lit(None).cast("date").alias("_new_date"))
    marks = new.select("entry_id", F.lit(None).cast("date").alias("entry_date"), F.col("entry_date").alias("_new_date"))
    both = candidates.unionByName(marks)
    return (
        prior_max(both, "entry_id", "_new_date", "_pm")
        .where(F.col("entry_date").isNotNull() & (F.col("entry_date") < F.col("_pm")))
        .select("entry_id")
    )


def start_backdating_audit(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           shift: int | None = None) -> StreamingQuery:
    def audit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = (
            batch.where(F.col("entry_id").isNotNull() & F.col("entry_date").isNotNull())
            .select("entry_id", "entry_date")
        )
        new = reliable_checkpoint(new)
        stats = new.agg(F.min("entry_id").alias("low"), F.max("entry_id").alias("high"), F.max("entry_date").alias("latest"), F.count("*").alias("n")).first()
        if stats["low"] is None:
            return
        bits = _settled_shift(session, out, stats["low"], stats["high"], stats["n"]) if shift is None else shift
        new = new.withColumn("bucket", F.shiftright("entry_id", bits))
        new.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{out}/log")
        new.groupBy("bucket").agg(F.max("entry_date").alias("bucket_max")).write.mode("append").parquet(
            f"{out}/bucket_max"
        )
        stored = session.read.schema(STORED_LOG).parquet(f"{out}/log")
        bucket_max = session.read.schema(BUCKET_MAX).parquet(f"{out}/bucket_max")
        touched = new.select("bucket").distinct()
        flagged = _flag_new_rows(stored, bucket_max, touched).unionByName(
            _flag_older_rows(stored, new, int(stats["low"]), stats["latest"], bits)
        ).distinct()
        if path_exists(session, f"{out}/flagged"):
            known = (
                session.read.schema(FLAGGED).parquet(f"{out}/flagged")
                .where(F.col("batch_id") < batch_id).select("entry_id")
            )
            flagged = flagged.join(known, "entry_id", "left_anti")
        write_batch_partition(flagged, f"{out}/flagged", batch_id)

    stream = file_stream(spark, source, LOG_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_flagged(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FLAGGED).parquet(f"{out}/flagged").select("entry_id").distinct().orderBy("entry_id")
