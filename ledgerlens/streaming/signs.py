"""Per-series sign-change counts kept current while series values stream in.

Values may arrive in any order, and a late value can land between two stored
ones.  The received points are stored partitioned by a fixed position segment
(pos >> ``shift``), and the state is one summary per (series, segment): its
first and last non-zero sign and the flips inside it.  A micro-batch recomputes
only the segments its rows land in (partition pruning reads just those), so a
hot series costs a few segments per micro-batch, not its whole history.  A
series' count is the sum of its segments' inner flips plus one for each pair
of neighbouring non-empty segments whose signs differ at the seam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.signs import sign_of
from ledgerlens.session import reliable_checkpoint
from ledgerlens.streaming.common import file_stream, only_partitions, write_batch_partition

POINTS_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.IntegerType()),
])
STORED_POINTS = "series_id long, pos long, value int, seg long"
SUMMARIES = "series_id long, seg long, first_sign int, last_sign int, flips long, batch_id long"


def segment_summaries(points: DataFrame) -> DataFrame:
    """(series_id, seg, first_sign, last_sign, flips) of stored points, each position once."""
    w = Window.partitionBy("series_id", "seg").orderBy("pos")
    nz = (
        points.withColumn("_copy", F.lag("pos").over(w) == F.col("pos"))
        .where(~F.coalesce(F.col("_copy"), F.lit(False)))
        .withColumn("_s", sign_of(F.col("value")))
        .withColumn("_nz", F.when(F.col("_s") != 0, F.col("_s")))
    )
    prev = F.last("_nz", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = nz.withColumn("_flip", F.when(F.col("_nz").isNotNull() & (prev != F.col("_nz")), 1).otherwise(0))
    present = F.when(F.col("_nz").isNotNull(), F.col("pos"))
    return flagged.groupBy("series_id", "seg").agg(
        F.min_by("_nz", present).cast("int").alias("first_sign"),
        F.max_by("_nz", present).cast("int").alias("last_sign"),
        F.sum("_flip").cast("long").alias("flips"),
    )


def start_sign_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      shift: int = 16) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = reliable_checkpoint(
            batch.select("series_id", "pos", "value", F.shiftright("pos", shift).alias("seg"))
        )
        new.write.mode("append").partitionBy("seg").parquet(f"{out}/points")
        touched = new.select("series_id", "seg").distinct()
        stored = session.read.schema(STORED_POINTS).parquet(f"{out}/points")
        points = only_partitions(stored, touched, "seg").join(touched, ["series_id", "seg"], "left_semi")
        write_batch_partition(segment_summaries(points), f"{out}/segments", batch_id)

    stream = file_stream(spark, source, POINTS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sign_counts(spark: SparkSession, out: str) -> DataFrame:
    """Count per series from the latest summary of each of its segments."""
    summaries = spark.read.schema(SUMMARIES).parquet(f"{out}/segments")
    latest = Window.partitionBy("series_id", "seg").orderBy(F.col("batch_id").desc())
    current = summaries.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    seam = Window.partitionBy("series_id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("last_sign", ignorenulls=True).over(seam)
    edges = current.withColumn(
        "_edge", F.when(F.col("first_sign").isNotNull() & (before != F.col("first_sign")), 1).otherwise(0)
    )
    return edges.groupBy("series_id").agg(
        (F.sum("flips") + F.sum("_edge")).cast("long").alias("sign_changes")
    )
