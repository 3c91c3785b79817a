"""The throttled batched map fed by a stream of queued values.

Values arrive in ascending position.  Each micro-batch numbers its rows after
the rows of all earlier micro-batches (a progress table keeps the counts), so
batch numbers continue across micro-batches, and runs the same bounded
concurrency as the batch job.  Output and progress are written to partitions
named by the micro-batch id, so a replay neither repeats nor skips rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.batching import apply_in_batches, check_size, multiply_by_100
from ledgerlens.operators.ordered import number_rows
from ledgerlens.session import reliable_checkpoint
from ledgerlens.streaming.common import file_stream, path_exists, write_batch_partition

QUEUE_SCHEMA = T.StructType([T.StructField("pos", T.LongType()), T.StructField("value", T.IntegerType())])


def start_batched_map(spark: SparkSession, source: str, out: str, checkpoint: str,
                      f: Callable[[int], int] = multiply_by_100, size: int = 4,
                      max_tasks: int | None = None, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    check_size(size)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        offset = 0
        if path_exists(session, f"{out}/progress"):
            done = session.read.schema("rows long, batch_id long").parquet(f"{out}/progress").where(
                F.col("batch_id") < batch_id
            )
            offset = int(done.agg(F.sum("rows")).first()[0] or 0)
        rows = reliable_checkpoint(batch.select("pos", "value"))
        n = rows.count()
        numbered = number_rows(rows, "pos", "row_no").withColumn(
            "batch_no", F.floor((F.col("row_no") + F.lit(offset) - 1) / F.lit(size)).cast("long")
        )
        results = apply_in_batches(numbered, f, size, max_tasks)
        write_batch_partition(results, f"{out}/rows", batch_id)
        write_batch_partition(session.createDataFrame([(n,)], "rows long"), f"{out}/progress", batch_id)

    stream = file_stream(spark, source, QUEUE_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batched_results(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.schema("pos long, value int, batch_no long, result int, batch_id long").parquet(f"{out}/rows")
        .select("pos", "value", "batch_no", "result")
        .orderBy("pos")
    )
