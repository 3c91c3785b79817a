"""The batched map as a restartable job.

Batches are numbered once, stored by round, and processed in rounds of consecutive batches.  Each round writes
its rows to its own partition of the result table and then records itself in a
marker table; a restart skips recorded rounds.  A round interrupted between the
two writes is redone and replaces its own partition, so rows are never
duplicated or lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.batching import apply_in_batches, assign_batches, check_size, multiply_by_100


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_batched_map(spark: SparkSession, queue: DataFrame, out: str,
                    f: Callable[[int], int] = multiply_by_100, size: int = 4,
                    batches_per_round: int = 1000, max_tasks: int | None = None,
                    max_rounds: int | None = None) -> bool:
    """Process all rounds not yet recorded under ``out``; True when every round is done.

    A stop costs at most one round of ``batches_per_round`` batches.
    ``max_rounds`` limits how many rounds this invocation processes; a later
    invocation continues where it stopped, on the queue as it was first
    numbered, and must use the same sizes.
    """
    check_size(size)
    if _exists(spark, f"{out}/sizes/_SUCCESS"):
        before = tuple(spark.read.parquet(f"{out}/sizes").first())
        if before != (size, batches_per_round):
            raise ValueError(f"this job began with size and batches_per_round {before}, not {(size, batches_per_round)}")
    else:
        spark.createDataFrame([(size, batches_per_round)], "size int, batches_per_round int").write.mode(
            "overwrite").parquet(f"{out}/sizes")
    if not _exists(spark, f"{out}/queue/_SUCCESS"):
        numbered = assign_batches(queue.select("pos", "value"), size).select("pos", "value", "batch_no")
        numbered.withColumn("round", F.floor(F.col("batch_no") / batches_per_round).cast("int")).write.mode(
            "overwrite").partitionBy("round").parquet(f"{out}/queue")
    numbered = spark.read.schema("pos long, value int, batch_no long, round int").parquet(f"{out}/queue")
    last = numbered.agg(F.max("round")).first()[0]
    done = set()
    if _exists(spark, f"{out}/done"):
        done = {r[0] for r in spark.read.parquet(f"{out}/done").select("round").distinct().collect()}
    todo = [r for r in range(0 if last is None else last + 1) if r not in done]
    for r in todo[:max_rounds]:
        part = numbered.where(F.col("round") == r).drop("round")
        rows = apply_in_batches(part, f, size, max_tasks).withColumn("round", F.lit(r))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round").parquet(
            f"{out}/rows"
        )
        spark.createDataFrame([(r,)], "round int").write.mode("append").parquet(f"{out}/done")
    return max_rounds is None or len(todo) <= max_rounds


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """The result table: (pos, value, batch_no, result) in ascending pos."""
    return (
        spark.read.parquet(f"{out}/rows")
        .select("pos", F.col("value").cast("int"), "batch_no", F.col("result").cast("int"))
        .orderBy("pos")
    )
