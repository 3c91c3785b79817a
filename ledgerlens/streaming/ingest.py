"""Ingest call records from arriving files, each distinct record once.

The sink itself is the de-duplication state: each micro-batch drops repeats
inside itself and anti-joins (null-safe, on all five columns) against the sink
rows of the same call dates and arrival times only: the sink is partitioned by
call date, and its files skip other arrival times.
A replayed micro-batch finds its rows already present and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.calls import CALL_COLUMNS, ntz_literal
from ledgerlens.plans.ingest import CALLS_SCHEMA
from ledgerlens.streaming.common import file_stream, path_exists

# Above this many call dates in one micro-batch the join reads the whole sink.
MAX_LISTED_DATES = 10_000


def _new_rows(batch: DataFrame, sink: str) -> DataFrame:
    spark = batch.sparkSession
    fresh = batch.select(*CALL_COLUMNS).dropDuplicates()
    if not path_exists(spark, sink):
        return fresh
    existing = spark.read.schema(CALLS_SCHEMA).parquet(sink).select(*CALL_COLUMNS)
    arrivals = batch.groupBy("call_date").agg(
        F.min("received_at").alias("low"), F.max("received_at").alias("high"), F.count_if(F.col("received_at").isNull()).alias("without")
    ).limit(MAX_LISTED_DATES + 1).collect()
    if len(arrivals) <= MAX_LISTED_DATES:
        dates = [r["call_date"] for r in arrivals]
        known = [d for d in dates if d is not None]
        cond = F.col("call_date").isin(known) if known else F.lit(False)
        if None in dates:
            cond = cond | F.col("call_date").isNull()
        existing = existing.where(cond)
        if arrivals and not any(r["without"] for r in arrivals):
            low, high = min(r["low"] for r in arrivals), max(r["high"] for r in arrivals)
            existing = existing.where(F.col("received_at").between(ntz_literal(low), ntz_literal(high)))
    same = [fresh[c].eqNullSafe(existing[c]) for c in CALL_COLUMNS]
    return fresh.join(existing, same, "left_anti")


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from Parquet files in ``source`` into the Parquet table ``sink``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        _new_rows(batch, sink).hint("rebalance", "call_date").write.mode("append").partitionBy("call_date").parquet(sink)

    stream = file_stream(spark, source, CALLS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(CALLS_SCHEMA).parquet(sink).select(*CALL_COLUMNS)
