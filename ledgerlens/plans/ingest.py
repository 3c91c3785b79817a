"""Call ingestion jobs: validation with a quarantine, and merging into a latest-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.calls import CALL_COLUMNS, latest_versions, validate_calls

CALLS_SCHEMA = T.StructType([
    T.StructField("call_date", T.DateType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("audio_file", T.StringType()),
    T.StructField("oper_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """Calls read with the declared schema (no inference; a file that disagrees fails the read)."""
    return spark.read.schema(CALLS_SCHEMA).parquet(path)


def validate_calls_job(spark: SparkSession, source: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted calls (each distinct row once) and rejected rows with their reason.

    Both outputs are new tables: the job refuses to write over an existing
    path.  Returns the accepted table as written.
    """
    accepted, rejected = validate_calls(read_calls(spark, source))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    accepted.write.mode("errorifexists").parquet(accepted_path)
    return spark.read.parquet(accepted_path).select(*CALL_COLUMNS)


def _versions(spark: SparkSession, target: str, file: str = "") -> list[int]:
    """Numbers of the versions under ``target`` that hold ``file``, ascending."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [v.getPath().getName() for v in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(v[1:]) for v in found if v[1:].isdigit() and fs.exists(hadoop.Path(f"{target}/{v}/{file}".rstrip("/"))))


def read_latest_calls(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest-version table as last merged, None before the first merge."""
    complete = _versions(spark, target, "_SUCCESS")
    return spark.read.parquet(f"{target}/v{complete[-1]}") if complete else None


def upsert_calls(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Merge ``incoming`` into the latest-version table at ``target`` and return the table.

    New keys are inserted and older versions replaced; merging the same input
    again yields the same rows.  Each merge writes a new folder, which readers
    take up once it is complete, so a merge that fails leaves the table as it
    was.  Earlier folders stay until the table's owner removes them.
    """
    batch, stored = incoming.select(*CALL_COLUMNS), read_latest_calls(spark, target)
    if stored is not None:
        batch = stored.select(*CALL_COLUMNS).unionByName(batch)
    path = f"{target}/v{max(_versions(spark, target), default=0) + 1}"
    latest_versions(batch).write.parquet(path)
    return spark.read.parquet(path)
