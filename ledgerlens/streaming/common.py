"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


MAX_LISTED_PARTITIONS = 10_000


def only_partitions(stored: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """The rows of ``stored`` in the partitions (``column``) that ``touched`` names.

    A list in the filter lets Spark skip all other folders, which a join would read.  Only a micro-batch
    that touches very many partitions takes the join.
    """
    from pyspark.sql import functions as F

    listed = [r[0] for r in touched.select(column).distinct().limit(MAX_LISTED_PARTITIONS + 1).collect()]
    if len(listed) > MAX_LISTED_PARTITIONS:
        return stored.join(touched.select(column).distinct(), column, "left_semi")
    return stored.where(F.col(column).isin(listed))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only that partition."""
    from pyspark.sql import functions as F

    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
