"""Rendezvous hashing of records to weighted shards.

Each shard draws a score for each key, and the best score wins.  A new shard can only win keys for
itself, so all other records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.ranges import running_total
from ledgerlens.llm.shared import free_name
from ledgerlens.sources.tables import read_table

SHARDS = (1.0,) * 8


def shard_of(key: Column, weights: tuple[float, ...]) -> Column:
    """The shard (0 to len(weights) - 1) of each key, with chances in proportion to the weights.

    The draw is -ln(u) / weight with a uniform u from the hash of key and shard; the least wins.
    A null key counts as a key of its own.  A shard of weight 0 gets nothing.
    """
    def draw(shard: Column) -> Column:
        uniform = (F.xxhash64(key, shard["id"]).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("score"), shard["id"].alias("id"))

    shards = F.array(*(F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0))
    return F.array_min(F.transform(shards, draw))["id"]


def number_in_shards(rows: DataFrame, key: str) -> DataFrame:
    """Add column slot: the place of each row in its shard (column shard), from 0 without gaps.

    Rows stand in the order of their keys' hashes, which is a shuffle that stays as it is.  Rows
    with the same key stand in any order.
    """
    order = [F.col("shard"), F.xxhash64(key), F.col(key), F.monotonically_increasing_id()]
    counted = running_total(rows.withColumn("one", F.lit(1).cast("long")), order, "one", "slot").drop("one")
    sizes = {row["shard"]: row["count"] for row in rows.groupBy("shard").count().collect()}
    first = F.array(*(F.lit(sum(n for s, n in sizes.items() if s < shard)).cast("long") for shard in range(max(sizes, default=0) + 1)))
    return counted.withColumn("slot", F.col("slot") - 1 - F.get(first, "shard"))


def write_shards(docs: DataFrame, path: str, weights: tuple[float, ...] = SHARDS, files: int = 1) -> None:
    """Write the rows of ``docs`` (column doc_id, any others) to folders shard=0, shard=1, ... with so many files each.

    If ``docs`` has a column shard, it is kept, and the folders are named shard_=0, ...
    """
    shard = free_name(docs.columns, "shard")
    dealt = docs.withColumn(shard, shard_of(F.col("doc_id"), weights))
    salt = F.pmod(F.xxhash64(*docs.columns), F.lit(files))
    dealt.repartition(len(weights) * files, shard, salt).write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document of the table ``documents``, and its shard if there were one more."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    placed = read_table(spark, folder, "documents").select(
        key.cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, SHARDS).alias("shard"), shard_of(key, (*SHARDS, 1.0)).alias("grown_shard"))
    return number_in_shards(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
