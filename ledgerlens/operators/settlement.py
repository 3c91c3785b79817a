"""First-in, first-out settlement of money out against money in, account by account.

An account's units of money are numbered in the order in which they move, once for money in and
once for money out, and equal numbers settle each other.  So each movement covers a stretch of
numbers, and cutting both sides at all ends of stretches leaves parts that belong to one movement
of each side.  That takes two sorts, by position and by number, and no pairing of movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sequences import UNBOUNDED, _prepared, with_segments
from ledgerlens.session import reliable_checkpoint


def _stretch_ends(points: DataFrame, n_buckets: int | None) -> DataFrame:
    """(series_id, pos, at, is_in): the last unit number of each movement, called ``pos``, and where it moved."""
    rows, _ = _prepared(points, "series_id", n_buckets)
    units = F.abs(F.col("value").cast("long"))
    rows = rows.where(F.col("_s") != 0).select(
        "series_id", "_seg", "pos", (F.col("_s") > 0).alias("is_in"),
        F.when(F.col("_s") > 0, units).otherwise(0).alias("into"), F.when(F.col("_s") < 0, units).otherwise(0).alias("out"))
    so_far = Window.partitionBy("series_id", "_seg").orderBy("pos").rowsBetween(UNBOUNDED, 0)
    earlier = Window.partitionBy("series_id").orderBy("_seg").rowsBetween(UNBOUNDED, -1)
    sums = rows.groupBy("series_id", "_seg").agg(F.sum("into").alias("_into"), F.sum("out").alias("_out"))
    opening = sums.select("series_id", "_seg", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_into", "_out")))
    ends = rows.withColumn("into", F.sum("into").over(so_far)).withColumn("out", F.sum("out").over(so_far)).join(opening, ["series_id", "_seg"])
    return ends.select("series_id", F.when(F.col("is_in"), F.col("into") + F.col("_into")).otherwise(F.col("out") + F.col("_out")).alias("pos"),
                       F.col("pos").alias("at"), "is_in")


def fifo_parts(points: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """(series_id, in_pos, out_pos, amount): what money in at one position and money out at another settle of each other.

    Units that stay open have a null on the other side.  Rows with the same pos count once; zeros and nulls move nothing.
    """
    ends = with_segments(reliable_checkpoint(_stretch_ends(points, n_buckets)), "series_id", n_buckets)
    sides = {"in_pos": F.when(F.col("is_in"), F.col("at")), "out_pos": F.when(~F.col("is_in"), F.col("at"))}
    down = Window.partitionBy("series_id", "_seg").orderBy(F.desc("pos"))

    def least(side: Column) -> Column:
        return F.min_by(side, F.when(side.isNotNull(), F.col("pos")))

    segments = ends.groupBy("series_id", "_seg").agg(F.max("pos").alias("_last"), *(least(side).alias(f"_{name}") for name, side in sides.items()))
    later = Window.partitionBy("series_id").orderBy(F.desc("_seg")).rowsBetween(UNBOUNDED, -1)
    around = segments.select(
        "series_id", "_seg", F.lag("_last", 1, 0).over(Window.partitionBy("series_id").orderBy("_seg")).alias("_before"),
        *(F.last(f"_{name}", ignorenulls=True).over(later).alias(f"_{name}") for name in sides))
    parts = ends.select("series_id", "_seg", "pos", F.lead("pos").over(down).alias("_previous"),
                        *(F.last(side, ignorenulls=True).over(down.rowsBetween(UNBOUNDED, 0)).alias(name) for name, side in sides.items()))
    return parts.join(around, ["series_id", "_seg"]).select(
        "series_id", *(F.coalesce(name, f"_{name}").alias(name) for name in sides),
        (F.col("pos") - F.coalesce("_previous", "_before")).alias("amount")).where(F.col("amount") > 0)


def settled(parts: DataFrame) -> DataFrame:
    """The parts that settle each other."""
    return parts.where(F.col("in_pos").isNotNull() & F.col("out_pos").isNotNull())


def open_units(parts: DataFrame) -> DataFrame:
    """(series_id, pos, open): positions with units that nothing settles, negative for money out."""
    left = parts.where(F.col("in_pos").isNull() | F.col("out_pos").isNull())
    signed = F.when(F.col("in_pos").isNull(), -F.col("amount")).otherwise(F.col("amount"))
    return left.groupBy("series_id", F.coalesce("in_pos", "out_pos").alias("pos")).agg(F.sum(signed).alias("open"))
