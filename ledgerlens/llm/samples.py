"""Bounded samples of each group of rows, however many rows a group has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_draws(rows: DataFrame, group: str, size: int) -> DataFrame:
    """The ``size`` rows of each group (column ``group``) with the least draws; ties fall by the other columns.

    Column draw is a number from 0 on, taken from a hash, so the choice doesn't depend on how the rows lie.
    A count of the rows by the length of their draws comes first.  It leaves a small multiple of ``size``
    rows of each group to sort, unless many share a draw.
    """
    bits = F.length(F.bin("draw"))
    counted = rows.groupBy(F.col(group).alias("of"), bits.alias("bits")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("bits")) - F.col("n")
    limits = counted.withColumn("before", before).where(F.col("before") < size).groupBy("of").agg(F.max("bits").alias("most"))
    few = rows.join(F.broadcast(limits), F.col(group).eqNullSafe(F.col("of"))).where(bits <= F.col("most")).select(*rows.columns)
    order = ["draw", *(c for c in rows.columns if c not in (group, "draw"))]
    return few.withColumn("place_in_group", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(
        F.col("place_in_group") <= size).drop("place_in_group")
