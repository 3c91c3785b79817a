"""Sign helpers.  Only signs are ever multiplied or compared, so int extremes never overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sign_of(col: Column) -> Column:
    """1, -1 or 0 as an int; null counts as 0 (no sign)."""
    return F.when(col > 0, F.lit(1)).when(col < 0, F.lit(-1)).otherwise(F.lit(0))


def opposite(a: Column, b: Column) -> Column:
    """True when one sign is positive and the other negative."""
    return (a * b) < 0


def array_sign_changes(arr: Column) -> Column:
    """Sign flips inside an integer array, ignoring zeros and null elements.

    A single left fold keeps the last non-zero sign and the flip count, so the
    cost is linear in the list and no intermediate arrays are built.  A null
    array gives null.
    """
    init = F.struct(F.lit(0).alias("last"), F.lit(0).alias("flips"))

    def step(acc, x):
        s = F.when(x > 0, F.lit(1)).when(x < 0, F.lit(-1)).otherwise(F.lit(0))
        flip = F.when((s != 0) & ((acc["last"] * s) < 0), F.lit(1)).otherwise(F.lit(0))
        return F.struct(
            F.when(s != 0, s).otherwise(acc["last"]).alias("last"),
            (acc["flips"] + flip).alias("flips"),
        )

    return F.aggregate(arr, init, step, lambda acc: acc["flips"])
