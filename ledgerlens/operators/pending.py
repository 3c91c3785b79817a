"""The pending-dates work list, snapshotted once per job.

A pending list is small (one row per day waiting for statistics), but nothing
guarantees it.  ``PendingDates.snapshot`` reads it once: when it holds at most
``max_inline`` distinct dates they are kept as a local list, pushed into the
calls scan as an ``IN`` filter (Parquet row groups and JDBC queries skip
other dates) and joined by broadcast.  A longer list is aggregated and
checkpointed instead, and joined with an ordinary shuffle join.  Either way
both statistics of a run see the same snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerlens.session import reliable_checkpoint

MAX_INLINE_DATES = 10_000


@dataclass
class PendingDates:
    """Distinct pending dates with ``k``, the number of times each is listed."""

    weights: DataFrame
    dates: list | None
    rows: list | None = None

    @classmethod
    def snapshot(cls, pending: DataFrame, date_col: str = "call_date",
                 max_inline: int = MAX_INLINE_DATES, distinct: bool = False) -> "PendingDates":
        """Read the list once.  ``distinct=True`` counts a date listed several times once."""
        spark = pending.sparkSession
        dtype = pending.schema[date_col].dataType
        agg = (
            pending.where(F.col(date_col).isNotNull())
            .groupBy(F.col(date_col).alias("date"))
            .agg(F.count(F.lit(1)).alias("k"))
        )
        if distinct:
            agg = agg.withColumn("k", F.lit(1).cast("long"))
        rows = agg.limit(max_inline + 1).collect()
        if len(rows) <= max_inline:
            schema = T.StructType([
                T.StructField("date", dtype, False),
                T.StructField("k", T.LongType(), False),
            ])
            pairs = [(r["date"], int(r["k"])) for r in rows]
            local = spark.createDataFrame(pairs, schema)
            return cls(local, sorted(r["date"] for r in rows), pairs)
        return cls(reliable_checkpoint(agg), None)

    def for_session(self, spark) -> "PendingDates":
        """The same snapshot usable in another session (for instance a streaming micro-batch's)."""
        if self.rows is None:
            return self
        return PendingDates(spark.createDataFrame(self.rows, self.weights.schema), self.dates, self.rows)

    @property
    def is_empty(self) -> bool:
        return self.dates is not None and len(self.dates) == 0

    def restrict(self, calls: DataFrame, date_col: str = "call_date") -> DataFrame:
        """Calls whose date is pending; an ``IN`` filter when the list is local."""
        if self.dates is not None:
            return calls.where(F.col(date_col).isin(self.dates))
        keys = self.weights.select(F.col("date").alias(date_col))
        return calls.join(keys, date_col, "left_semi")

    def join_weights(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Attach ``k`` to rows keyed by date; broadcast only when the list is local."""
        w = self.weights.withColumnRenamed("date", date_col)
        if self.dates is not None:
            w = F.broadcast(w)
        return df.join(w, date_col)
