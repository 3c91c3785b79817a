"""Per-operator statistics kept as a date-partitioned history.

Unlike the classic refresh, which replaces the whole statistics table, this job
replaces only the partitions of the dates it refreshes, so statistics of other
dates survive, and an empty pending list changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.pending import PendingDates
from ledgerlens.plans.incremental import read_history, refresh_history
from ledgerlens.session import reliable_checkpoint


@dataclass
class HistoryRefresh:
    spark: SparkSession
    history_path: str

    def refresh_all(self, calls: DataFrame, run_at) -> None:
        """Refresh every non-null call date."""
        refresh_history(calls, None, self.history_path, run_at)

    def refresh_pending(self, calls: DataFrame, pending_path: str, run_at,
                        date_col: str = "call_date") -> bool:
        """Refresh the distinct pending dates, then empty the pending list (a Parquet table).

        The list is snapshotted before anything is written; it is emptied only
        after the history write succeeded.  Returns False when nothing was pending.
        """
        pending = self.spark.read.parquet(pending_path)
        snap = PendingDates.snapshot(pending, date_col, distinct=True)
        if snap.is_empty:
            return False
        if snap.dates is not None:
            refresh_history(calls, snap.dates, self.history_path, run_at)
        else:
            refresh_history(calls, snap.weights.select(F.col("date").alias("call_date")), self.history_path, run_at)
        reliable_checkpoint(pending.limit(0)).write.mode("overwrite").parquet(pending_path)
        return True

    def read(self) -> DataFrame:
        return read_history(self.spark, self.history_path)
