"""The workbook jobs: copy a sheet, save an emptied sheet, and the statistics refresh on workbooks.

Workbook cells are text, so these jobs pair and sort dates and operators as
text, as a spreadsheet user's tables are.  Inputs are never modified, so a
job can be repeated; every output is a new version of its target folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.calls import order_stat_oper, stamp_run_time, stat_oper_counts, totals_from_oper_counts
from ledgerlens.operators.pending import PendingDates
from ledgerlens.session import parse_run_at, reliable_checkpoint
from ledgerlens.sources.xlsx import read_workbooks, write_workbooks

# The classic sheet area of the calls workbooks: 26 columns, a header and 65,534 rows.
CLASSIC_RANGE = "A1:Z65535"


def copy_sheet(spark: SparkSession, source: str, target: str, sheet=0, cell_range: str | None = None) -> None:
    """Copy one sheet of every source workbook to new workbooks, cell text unchanged; no shuffle."""
    write_workbooks(read_workbooks(spark, source, sheet=sheet, cell_range=cell_range), target)


def header_only_copy(spark: SparkSession, source: str, target: str, sheet=0,
                     cell_range: str | None = None) -> None:
    """Save a workbook holding only the header row of the source sheet."""
    write_workbooks(read_workbooks(spark, source, sheet=sheet, cell_range=cell_range).limit(0), target)


@dataclass
class WorkbookRefresh:
    """Calls (sheet 0 of ``calls_path``) and pending dates (sheet 1 of ``pending_path``) to four outputs."""

    spark: SparkSession
    calls_path: str
    pending_path: str
    out_folder: str
    calls_sheet: object = 0
    pending_sheet: object = 1
    cell_range: str | None = None

    def run(self, run_at=None) -> None:
        run_at = parse_run_at(run_at)
        calls = read_workbooks(self.spark, self.calls_path, self.calls_sheet, self.cell_range).persist()  # opening them is most of the work
        pending = read_workbooks(self.spark, self.pending_path, self.pending_sheet, self.cell_range)
        snap = PendingDates.snapshot(pending, "date")
        counts = reliable_checkpoint(stat_oper_counts(calls.withColumnRenamed("date", "call_date"), snap))
        write_workbooks(calls, f"{self.out_folder}/calls")
        calls.unpersist()
        totals = totals_from_oper_counts(counts).orderBy(F.col("date").desc())
        write_workbooks(stamp_run_time(totals, run_at), f"{self.out_folder}/stat_total")
        write_workbooks(stamp_run_time(order_stat_oper(counts), run_at), f"{self.out_folder}/stat_oper")
        write_workbooks(pending.limit(0), f"{self.out_folder}/dates")

    def read_oper(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("oper_id", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("stat_date_time", T.StringType()),
        ])
        return order_stat_oper(read_workbooks(self.spark, f"{self.out_folder}/stat_oper", schema=schema))
