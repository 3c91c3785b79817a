"""Plain relational steps on the insert log and spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_date_cell, parse_id_cell, row_text


def project_alias(log: DataFrame, id_col: str = "entry_id", date_col: str = "entry_date") -> DataFrame:
    """The audit query's derived table: (id, ts), values unchanged."""
    return log.select(F.col(id_col).alias("id"), F.col(date_col).alias("ts"))


def distinct_ids(log: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """Each id once (null included once)."""
    return log.select(id_col).distinct()


def sort_by_id(log: DataFrame, id_col: str = "entry_id", date_col: str = "entry_date") -> DataFrame:
    """All rows by id then date ascending, nulls first (a range-partitioned distributed sort)."""
    return log.orderBy(F.col(id_col).asc_nulls_first(), F.col(date_col).asc_nulls_first())


def rows_as_text(log: DataFrame, cols: tuple[str, ...] = ("entry_id", "entry_date"),
                 name: str = "row_text") -> DataFrame:
    """Each row as one text value, fields joined without separator, null as ``null``."""
    return log.select(row_text(*[F.col(c) for c in cols]).alias(name))


def parse_log_cells(sheet: DataFrame, id_text: str = "id_text", ts_text: str = "ts_text", *kept: str) -> DataFrame:
    """Typed (entry_id, entry_date) from spreadsheet cell text, with a status per row and the columns ``kept``.

    status is ok, bad_id, bad_date or bad_both.
    """
    parsed = sheet.select(
        "book", "row_no", *kept,
        parse_id_cell(F.col(id_text)).alias("entry_id"),
        parse_date_cell(F.col(ts_text)).alias("entry_date"),
    )
    ok_id = F.col("entry_id").isNotNull()
    ok_date = F.col("entry_date").isNotNull()
    status = (
        F.when(ok_id & ok_date, F.lit("ok"))
        .when(ok_date, F.lit("bad_id"))
        .when(ok_id, F.lit("bad_date"))
        .otherwise(F.lit("bad_both"))
    )
    return parsed.withColumn("status", status)
