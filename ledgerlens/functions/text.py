"""Text expressions: run-time stamps, row rendering and spreadsheet cell parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.session import parse_run_at

# Layout of the run-time stamp: two-digit day and month, four-digit year, 24-hour clock.
STAMP_FORMAT = "%d.%m.%Y %H:%M:%S"

# Characters stripped from the ends of ids and cells: the ASCII white-space set.
WHITESPACE = " \t\n\r\x0b\x0c"

# Day zero of spreadsheet serial day numbers (the 1900 date system as Excel counts it).
SERIAL_EPOCH = _dt.date(1899, 12, 30)


def run_stamp(run_at) -> str:
    """The stamp text for ``run_at``, formatted once on the driver.

    Formatting a zone-free value in Python keeps the stamp independent of the
    session time zone; the literal then folds into every row as a constant.
    """
    return parse_run_at(run_at).strftime(STAMP_FORMAT)


def stamp_column(run_at) -> Column:
    """A constant text column holding the run-time stamp."""
    return F.lit(run_stamp(run_at))


def strip_ws(col: Column) -> Column:
    """``col`` without leading or trailing white space."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalized_call_id(col: Column) -> Column:
    """Call reference compared without case or surrounding white space."""
    return F.upper(strip_ws(col))


def row_text(*cols: Column) -> Column:
    """Fields joined without separator, a null field written as ``null``.

    Dates render as yyyy-MM-dd and integers in plain decimal, which is what a
    cast to string gives.
    """
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def parse_id_cell(col: Column) -> Column:
    """Whole number from a cell: digits with an optional ``.0`` suffix, else null."""
    s = strip_ws(col)
    digits = F.regexp_extract(s, r"^([0-9]+)(\.0)?$", 1)
    return F.when(s.rlike(r"^[0-9]+(\.0)?$"), digits.try_cast("long"))


def parse_date_cell(col: Column) -> Column:
    """Date from a cell in yyyy.MM.dd, dd.MM.yyyy, yyyy-MM-dd or serial-day form, else null.

    Each text form is matched by shape before parsing, so lenient parsing never
    accepts a near miss; impossible calendar dates give null.
    """
    s = strip_ws(col)
    serial = F.date_add(F.lit(SERIAL_EPOCH), s.try_cast("int"))
    return (
        F.when(s.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"), F.try_to_date(s, "yyyy.MM.dd"))
        .when(s.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(s, "dd.MM.yyyy"))
        .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^[0-9]{1,6}$"), serial)
    )
