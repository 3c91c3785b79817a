"""The database refresh on an embedded Derby database: reruns, failures and the skip option."""

import datetime as dt

import pytest

RUN_AT = dt.datetime(2024, 2, 1, 9, 5, 7)


def test_command_line_report(spark, sf0001, tmp_path):
    from ledgerlens.__main__ import main

    out = str(tmp_path / "stat_oper")
    assert main(["report", "stat_oper", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["date", "oper_id", "count", "stat_date_time"]
