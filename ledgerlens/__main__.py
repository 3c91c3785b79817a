"""Command line: run a report or a refresh job in a Spark session.

    python -m ledgerlens report stat_oper --tables /data/tables --out /data/out/stat_oper
    python -m ledgerlens refresh-db --url jdbc:postgresql://host/db --user stats --password-env STATS_PW
    python -m ledgerlens audit-db --url jdbc:postgresql://host/db --table timestamps --out /data/out/ids

Reports read ``<table>.parquet`` files from ``--tables`` and write Parquet to
``--out``.  The same module works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession


def _connection(args):
    from ledgerlens.sources.jdbc import Connection

    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return Connection(args.url, props)


def _db_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--url", required=True)
    p.add_argument("--user")
    p.add_argument("--password-env", help="name of the environment variable holding the password")
    p.add_argument("--driver", help="JDBC driver class, when the URL does not select one")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run a report from ledgerlens.plans.reports")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--replace", action="store_true", help="replace an existing output")
    rep.add_argument("--run-at", help="run time to stamp on statistics, YYYY-MM-DD HH:MM:SS; default now")

    ref = sub.add_parser("refresh-db", help="rebuild both statistics tables and empty the pending list")
    _db_args(ref)
    ref.add_argument("--calls-table", default="calls")
    ref.add_argument("--pending-table", default="dates")
    ref.add_argument("--run-at", help="YYYY-MM-DD HH:MM:SS; default now")
    ref.add_argument("--skip-if-empty", action="store_true")
    ref.add_argument("--partitions", type=int)

    aud = sub.add_parser("audit-db", help="backdated ids of a database insert log")
    _db_args(aud)
    aud.add_argument("--table", required=True)
    aud.add_argument("--id-column", default="entry_id")
    aud.add_argument("--date-column", default="entry_date")
    aud.add_argument("--out", required=True)
    aud.add_argument("--replace", action="store_true", help="replace an existing output")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens {args.command}").getOrCreate()

    if args.command == "report":
        from ledgerlens.plans import reports
        from ledgerlens.session import parse_run_at

        job = getattr(reports, args.name, None)
        if job is None or args.name.startswith("_") or args.name == "reference_sql":
            parser.error(f"no report named {args.name}")
        stamp = {"run_at": parse_run_at(args.run_at)} if "run_at" in inspect.signature(job).parameters else {}
        job(spark, args.tables, **stamp).write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    elif args.command == "refresh-db":
        from ledgerlens.plans.refresh import DatabaseRefresh

        job = DatabaseRefresh(spark, _connection(args), args.calls_table, args.pending_table,
                              num_partitions=args.partitions)
        done = job.run(args.run_at, skip_if_empty=args.skip_if_empty)
        print("refreshed" if done else "nothing pending")
    elif args.command == "audit-db":
        from ledgerlens.plans.audit import backdated_ids_from_database

        ids = backdated_ids_from_database(spark, _connection(args), args.table, args.id_column, args.date_column)
        ids.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
