"""Command line for the daily jobs: `python -m convolens ...`, or `spark-submit convolens/__main__.py ...`.

report      writes one day's session report (Parquet or CSV) to a new folder
daily-load  exports one day's report and appends it to the reporting table
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from convolens.plans.load import daily_load
from convolens.plans.report import session_report
from convolens.session import use_utc
from convolens.sources.csv_io import write_csv
from convolens.sources.ledger import create_ledger
from convolens.sources.logs import read_logs
from convolens.sources.target import create_target


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="convolens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def logs_args(s: argparse.ArgumentParser) -> None:
        s.add_argument("--logs", required=True, help="log table: a path, or a catalog name with --logs-format table")
        s.add_argument("--logs-format", default="parquet")
        s.add_argument("--run-date", default=None, help="yyyy-mm-dd (default: today in UTC)")

    r = sub.add_parser("report", help="write one day's session report")
    logs_args(r)
    r.add_argument("--out", required=True, help="new output folder")
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    d = sub.add_parser("daily-load", help="export one day's report and append it to the reporting table")
    logs_args(d)
    d.add_argument("--target", required=True, help="reporting table name")
    d.add_argument("--target-location", required=True, help="folder of the reporting table")
    d.add_argument("--ledger", required=True, help="run ledger table name")
    d.add_argument("--ledger-location", required=True, help="folder of the run ledger")
    d.add_argument("--exports", required=True, help="root folder of the per-run CSV exports")
    d.add_argument("--replace-day", action="store_true", help="replace the day instead of appending")
    d.add_argument("--keep-timings", action="store_true", help="load duration and end time too")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = use_utc(SparkSession.builder.appName(f"convolens-{args.command}").getOrCreate())
    run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.datetime.now(dt.timezone.utc).date()
    logs = read_logs(spark, args.logs, args.logs_format)
    if args.command == "report":
        rep = session_report(logs, run_date)
        if args.format == "csv":
            write_csv(rep, args.out)
        else:
            rep.write.mode("errorifexists").parquet(args.out)
        return 0
    target = create_target(spark, args.target, args.target_location)
    ledger = create_ledger(spark, args.ledger, args.ledger_location)
    daily_load(
        spark, logs, target, args.exports, ledger, run_date,
        blank_timings=not args.keep_timings, replace=args.replace_day,
    )
    return 0
