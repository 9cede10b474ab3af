"""Import log files from the command line: `python -m hitmill` or `spark-submit`."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hitmill.plans.importing import run_import
from hitmill.session import build_session
from hitmill.settings import load_settings

# Limits console output only; --report writes every failure.
_MAX_FAILURES_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run an import and return the exit status: 0 only if every file succeeded."""
    parser = argparse.ArgumentParser(
        prog="hitmill", description="Send JSON access logs to a tracker as hits."
    )
    parser.add_argument(
        "paths", nargs="+", help="log files, folders of them, or patterns"
    )
    parser.add_argument(
        "--settings", default="settings.toml", help="see settings.example.toml"
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="check and count the files, but post nothing",
    )
    parser.add_argument(
        "--ledger",
        help="folder for lasting state; later runs post only new lines and owed hits",
    )
    parser.add_argument(
        "--live",
        action="store_true",
        help="the logs are being written, so unended lines wait",
    )
    parser.add_argument(
        "--report",
        help="new folder for the status of every file and for every failure, as JSON lines",
    )
    args = parser.parse_args(argv)
    if args.live and not (args.ledger or args.dry_run):
        parser.error(
            "--live needs --ledger, or every run would post the same lines again"
        )

    spark = SparkSession.getActiveSession() or build_session()
    settings = load_settings(args.settings)
    import_options = {
        "dry_run": args.dry_run,
        "ledger_folder": args.ledger,
        "live": args.live,
    }
    report = run_import(spark, args.paths, settings, **import_options, check=False)
    if args.report:
        report.files.write.json(f"{args.report}/files")
        report.failures.write.json(f"{args.report}/failures")
    count_columns = (
        "found",
        "filtered",
        "to_submit",
        *(() if args.dry_run else ("delivered", "owed")),
    )
    totals = (F.sum(name).alias(name) for name in count_columns)
    report.files.groupBy("state", "ok").agg(
        F.count("*").alias("files"), *totals
    ).orderBy("state", "ok").show()
    if not report.ok:
        report.failures.drop("file_id").orderBy("path", "batch_no").show(
            _MAX_FAILURES_SHOWN, truncate=False
        )
    return 0 if report.ok else 1


if __name__ == "__main__":
    sys.exit(main())
