"""Command line: run the daily chain, one job, or the streaming load.

    python -m cancellens daily  --root <tables> --warehouse <folder> [--date YYYY-MM-DD] [--as-of ISO time]
    python -m cancellens job    --root <tables> --name <job> --out <folder>
    python -m cancellens stream --root <tables> --table <folder> --checkpoint <folder>

``job`` writes the job's result as Parquet to ``--out``; ``stream`` keeps the
canceled-orders table current until stopped.  Under ``spark-submit`` the
session's own settings (master, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from cancellens.plans.gate import require_runnable
from cancellens.session import build_session

JOB_MODULES = ["orders", "report", "fact", "attribution", "metrics", "sellers", "history", "family", "estimates", "risk", "outcomes", "deliveries", "gate"]


def find_job(name: str):
    import importlib

    for module in JOB_MODULES:
        mod = importlib.import_module(f"cancellens.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name}")


#: Jobs whose error rows fail the run.
GATES = ("source_freshness", "source_not_empty", "source_file_freshness")


def fail_on_errors(grades: DataFrame) -> None:
    """End the program with a failure when a row's status is ``error`` or ``blocked``."""
    failed = grades.where(grades.status.isin("error", "blocked")).count()
    if failed:
        raise SystemExit(f"{failed} failed or blocked")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cancellens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily")
    daily.add_argument("--root", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--date", default=None)
    daily.add_argument("--as-of", default=None, help="time the sources are graded at (default: now, UTC)")
    job = sub.add_parser("job")
    job.add_argument("--root", required=True)
    job.add_argument("--name", required=True)
    job.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("--root", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        from cancellens.plans.pipeline import run_daily_refresh

        run_date = date.fromisoformat(args.date) if args.date else date.today()
        as_of = datetime.fromisoformat(args.as_of) if args.as_of else datetime.now(timezone.utc)
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        summary = run_daily_refresh(spark, args.root, args.warehouse, run_date, as_of)
        summary.show(truncate=False)
        fail_on_errors(summary)
    elif args.command == "job":
        find_job(args.name)(spark, args.root).write.mode("errorifexists").parquet(args.out)
        if args.name in GATES:
            fail_on_errors(spark.read.parquet(args.out))
        if args.name == "refresh_gate":
            require_runnable(spark.read.parquet(args.out))
    else:
        from cancellens.sources.tables import table_path
        from cancellens.streaming.upsert import start_upsert

        query, _ = start_upsert(
            spark, table_path(args.root, "order_feed"), table_path(args.root, "order_extended"),
            args.table, args.checkpoint, available_now=False,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
