"""Run one job from the command line and write its result as Parquet.

    python -m cratekit JOB TABLES_DIR OUTPUT_DIR
    python -m cratekit --list

``TABLES_DIR`` holds the raw tables (``crate_orders.parquet``,
``invoice_documents.parquet``, ``order_changes.parquet``, ``payments.parquet``).
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

JOB_MODULES = (
    "cratekit.plans.orders",
    "cratekit.plans.invoices",
    "cratekit.plans.commissions",
    "cratekit.plans.companies",
    "cratekit.plans.owners",
    "cratekit.plans.changes",
    "cratekit.plans.payments",
    "cratekit.plans.statements",
    "cratekit.plans.ingest",
    "cratekit.streaming.jobs",
    "cratekit.streaming.overdue",
)


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cratekit", description="Run a cratekit job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in jobs:
        parser.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"cratekit-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
