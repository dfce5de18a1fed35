"""Command line for scheduled runs, e.g. under spark-submit.

    spark-submit --py-files pagevitals.zip pagevitals/__main__.py refresh \
        --data /exports --property 318406275 --table /warehouse/summary_318406275
    python -m pagevitals report vitals_p75_by_day_metric --data /exports --out /reports/p75_daily

`refresh`, `refresh-all`, `incremental`, `ingest` and `validate` store tables;
`report NAME` runs any report job of the package and writes it as Parquet
under a new folder.  The session comes from the environment (spark-submit
settings); nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pagevitals.plans import approx, audits, behaviour, core, models, storage, vitals
from pagevitals.sources.export import ExportTables, parse_property_id

REPORT_MODULES = (core, audits, behaviour, vitals, approx, models)


def report_jobs() -> dict:
    """Report functions of the package taking (spark, data_dir), by name."""
    jobs = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and code is not None:
                if code.co_varnames[:2] == ("spark", "data_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagevitals", description="Web-vitals jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh", help="rebuild one property's stored summary")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the export tables")
    source.add_argument("--validated", help="root of a `validate` run: use its clean hits")
    p.add_argument("--property", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("refresh-all", help="rebuild every tracked site's stored summary")
    p.add_argument("--data", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("incremental", help="bring a stored summary up to date")
    p.add_argument("--data", required=True)
    p.add_argument("--property", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--changed", nargs="*", help="table suffixes added, replaced or removed (default: detect)")

    p = sub.add_parser("ingest", help="load shards into the stored events table")
    p.add_argument("--data", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("validate", help="split hits into quarantine and clean input")
    p.add_argument("--data", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("report", help="run a report and write it as Parquet")
    p.add_argument("name", choices=sorted(report_jobs()))
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pagevitals-{args.command}").getOrCreate()
    if args.command == "refresh" and args.validated:
        storage.refresh_from_clean(spark, args.validated, args.property, args.table)
    elif args.command == "refresh":
        storage.refresh_web_vitals_summary(spark, args.data, args.property, args.table)
    elif args.command == "refresh-all":
        storage.refresh_all_properties(spark, args.data, args.root)
    elif args.command == "incremental":
        hits = ExportTables(args.data).hits(spark)
        storage.incremental_refresh(spark, hits, parse_property_id(args.property), args.table, args.changed or None)
    elif args.command == "ingest":
        storage.ingest_export_shards(spark, args.data, args.root)
    elif args.command == "validate":
        storage.validate_export_events(spark, args.data, args.root)
    else:
        report_jobs()[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
