"""Command line: run the warehouse or any named job.

    python -m starkit build  --source <extracts> --output <warehouse> [--year 2024] [--gate]
    python -m starkit run <job> --source <extracts> --output <folder> [--format parquet|csv]
    python -m starkit audit <warehouse> [<warehouse> ...]
    python -m starkit list

build reads Parquet extracts or, with --csv, one folder of CSV files for each.  build --gate,
run dq_gate, run warehouse_verification and audit end with status 1 if a check failed, after
writing or printing what they found.

The session should be configured by spark-submit (master, spark.checkpoint.dir
on shared storage, adaptive execution).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from starkit.jobs import JOBS
from starkit.operators.quality import DataQualityError, enforce
from starkit.plans.warehouse import audit_warehouses, publish_warehouse
from starkit.sources.extracts import csv_sources
from starkit.sources.files import header_names, read_csv, read_published, text_schema, write_csv, write_parquet
from starkit.sources.tables import typed_sources


# Jobs that fail when their written result has such rows.
FAILED = {"dq_gate": "true", "warehouse_verification": "NOT CAST(passed AS boolean)"}


def read_result(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_csv(spark, path, text_schema(header_names(spark, path)))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starkit")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run the whole warehouse")
    build.add_argument("--source", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--year", type=int, default=2024)
    build.add_argument("--csv", action="store_true", help="the extracts are folders of CSV files")
    build.add_argument("--gate", action="store_true", help="fail when a quality check did not pass")
    run = sub.add_parser("run", help="run one named job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--source", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    audit = sub.add_parser("audit", help="run the acceptance tests on existing warehouses")
    audit.add_argument("warehouses", nargs="+")
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName("starkit").getOrCreate()
    if args.command == "build":
        sources = csv_sources(spark, args.source) if args.csv else typed_sources(spark, args.source)
        result = publish_warehouse(spark, sources, args.output, args.year)
        result.manifest.show(truncate=False)
        print(f"gross revenue {args.year}: {result.gross_revenue:,.2f}")
        if args.gate:
            try:
                enforce(read_published(spark, args.output, "dq_results"))
            except DataQualityError as err:
                print(err, file=sys.stderr)
                return 1
        return 0
    if args.command == "audit":
        report = audit_warehouses(spark, {root: root for root in args.warehouses}).persist()
        report.show(report.count(), truncate=False)
        return int(not report.where("NOT passed").isEmpty())
    df = JOBS[args.job](spark, args.source)
    (write_parquet if args.format == "parquet" else write_csv)(df, args.output)
    failed = FAILED.get(args.job)
    if failed and not (result := read_result(spark, args.output, args.format).where(failed)).isEmpty():
        result.show(result.count(), truncate=False)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
