"""Run one job from the command line and write its result.

    python -m pitenrich JOB INPUT_FOLDER OUTPUT_FOLDER [--format parquet|json|csv] [--mode ...]
    python -m pitenrich --list

INPUT_FOLDER holds the tables (wagers.parquet, team_versions.parquet, ...).
The result is written with Spark's writer, so nothing is collected to the
driver. Submit with spark-submit on a cluster; set spark.checkpoint.dir to a
shared folder there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pitenrich.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitenrich", description="Run a pitenrich job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.input and args.output):
        parser.error("JOB, INPUT and OUTPUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"pitenrich-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
