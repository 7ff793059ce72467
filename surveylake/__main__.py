"""Run one job from the command line and save its result as Parquet.

    spark-submit -m surveylake plans.survey:coverage_rate /data/tables /data/out/coverage
    python -m surveylake plans.taxi:taxi_daily_summary /data/tables /data/out/daily --overwrite

The job is named as ``<module under surveylake>:<function>``; it receives the
session and the folder of input tables.  The result is written to the output
path, which must not exist unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit(f"job must look like plans.survey:coverage_rate, got {name!r}")
    return getattr(importlib.import_module(f"surveylake.{module}"), function)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="surveylake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. plans.survey:coverage_rate")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"surveylake {args.job}").getOrCreate()
    result = job(spark, args.tables)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
