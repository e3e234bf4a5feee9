"""Run one preset job from the command line, for example under spark-submit.

    spark-submit --py-files panelkit.zip panelkit/__main__.py plans.jobs:month_most_cases /data/tables
    python -m panelkit plans.daily:month_by_group /data/tables --show 20

The job is named as ``module:function`` under ``panelkit``; it receives the
session and the tables folder. Jobs that write results (ingest, refresh,
the flagship report, clustering) store them under ``spark.checkpoint.dir``;
``--out`` additionally writes the returned table as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under panelkit, e.g. plans.jobs:month_most_cases")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the returned table as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"panelkit.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"panelkit {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
