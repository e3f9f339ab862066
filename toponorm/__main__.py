"""Run one job from the command line and store its result.

    python -m toponorm plans.places:normalize_places_trigram /data/export --output /data/out --format csv

The job is named by its module under ``toponorm`` and its function; it runs on the
tables in the data folder and its result is committed at ``--output`` (Parquet, JSON
Lines or CSV), or shown when no output is given. ``--master`` and ``--checkpoint-dir``
are for runs outside a cluster session; on a cluster, spark-submit provides both.
"""

from __future__ import annotations

import argparse
import importlib

from toponorm.session import build_session, ship_package
from toponorm.sources import files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m toponorm", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under toponorm, e.g. plans.matching_jobs:normalize_cities")
    parser.add_argument("data_dir", help="folder holding the input tables as Parquet")
    parser.add_argument("--output", help="table location to commit the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder, when the session names none")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"toponorm.{module_name}"), function_name)
    spark = build_session(args.master) if args.master else build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    ship_package(spark)
    result = job(spark, args.data_dir)
    if args.output:
        print(files.write_table(result, args.output, args.format))
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
