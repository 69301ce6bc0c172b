"""Run one job and save its result as parquet.

    python -m crashwise JOB TABLES_DIR OUT_DIR [--store DIR]
    python -m crashwise reports_from_csv CSV_PATH OUT_DIR --store DIR
    spark-submit --py-files crashwise.zip crashwise/__main__.py JOB TABLES_DIR OUT_DIR

OUT_DIR must not exist yet.  DIR is where jobs that store data (report files,
cleaned tables, the correction store, the model) put it; the incremental load
and the corrections continue from what DIR holds.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crashwise import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="crashwise", description="Run one crashwise job and save its result.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder holding the collision parquet tables; for reports_from_csv, a CSV file, folder or URI")
    parser.add_argument("out_dir", help="where to write the result (parquet); must not exist")
    parser.add_argument("--store", help="folder for the data that the job itself stores")
    args = parser.parse_args(argv)
    job = catalog[args.job]
    if args.store and "store_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing besides its result")
    options = {"store_dir": args.store} if args.store else {}
    spark = SparkSession.builder.appName(f"crashwise {args.job}").getOrCreate()
    job(spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
