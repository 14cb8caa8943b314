"""Run one job and store its result: ``python -m staycost JOB TABLES_DIR OUTPUT``.

``JOB`` is a function name of ``staycost.plans.jobs`` (for example ``affordability``);
``TABLES_DIR`` holds the input tables; the result is written to ``OUTPUT`` as Parquet. The
session comes from ``spark-submit`` or the defaults; set ``spark.checkpoint.dir`` to a shared
folder for jobs that store stage tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from staycost.plans import jobs


def available_jobs() -> dict:
    return {name: f for name, f in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and f.__module__ == jobs.__name__}


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m staycost", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"staycost-{args.job}").getOrCreate()
    known[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
