"""Run one analysis job from the command line.

    python -m cellscope JOB TABLES_DIR [--out PATH] [--show N]
    spark-submit --py-files cellscope.zip -m cellscope ...   (or any launcher that runs this module)

``TABLES_DIR`` holds the input tables. With ``--out`` the result is written there as
Parquet (replacing an earlier copy); otherwise its first rows are printed. The session
takes its master and settings from the launcher; the settings the analyses rely on are
added where the launcher left them unset.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cellscope import jobs
from cellscope.session import RECOMMENDED_CONF
from cellscope.sources import sinks


def job_names() -> list:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cellscope", description="Run a spreadsheet-formula analysis on Spark.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="analysis to run: " + ", ".join(job_names()))
    parser.add_argument("tables_dir", help="folder holding formula_cells.parquet and the mappings")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cellscope {args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        sinks.write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
