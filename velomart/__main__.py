"""Run one job from the command line.

    python -m velomart --list
    python -m velomart JOB RAW_DIR [--out PATH] [--show N]
    python -m velomart sql_adhoc RAW_DIR --sql "SELECT * FROM customers LIMIT 10"
    python -m velomart sql_report_file RAW_DIR --sql-file reports.sql [--report 2]
    python -m velomart report_batch RAW_DIR --report 3

Without `--out` the result is printed (`--show` rows, 30 characters per cell); with it the
result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from velomart import jobs
from velomart.plans import exports


def job_names() -> list[str]:
    """Functions of `velomart.jobs` that take (spark, raw_dir)."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "tables":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m velomart", description="Run one retail job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_dir", nargs="?", help="folder holding the raw extracts")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--sql", help="SQL text for sql_adhoc")
    parser.add_argument("--sql-file", help="file of numbered SQL reports for sql_report_file")
    parser.add_argument("--report", type=int, help="number of the one report to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.raw_dir:
        parser.error("give a job from --list and the folder of raw extracts")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"velomart-{args.job}").getOrCreate()
    if args.sql and args.job == "sql_adhoc":
        df = jobs.sql_adhoc(spark, args.raw_dir, args.sql)
    elif args.sql_file and args.job == "sql_report_file":
        with open(args.sql_file, encoding="utf-8") as f:
            text = f.read()
        if args.report:
            df = exports.run_numbered_report(spark, jobs.tables(spark, args.raw_dir), text, args.report)
        else:
            df = jobs.sql_report_file(spark, args.raw_dir, text)
    elif args.report and args.job == "report_batch":
        df = jobs.report_batch(spark, args.raw_dir, [args.report])
    else:
        df = getattr(jobs, args.job)(spark, args.raw_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=30)
    return 0


if __name__ == "__main__":
    sys.exit(main())
