"""Run one job over a folder of input tables and write its result.

    python -m spectraframe --list
    python -m spectraframe view_eics_by_mz /data/tables /data/out/eics [--format json] [--by-run]

The Spark session comes from the environment (``spark-submit`` or the local
defaults); ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs

READERS = {"imports", "scans", "run_files", "peak_lists", "trace_imports"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in READERS or fn.__module__ != jobs.__name__:
            continue
        names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m spectraframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--by-run", action="store_true", help="one output folder per run_id")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("give a job, a tables folder and an output folder (or --list)")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"spectraframe {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.by_run and "run_id" in result.columns:
        writer = writer.partitionBy("run_id")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
