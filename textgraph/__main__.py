"""Run one job from the command line.

    python -m textgraph JOB TABLES_FOLDER [--show N] [--list]

``JOB`` is a job name such as ``search_movie_plots`` or ``recommend_friends_all``.
The session comes from ``spark-submit`` or the local defaults; jobs that publish
tables write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textgraph.plans import classify_jobs, entity_jobs, graph_jobs, search_jobs

JobFn = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, JobFn]:
    """Every ``<name>_job`` function of the plan modules, by name."""
    jobs: dict[str, JobFn] = {}
    for module in (search_jobs, entity_jobs, graph_jobs, classify_jobs):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m textgraph", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    spark = SparkSession.builder.appName(f"textgraph {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
