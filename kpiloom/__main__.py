"""Command-line runner for cluster submission.

    spark-submit --py-files kpiloom.zip kpiloom/__main__.py <job> <raw_dir> <out_dir>
    python -m kpiloom <job> <raw_dir> <out_dir>
    python -m kpiloom <stream> <raw_dir> <out_dir> --state-dir <folder>
    python -m kpiloom list

``<job>`` is any job in ``kpiloom.plans.jobs`` (a model, mart, metric, check, loader,
table operation, build or stream). The job runs against the raw tables in ``<raw_dir>`` and
its result is written as Parquet to ``<out_dir>``, replacing what was there. The session is
the one the cluster provides (``spark-submit`` settings apply). Streams and the subscription
history keep their tables and checkpoints in ``--state-dir`` and continue from them next time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kpiloom.plans import jobs
from kpiloom.sources.raw import write_table


def job_names() -> list[str]:
    """Every runnable job: public functions of ``kpiloom.plans.jobs`` taking (spark, raw_dir),
    and ``state_dir`` if they keep state."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) in (["spark", "raw_dir"], ["spark", "raw_dir", "state_dir"]))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kpiloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("raw_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--state-dir", help="where a stream or the subscription history keeps its state")
    args = parser.parse_args(argv)
    names = job_names()
    if args.job == "list":
        print("\n".join(names))
        return 0
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; run 'list' to see the jobs")
    if not args.raw_dir or not args.out_dir:
        parser.error("a job needs raw_dir and out_dir")
    job = getattr(jobs, args.job)
    if args.state_dir and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    spark = SparkSession.builder.appName(f"kpiloom-{args.job}").getOrCreate()
    result = job(spark, args.raw_dir, **({"state_dir": args.state_dir} if args.state_dir else {}))
    write_table(result, args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
