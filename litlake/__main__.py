"""Run a job from the command line.

    python -m litlake <job> <tables folder> [--output PATH] [--show N] [--master URL] [--layers DIR]
                      [--arg NAME=VALUE ...]

Without ``--output`` the first rows are shown; with it the result is
written as Parquet (overwriting).  ``python -m litlake --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import logging
import sys

from litlake.jobs import catalogue
from litlake.session import OUTPUT_SETTING, build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="litlake", description="Run a literacy-lake job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--layers", help="folder where jobs write their layers (default: under spark.checkpoint.dir)")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                        help="optional job parameter, e.g. serving_path=/lake/gold/yearly (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    logging.basicConfig()
    logging.getLogger("litlake").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.layers:
        spark.conf.set(OUTPUT_SETTING, args.layers)
    extra = dict(item.split("=", 1) for item in args.arg)
    result = jobs[args.job](spark, args.root, **extra)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
