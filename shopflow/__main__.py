"""Run one job from the command line.

    python -m shopflow <job> <folder> [--out PATH] [--show N] [--master URL]

``folder`` holds the raw tables as ``<name>.parquet``.  The result is written
as Parquet to ``--out`` or shown; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from shopflow.jobs.catalog import JOBS
from shopflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description="Run one warehouse job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a known job and a folder (see --list)")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
