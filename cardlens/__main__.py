"""Run a catalog job from the command line.

    python -m cardlens list
    python -m cardlens run JOB FOLDER [--show N] [--out PATH]

With spark-submit the session takes the cluster's settings; `--out` writes the
result as Parquet to a new folder instead of showing rows.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a folder of tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    from cardlens.jobs import all_jobs

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m cardlens list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cardlens {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
