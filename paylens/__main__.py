"""Run one job from the command line.

    python -m paylens turnover_rates /data/hr --out /data/reports/turnover
    python -m paylens --list

The result is written as Parquet to ``--out`` (replacing it), or its first
rows are shown when no output is given. Spark settings come from the
launcher (``spark-submit``) plus the recommended ones in ``paylens.session``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paylens import jobs
from paylens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs,
                                                         inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens",
                                     description="Run a paylens job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?",
                        help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--tables-dir",
                        help="folder for tables the job maintains")
    parser.add_argument("--rows", type=int, default=20,
                        help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true",
                        help="list the available jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job from --list and an input folder")
    spark = build_session(f"paylens-{args.job}")
    job = registry[args.job]
    if args.tables_dir and "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.folder, out_dir=args.tables_dir)
    else:
        result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
