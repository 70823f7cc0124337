"""Runs one study job from the command line and writes its result as Parquet.

    python -m cohortkit JOB TABLES_DIR OUTPUT [--checkpoint-dir DIR] [--input-bytes N]

``JOB`` is a function name of ``cohortkit.jobs`` (``--list`` prints them). The
output folder must not exist yet. Jobs that write study folders return a list of
the files they wrote, and that list is what lands in ``OUTPUT``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortkit import jobs
from cohortkit.session import build_session


def job_names() -> list[str]:
    def takes_tables(fn) -> bool:
        params = inspect.signature(fn).parameters
        required = [p for p in params.values() if p.default is inspect.Parameter.empty]
        return [p.name for p in required] == ["spark", "tables_dir"]

    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and takes_tables(fn))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--checkpoint-dir", help="shared folder for state and study folders")
    parser.add_argument("--input-bytes", type=int, help="input size, to size shuffle partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = build_session(app_name=f"cohortkit-{args.job}", input_bytes=args.input_bytes)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    getattr(jobs, args.job)(spark, args.tables_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
