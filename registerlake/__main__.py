"""Command line: run a job over a data folder and write or show its result.

    python -m registerlake <job> --data DIR [--as-of YYYY-MM-DD] [--store DIR] [--out DIR] [--show N]

``<job>`` is any job of ``registerlake.jobs`` (see ``--list``). Loading jobs
write into ``--store`` (default: a new folder under spark.checkpoint.dir);
with ``--out`` the result is written as Parquet to a new folder (an
existing folder is refused, never replaced), otherwise ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from registerlake import jobs
from registerlake.session import build_session

HELPERS = {"table_path", "stream_path", "register"}


def job_names() -> list[str]:
    return [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="registerlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding register_documents.parquet and the other inputs")
    parser.add_argument("--as-of", help="reporting date (default 2026-12-31)")
    parser.add_argument("--store", help="store root for jobs that write tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data:
        parser.error("--data is required")
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    if args.store:
        for name in ("store_root", "target_root"):
            if name in params:
                kwargs[name] = args.store
    spark = build_session(args.master)
    result = fn(spark, args.data, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
