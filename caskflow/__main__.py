"""Run one job from the command line.

    python -m caskflow JOB TABLES_DIR [--out PATH] [--show N]

``JOB`` is any job of :mod:`caskflow.jobs` (``python -m caskflow --list``
prints them).  With ``--out`` the result is written as Parquet to PATH,
otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caskflow import jobs
from caskflow.session import build_session


def available_jobs() -> dict:
    """Public job functions of ``caskflow.jobs`` taking (spark, tables_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m caskflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        width = max(map(len, known))
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {doc}")
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = build_session(app_name=f"caskflow-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    try:
        sys.exit(main())
    except BrokenPipeError:
        # The reader of our output went away (e.g. piped into head).
        sys.stdout = None
        sys.exit(0)
