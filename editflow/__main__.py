"""Run one job from the command line.

    python -m editflow <job> <tables-folder> [--out PATH] [--show N] [--master URL]

``<job>`` is the name of a function in ``editflow.plans`` (for example
``feed_to_report`` or ``top_pages``); ``--list`` prints them. The result is
written as Parquet to ``--out``, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from editflow.plans import edits, feed, snapshot, topic
from editflow.session import build_session


def jobs() -> dict:
    """Every job of ``editflow.plans``: functions taking exactly ``(spark, folder)``."""
    found = {}
    for module in (feed, topic, snapshot, edits):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"] and len(params) == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m editflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
