"""Run one job from the command line and print or save its result.

    python -m reelscope <job> <tables-folder> [--rows N] [--output PATH] [--master URL]

``--output`` writes the result as Parquet to a new folder instead of
printing it.  ``python -m reelscope --list`` names every job.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["catalog", "feed", "titles", "genres", "users", "timeline", "quality", "streams",
                "curves", "tags", "movies", "inference"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"reelscope.plans.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not attr.startswith("_"):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding the tables as <name>.parquet or <name>.csv")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="default: the one of spark-submit, else local")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.base:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    from reelscope.session import build_session
    spark = build_session(args.master)
    result = registry[args.job](spark, args.base)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
