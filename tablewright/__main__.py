"""Run a job on a data folder from the command line.

    python -m tablewright <job> <folder> [--master local[*]] [--partitions N]
    python -m tablewright --list

``folder`` holds the input tables as ``<name>.parquet``. The job writes its tables below
``spark.checkpoint.dir`` as usual; the command prints the job's row count and that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tablewright.plans import (borrowers, catalog, employees, listings, loans, players, runs,
                               shapes, staff, tickets, timetable, weather)

MODULES = [tickets, borrowers, players, listings, loans, catalog, runs, timetable, staff, shapes,
           weather, employees]


def jobs() -> dict[str, Callable]:
    """Every public job function: the ones taking (spark, folder) first."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    from tablewright.session import build_session, shared_path
    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.folder)
    print(f"{args.job}: {result.count()} rows; tables below {shared_path(spark, 'tables')}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
