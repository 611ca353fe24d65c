"""Run one job from the command line.

    python -m eventide JOB ROOT [--out PATH] [--format parquet] [--show N]

JOB is the name of a function in ``eventide.plans.batch`` or
``eventide.plans.streams`` (``group_count``, ``event_stream_app``, ...), ROOT
the folder of stored tables.  With ``--out`` the result is written there as a
new table; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventide.plans import batch, streams
from eventide.session import build_session


def jobs() -> dict:
    """Every job by name: the public functions of the job modules taking (spark, root)."""
    found = {}
    for module in (batch, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark=None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run one eventide job.")
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="job name, e.g. group_count")
    parser.add_argument("root", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result as a new table at this path")
    parser.add_argument("--format", default="parquet", help="format of --out (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    result = registry[args.job](spark, args.root)
    if args.out:
        from eventide.sources.sinks import write_table

        write_table(result, args.out, fmt=args.format)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
