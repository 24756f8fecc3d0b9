"""Run one named job over a folder of parquet tables.

    python -m eventflow.cli <job> <base_dir> [--out PATH [--split-by COLUMN]] [--show N] [--master URL]

Without ``--out`` the first rows are shown; with it the result is written as
parquet to a new folder.  ``--split-by`` writes the rows of each value of a column
(a route or status, say) to a folder of their own.  ``python -m eventflow.cli --list`` prints the job names.
"""

from __future__ import annotations

import argparse

from eventflow.operators.routing import write_routes
from eventflow.plans.catalog import JOBS
from eventflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--split-by")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.base_dir)
    if args.out and args.split_by:
        write_routes(result, args.out, args.split_by)
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
