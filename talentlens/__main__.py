"""Command line: list the jobs, or run one over a data folder.

    python -m talentlens list
    python -m talentlens run salary_gap /data/tables [--out /data/out/salary_gap] [--master local[8]]

Without ``--out`` the first rows are printed; with it the whole result is
written as a headed CSV dataset.
"""

from __future__ import annotations

import argparse

from talentlens.plans import jobs
from talentlens.session import build_session
from talentlens.sources.files import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="talentlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
