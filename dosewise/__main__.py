"""Command line: run one job over a folder of campaign tables.

    python -m dosewise list
    python -m dosewise run daily_rate_per_centre --tables /data/campaign [--show 20]

Jobs that store their result write it under ``--output-root`` (or the
session's ``dosewise.output.dir``); the others are counted, or shown with
``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dosewise import jobs
from dosewise.session import OUTPUT_DIR_CONF, build_session


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dosewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output-root", help="root folder for stored results")
    run.add_argument("--checkpoint-dir", help="shared checkpoint folder, when the session sets none")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in _job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    conf = {}
    if args.output_root:
        conf[OUTPUT_DIR_CONF] = args.output_root
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(f"dosewise-{args.job}", **conf)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
