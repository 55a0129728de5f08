"""Run a ready-made job on a dataset folder.

    python -m cohortspark list
    python -m cohortspark run JOB DATASET_DIR [--out PATH] [--show N] [--master URL]

``run`` prints the first rows, or with ``--out`` writes the whole result as
Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortspark.plans import access, cohorts, files, indexing, ingest, search, snapshots

MODULES = (access, cohorts, files, indexing, ingest, search, snapshots)


def jobs() -> dict:
    """Every public function of (spark, data_dir, ...) in the plans modules."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    from cohortspark.session import get_session
    spark = get_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
