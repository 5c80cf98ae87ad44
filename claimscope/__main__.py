"""Command line: run one job over a table store and show or save its result.

    python -m claimscope list
    python -m claimscope run readmission_by_state /data/store [--show 20] [--save out/folder]
"""

from __future__ import annotations

import argparse
import inspect

from claimscope.plans import jobs
from claimscope.session import local_session
from claimscope.sources.sinks import write_parquet

_HELPERS = {"claims_of", "providers_of", "catalog_of", "both", "work_dir", "write_parquet"}


def available_jobs() -> dict:
    """Every public job of :mod:`claimscope.plans.jobs` taking ``(spark, root, ...)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over a table store")
    run.add_argument("job")
    run.add_argument("store", help="folder with claims.parquet, providers.parquet, drg_catalog.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--save", help="write the result as Parquet to this folder")
    run.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    result = registry[args.job](spark, args.store)
    if args.save:
        print(f"wrote {write_parquet(result, args.save)} rows to {args.save}")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
