"""Run one named job from the command line.

    python -m vaultflow pl_order_analytics /data/landing --out /data/marts/orders
    python -m vaultflow quality_report /data/landing --show 50
    python -m vaultflow --list

Without ``--out`` the result is printed.  ``--master`` is only needed outside
``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from vaultflow.plans import jobs
from vaultflow.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "landing_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaultflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("landing_dir", nargs="?", help="folder with one <table>.parquet per landing table")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.landing_dir:
        parser.error("landing_dir is required")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.landing_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
