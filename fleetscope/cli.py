"""Command line: run one job over a folder of fleet tables.

    python -m fleetscope list
    python -m fleetscope <job> <root> [--out FOLDER] [--show N] [--master local[8]]

A job is any public function ``(spark, root) -> DataFrame`` (further parameters have defaults) in the job,
plan and streaming modules. ``--out`` writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

MODULES = ["fleetscope.jobs", "fleetscope.plans", "fleetscope.streaming"]


def discover() -> dict:
    jobs = {}
    for pkg_name in MODULES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{pkg_name}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                    jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope", description="Run a fleetscope job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit was given")
    args = parser.parse_args(argv)
    jobs = discover()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    from fleetscope.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0
