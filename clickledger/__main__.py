"""Run one query or job from the command line and write its result as Parquet.

    python -m clickledger sessions.first_last_touch /data/tables /data/out/first_last_touch
    python -m clickledger nps.nps_summary_publish /data/tables --param run_date=2024-01-15

The first argument names a function ``<module>.<function>`` of
``clickledger.plans`` or ``clickledger.streaming``; it is called with the
session, the folder holding the input tables and any ``--param key=value``.
Without an output path the result's row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from clickledger.session import build_session

PACKAGES = ("clickledger.plans", "clickledger.streaming")


def resolve(name: str):
    module_name, _, func = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, func):
            return getattr(module, func)
    raise SystemExit(f"unknown query {name!r}; use <module>.<function>, e.g. sessions.peak_hour")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickledger", description=__doc__.split("\n")[0])
    parser.add_argument("query", help="<module>.<function>, e.g. revenue.channel_monthly_revenue")
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the query")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session("clickledger-cli", master=args.master)
    result = resolve(args.query)(spark, args.base_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
