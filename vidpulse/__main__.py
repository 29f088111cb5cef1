"""Run one job from the command line and write its result as Parquet.

    spark-submit vidpulse/__main__.py hourly_view_gain /data/warehouse /data/out/hourly
    python -m vidpulse channel_scorecard /data/warehouse /data/out/cards --as-of "2024-04-01 00:00:00"
    python -m vidpulse --list

A job is any function of ``vidpulse.plans`` whose first parameters are
``(spark, root)``; ``--as-of``, ``--tz`` and ``--limit`` are passed to jobs
that take them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vidpulse.plans import catalog, channels, gains, ingest, metrics, series

PLAN_MODULES = [series, gains, catalog, channels, metrics, ingest]


def jobs() -> dict:
    """Every job of the plan modules by name."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidpulse", description="Run a vidpulse job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", dest="as_of", help="reference time of windowed jobs (UTC)")
    parser.add_argument("--tz", help="time zone of local-hour jobs")
    parser.add_argument("--limit", type=int, help="rows per entity of history jobs")
    parser.add_argument("--mode", default="errorifexists", help="write mode of the result")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known or not args.root or not args.out:
        parser.error(f"need a known job, a root and an output path (jobs: {', '.join(sorted(known))})")
    fn = known[args.job]
    accepted = inspect.signature(fn).parameters
    options = {k: v for k, v in {"as_of": args.as_of, "tz": args.tz, "limit": args.limit}.items()
               if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"vidpulse-{args.job}").getOrCreate()
    fn(spark, args.root, **options).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
