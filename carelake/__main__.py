"""Command line: run one job or the whole lake refresh.

    python -m carelake list
    python -m carelake run lab_trends --source /data/clinical --out /lake/consumption/lab_trends
    python -m carelake refresh --source /data/clinical --root /lake [--unified]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from carelake.plans import cohorts, dates, diagnoses, files, genomics, histories, labs, lake, landing, patients, quality, streams

JOB_MODULES = (patients, histories, labs, diagnoses, genomics, cohorts, quality, dates, files, landing, streams)


def jobs() -> dict:
    """Every public ``(spark, source_dir)`` job of the plan modules, by name."""
    out = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                out[name] = fn
    out["refresh_data_lake"] = lake.refresh_data_lake
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as parquet")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every zone of the lake")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--unified", action="store_true", help="also write the unified patient record")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = (
        SparkSession.builder.appName(f"carelake-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "run":
        known = jobs()
        if args.job not in known:
            parser.error(f"unknown job {args.job}; see 'list'")
        known[args.job](spark, args.source).write.mode("overwrite").parquet(args.out)
    else:
        lake.refresh(spark, args.source, args.root, write_unified=args.unified).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
