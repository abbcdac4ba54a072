"""Command-line runner: ``python -m ludex <job> <tables_dir> [--out PATH]``.

Also usable as the application file of ``spark-submit``.  The job runs on the
session of the environment (the cluster's when submitted), over the whole
tables of ``tables_dir``; with ``--out`` the result is written as Parquet,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludex.plans import (approx, bundles, catalog, collaborative, content, insights, integrity,
                         load, merging, model_selection, neighbours, onboarding, ratings, refresh, reports,
                         search, suggestions)
from ludex.streaming import reviews as review_streams
from ludex.streaming import searches as search_streams

_MODULES = [catalog, search, reports, bundles, ratings, collaborative, content, onboarding,
            integrity, load, approx, refresh, insights, merging, model_selection,
            neighbours, suggestions, review_streams, search_streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``*_job(spark, tables_dir)`` of the plans, by job name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and name not in (
                    "delete_games_job", "delete_users_job"):
                found[name[:-len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ludex", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with the raw store tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables, where "
                        "the cluster's settings name none in spark.checkpoint.dir")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    builder = SparkSession.builder.appName(f"ludex-{args.job}").config("spark.ui.enabled", "false")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
