"""Run one job from the command line (works under ``spark-submit`` too).

    python -m sparkprep --list
    python -m sparkprep title_release_report /data/exports --out /data/reports/release
    python -m sparkprep review_top_words /data/exports --show 20

A job reads ``<data_dir>/<name>.parquet`` datasets; its result is written as Parquet to ``--out`` (replacing
earlier output) or, without ``--out``, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from sparkprep.plans import cards, catalogue, events, fraud, orders, prizes, profiling, publishing, questions, recipes
from sparkprep.plans import recommendations, reviews

MODULES = (catalogue, reviews, prizes, questions, recipes, cards, fraud, publishing, profiling, events, orders, recommendations)


def jobs() -> dict:
    """Every job ``name(spark, data_dir, ...) -> DataFrame`` of the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == mod.__name__
                and not name.startswith("_")
                and params[:2] == ["spark", "data_dir"]
                and inspect.signature(fn).return_annotation == "DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkprep", description="Run one sparkprep job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <name>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"sparkprep-{args.job}").getOrCreate()
    result: DataFrame = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
