"""Run one job from the command line and write its result.

    spark-submit --py-files furlong.zip -m furlong career_form_top3 /data/racing /out/top3
    python -m furlong --list

The job reads the tables under ``root`` and its result is written as Parquet
(or CSV with ``--format csv``) to ``output``; the output folder must not exist.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from furlong.plans import cards, comparisons, evaluation, history, modeling, pages, results, retraining, training
from furlong.streaming import jobs as streams

MODULES = [results, history, cards, comparisons, evaluation, training, pages, modeling, retraining, streams]


def jobs() -> dict:
    """Every public ``job(spark, root, ...) -> DataFrame`` of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            settings_have_defaults = all(p.default is not p.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and settings_have_defaults and (
                sig.return_annotation in ("DataFrame", DataFrame)
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="furlong", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root or not args.output:
        parser.error("give a known job, the tables folder and an output folder (see --list)")
    spark = SparkSession.builder.appName(f"furlong-{args.job}").getOrCreate()
    df = available[args.job](spark, args.root)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
