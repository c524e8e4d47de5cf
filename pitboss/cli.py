"""Run any job from the command line.

    python -m pitboss.cli list
    python -m pitboss.cli detect_batch /data/floor --out /data/results/alerts

The job reads the floor folder; with ``--out`` its result is written there as
Parquet, otherwise the first rows are printed.  Session settings (master,
``spark.checkpoint.dir``, ``pitboss.rowsPerTask``) come from the usual
Spark configuration, e.g. ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitboss.plans import detection, incremental, ingest, people, reports, streams

_MODULES = (detection, ingest, reports, people, streams, incremental)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``name(spark, data_dir)`` of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitboss", description="Run a pitboss job over a floor folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the floor's log tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = SparkSession.builder.appName(f"pitboss-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
