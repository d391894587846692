"""Command line: run one job or report over a landing folder.

Locally::

    python -m indicator_lake analyze_job --landing /data/landing --lake /data/lake

On a cluster, ship the package and run this file::

    spark-submit --py-files indicator_lake.zip --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        indicator_lake/__main__.py analyze_job --landing s3a://bucket/landing --lake s3a://bucket/lake

Reports print their first rows, or are saved as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from indicator_lake.plans import analyze, changes, clean, headlines, ingest, predict, prices, quality, series
from indicator_lake.streaming import area_stats, fetch_counts, landing, refresh

MODULES = (clean, analyze, series, headlines, changes, predict, ingest, prices, quality)
STREAMS = {
    "streaming_area_stats": area_stats.streaming_area_stats,
    "streaming_fetch_counts": fetch_counts.streaming_fetch_counts,
    "streaming_observation_landing": landing.streaming_observation_landing,
    "snapshot_refresh": refresh.snapshot_refresh,
}


def jobs() -> dict:
    """Every public job of the plan modules that takes (spark, source_dir, ...)."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    out.update(STREAMS)
    return out


def main(argv=None) -> int:
    table = jobs()
    p = argparse.ArgumentParser(prog="indicator_lake", description="Run one indicator_lake job or report.")
    p.add_argument("job", choices=sorted(table))
    p.add_argument("--landing", required=True, help="folder of landed <table>.parquet sources")
    p.add_argument("--lake", help="lake root for jobs that write (default: under spark.checkpoint.dir)")
    p.add_argument("--out", help="save the result as Parquet here instead of printing it")
    p.add_argument("--show", type=int, default=20, help="rows to print")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"indicator_lake {args.job}").getOrCreate()
    fn = table[args.job]
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.lake and "lake_root" in params:
        kwargs["lake_root"] = args.lake
    elif args.lake and "root" in params:
        kwargs["root"] = args.lake
    result = fn(spark, args.landing, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
