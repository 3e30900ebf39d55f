"""Run one job from the command line: ``python -m feedlens JOB ROOT [--out PATH] [--show N]``.

JOB is the name of a job in ``feedlens.plans`` (for instance ``windowed_sentiment`` or
``ingest_story_posts``); ROOT is the landing folder. The result is written as Parquet to PATH,
or its first rows are printed. ``python -m feedlens --serve LOG FOLDER`` instead runs the
window-metric service over the message log at LOG until one of its queries stops. The same
works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedlens.plans import archive, enrichment, ingest, metrics, report, service, streams, trends

MODULES = (metrics, ingest, enrichment, report, streams, trends, archive, service)


def find_job(name: str):
    for module in MODULES:
        f = getattr(module, name, None)
        if callable(f) and getattr(f, "__module__", None) == module.__name__ and not name.startswith("_"):
            return f
    raise SystemExit(f"unknown job {name!r}; see the job table in the README")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("--serve", action="store_true", help="run the window-metric service")
    parser.add_argument("job", help="job name, or the message log path with --serve")
    parser.add_argument("root", help="landing folder holding <table>.parquet, or the service folder with --serve")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    job = None if args.serve else find_job(args.job)
    spark = SparkSession.builder.appName("feedlens-service" if args.serve else f"feedlens-{args.job}").getOrCreate()
    conf = spark.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        # large dedup and window state belongs on disk-backed state stores
        conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    if args.serve:
        streams.serve_metrics(spark, args.job, args.root)
        return 0
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
