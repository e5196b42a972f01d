"""Run one named query over a folder of tables and write its result as Parquet.

    python -m metricwatch QUERY --data DIR --out DIR [--master local[*]]
    python -m metricwatch --list
"""

from __future__ import annotations

import argparse
import sys

from metricwatch.plans import messages, publish, samples, streams

MODULES = (samples, messages, publish, streams)
# Helpers with the (spark, folder) signature that are not queries.
NOT_QUERIES = {"sample_readings", "subscribed_sources"}


def named_queries() -> dict:
    """Every public (spark, folder) query function of the plans modules."""
    import inspect
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if (list(sig.parameters)[:2] == ["spark", "folder"] and name not in NOT_QUERIES
                    and sig.return_annotation in ("DataFrame", "'DataFrame'")):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metricwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("--data", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.data or not args.out:
        parser.error("give a known query, --data and --out")
    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"metricwatch-{args.query}") \
        .config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    queries[args.query](spark, args.data).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
