"""Command-line entry for the batch jobs.

Examples::

    python -m candlelake.cli raw-to-bronze --raw-root s3a://lake/raw/klines_1m \\
        --bronze-root s3a://lake/bronze/klines_1m \\
        --start-date 2026-03-02 --start-hour 13 --end-date 2026-03-02 --end-hour 14

    python -m candlelake.cli previous-hour --raw-root ... --bronze-root ... --as-of 2026-03-02T14:07:00+00:00

    python -m candlelake.cli land-feed --messages-dir ... --landing-root ... --rejects-root ... --checkpoint ...
    python -m candlelake.cli silver --bronze-root ... --silver-root ...
    python -m candlelake.cli gold --silver-root ... --gold-root ...

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
are whatever ``spark-submit`` passes.
"""

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from candlelake.operators.feed import DEFAULT_SOURCE_SYSTEM
from candlelake.operators.gold import rollup
from candlelake.plans.bronze_load import HourRange, load_range
from candlelake.plans.maintenance import build_silver, write_gold
from candlelake.schemas import FEED_SCHEMA
from candlelake.sources.lake import read_bronze, read_landed_lines
from candlelake.streaming.jobs import land_feed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="candlelake")
    sub = p.add_subparsers(dest="job", required=True)
    r = sub.add_parser("raw-to-bronze", help="load the candle hours [start, end) from landed JSONL into bronze")
    r.add_argument("--raw-root", required=True)
    r.add_argument("--bronze-root", required=True)
    r.add_argument("--rejects-root")
    for name in ("start-date", "start-hour", "end-date", "end-hour"):
        r.add_argument(f"--{name}", required=True)
    r.add_argument("--lookahead-hours", type=int, default=1)
    r.add_argument("--symbols", help="comma-separated; default all")
    h = sub.add_parser("previous-hour", help="load the whole UTC hour before --as-of")
    h.add_argument("--raw-root", required=True)
    h.add_argument("--bronze-root", required=True)
    h.add_argument("--rejects-root")
    h.add_argument("--as-of", required=True, help="ISO-8601 instant with offset")
    h.add_argument("--symbols")
    s = sub.add_parser("silver", help="build silver from bronze")
    s.add_argument("--bronze-root", required=True)
    s.add_argument("--silver-root", required=True)
    f = sub.add_parser("land-feed", help="land feed messages arriving as Parquet files as raw JSONL")
    f.add_argument("--messages-dir", required=True, help="folder receiving files of (conn_id, stream, recv_time, message)")
    f.add_argument("--landing-root", required=True)
    f.add_argument("--rejects-root", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--source-system", default=DEFAULT_SOURCE_SYSTEM)
    f.add_argument("--once", action="store_true", help="drain the pending files and stop")
    g = sub.add_parser("gold", help="build the gold tables from silver")
    g.add_argument("--silver-root", required=True)
    g.add_argument("--gold-root", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.job == "raw-to-bronze":
        rng = HourRange.parse(args.start_date, args.start_hour, args.end_date, args.end_hour)
    elif args.job == "previous-hour":
        rng = HourRange.previous_hour(datetime.fromisoformat(args.as_of))
    spark = SparkSession.builder.appName(f"candlelake-{args.job}").getOrCreate()
    if args.job in ("raw-to-bronze", "previous-hour"):
        symbols = args.symbols.split(",") if args.symbols else None
        lookahead = getattr(args, "lookahead_hours", 1)
        load_range(read_landed_lines(spark, args.raw_root), args.bronze_root, rng, lookahead, symbols, args.rejects_root)
    elif args.job == "silver":
        build_silver(read_bronze(spark, args.bronze_root), args.silver_root)
    elif args.job == "gold":
        write_gold(rollup(read_bronze(spark, args.silver_root)), args.gold_root)
    elif args.job == "land-feed":
        feed = spark.readStream.schema(FEED_SCHEMA).parquet(args.messages_dir)
        trigger = {"availableNow": True} if args.once else None
        for query in land_feed(feed, args.landing_root, args.rejects_root, args.checkpoint, args.source_system, trigger):
            query.awaitTermination()


if __name__ == "__main__":
    main()
