"""Command-line entry points: run a query, the ingest job, the streaming pipeline
or a dashboard refresh.

    python -m stationpulse query NAME --tables DIR --out DIR
    python -m stationpulse ingest --polls PATH --lists PATH --landing DIR --rejects DIR [--list default]
    python -m stationpulse stream --landing DIR --output DIR --checkpoint DIR [--max-files 4] [--once]
    python -m stationpulse views --output DIR --out DIR [--tz ZONE]

Outputs are Parquet folders written in append mode under new sub-folders, so
earlier results are never overwritten.
"""

from __future__ import annotations

import argparse
import os
import uuid

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stationpulse", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one query over a folder of tables and write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    q.add_argument("--out", required=True, help="folder to write the result under")

    i = sub.add_parser("ingest", help="validate poll responses and land accepted observations as NDJSON")
    i.add_argument("--polls", required=True)
    i.add_argument("--lists", required=True)
    i.add_argument("--list", default="default")
    i.add_argument("--landing", required=True)
    i.add_argument("--rejects", required=True)

    s = sub.add_parser("stream", help="run the four streaming jobs over an NDJSON landing folder")
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files", type=int, default=4)
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")

    v = sub.add_parser("views", help="rebuild every dashboard view from the published results")
    v.add_argument("--output", required=True, help="the streaming jobs' output folder")
    v.add_argument("--out", required=True)
    v.add_argument("--tz", default="UTC")
    return p


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command; returns the folder written (or the output folder for ``stream``)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"stationpulse-{args.command}").getOrCreate()
    if args.command == "query":
        from stationpulse.plans import registry

        target = os.path.join(args.out, args.name, f"run={uuid.uuid4().hex}")
        registry.QUERIES[args.name](spark, args.tables).write.parquet(target)
        return target
    if args.command == "ingest":
        from stationpulse.operators import ingest as ing
        from stationpulse.plans.ingest import run_ingest
        from stationpulse.sources.polls import read_polls

        lists = spark.read.parquet(args.lists)
        run_ingest(read_polls(spark, args.polls), ing.station_list(lists, args.list), args.landing, args.rejects)
        return args.landing
    if args.command == "stream":
        from stationpulse.sources.ndjson import read_observations
        from stationpulse.streaming import jobs

        landed = read_observations(spark, args.landing, streaming=True, max_files_per_trigger=args.max_files)
        trigger = {"availableNow": True} if args.once else None
        jobs.await_pipeline(jobs.start_pipeline(landed, args.output, args.checkpoint, trigger))
        return args.output
    from stationpulse.streaming.serving import dashboard_views

    target = os.path.join(args.out, f"refresh={uuid.uuid4().hex}")
    for name, df in dashboard_views(spark, args.output, args.tz).items():
        df.write.parquet(os.path.join(target, name))
    return target
