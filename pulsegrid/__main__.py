"""Command line: run the pipeline's jobs with ``python -m pulsegrid`` or ``spark-submit``.

Examples::

    python -m pulsegrid rebuild --store /data/store --out /data/published --as-of 2026-05-08T00:00:00Z
    python -m pulsegrid backfill --store /data/store --out /data/daily
    python -m pulsegrid compact --store /data/store --out /data/store-compacted
    python -m pulsegrid compact-live --store /data/store --compacted /data/store-live
    python -m pulsegrid check-alerts --readings /data/published/readings_wide --outbox /data/outbox
    python -m pulsegrid ingest --kafka broker:9092 --topic gps_stream --store /data/store \\
        --quarantine /data/quarantine --checkpoint /data/checkpoints/ingest
    python -m pulsegrid query avg_temperature_by_location --tables /data/telemetry --show 20
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pulsegrid", description="Sensor-telemetry jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("rebuild", help="publish the readings, average-temperature and max-speed tables of a window")
    r.add_argument("--store", required=True, help="point store folder (partitioned by _date)")
    r.add_argument("--out", required=True, help="folder for the three headed CSV folders")
    r.add_argument("--as-of", required=True, help="end of the window, UTC (ISO text)")
    r.add_argument("--lookback-hours", type=float, default=24.0)

    b = sub.add_parser("backfill", help="rebuild the three tables for every day of the store")
    b.add_argument("--store", required=True)
    b.add_argument("--out", required=True)

    c = sub.add_parser("compact", help="keep only the latest write per series, field and time")
    c.add_argument("--store", required=True)
    c.add_argument("--out", required=True)

    v = sub.add_parser("compact-live", help="compact the days that ingest has added to, while it runs")
    v.add_argument("--store", required=True)
    v.add_argument("--compacted", required=True, help="folder of the compacted days, the same each time")

    a = sub.add_parser("check-alerts", help="alert on published readings above a limit and report")
    a.add_argument("--readings", required=True, help="published readings CSV folder")
    a.add_argument("--outbox", required=True, help="alert outbox table")
    a.add_argument("--limit", type=float, default=25.0)

    i = sub.add_parser("ingest", help="stream the readings topic into the store and quarantine")
    source = i.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic")
    source.add_argument("--capture", help="folder of captured topic Parquet files")
    i.add_argument("--topic", default="gps_stream")
    i.add_argument("--store", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--interval", default="30 seconds", help="trigger interval")
    i.add_argument("--once", action="store_true", help="process what is available, then stop")

    q = sub.add_parser("query", help="run one catalog query over a folder of <table>.parquet files")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--show", type=int, default=20, help="rows to print")
    return p


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"pulsegrid-{args.command}").getOrCreate()
    from pulsegrid.session import use_utc

    use_utc(spark)
    if args.command == "rebuild":
        from pulsegrid.plans.daily import rebuild_daily_tables

        tables = rebuild_daily_tables(spark, args.store, args.out, args.as_of, args.lookback_hours)
        print(f"published {tables.readings.count()} readings to {args.out}")
    elif args.command == "backfill":
        from pulsegrid.plans.daily import backfill_daily_tables

        tables = backfill_daily_tables(spark, args.store, args.out)
        print(f"backfilled {tables.readings.select('day').distinct().count()} days to {args.out}")
    elif args.command == "compact":
        from pulsegrid.plans.compaction import compact_point_store

        compact_point_store(spark, args.store, args.out)
        print(f"compacted store written to {args.out}")
    elif args.command == "compact-live":
        from pulsegrid.plans.compaction import compact_live_points, replaced_folders

        compact_live_points(spark, args.store, args.compacted)
        print("folders that new readers no longer need:", *replaced_folders(spark, args.store, args.compacted), sep="\n")
    elif args.command == "check-alerts":
        from pulsegrid.plans.alerts import check_temperature_alerts
        from pulsegrid.schemas import WIDE_READING
        from pulsegrid.sources.csv_folder import read_csv_parts

        readings = read_csv_parts(spark, args.readings, WIDE_READING)
        _sent, report = check_temperature_alerts(spark, readings, args.outbox, args.limit)
        row = report.collect()[0]
        print(row.message or f"{row.alert_count} high temperature alerts")
    elif args.command == "ingest":
        from pulsegrid.session import use_rocksdb_state
        from pulsegrid.sources.topic import stream_kafka_topic, stream_topic_capture
        from pulsegrid.streaming.jobs import start_ingest

        use_rocksdb_state(spark)
        messages = (
            stream_kafka_topic(spark, args.kafka, args.topic) if args.kafka else stream_topic_capture(spark, args.capture)
        )
        trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
        for query in start_ingest(messages, args.store, args.quarantine, args.checkpoint, trigger):
            query.awaitTermination()
    elif args.command == "query":
        import inspect

        from pulsegrid import catalog

        job = getattr(catalog, args.name, None)
        is_query = inspect.isfunction(job) and job.__module__ == catalog.__name__
        if not is_query or args.name.startswith("_"):
            print(f"unknown query: {args.name}", file=sys.stderr)
            return 2
        job(spark, args.tables).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
