"""Command line: run the batch task or the ad-click stream job.

    python -m clickwise offline --tables /data/shop --results-database shop_reports \\
        --start-date 2025-06-05 --end-date 2025-06-13
    spark-submit --py-files clickwise.zip clickwise/__main__.py stream --kafka broker:9092 \\
        --topic ads_log --blacklist /data/ads --folder /shared/ads

Both read the shared checkpoint folder from the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from clickwise.plans.actions import ActionFilter
from clickwise.plans.funnel import DEFAULT_FLOW
from clickwise.plans.offline import run_offline_task
from clickwise.session import build_session
from clickwise.sinks.catalog import CatalogResultSink
from clickwise.sinks.jdbc import JdbcResultSink
from clickwise.sinks.kv import ChangeTable, ClientStore, RedisClient
from clickwise.sources.ads_topic import blacklist_edits, kafka_topic_stream, message_files_stream
from clickwise.sources.tables import TableSource
from clickwise.streaming.realtime import AdsStream, StreamSettings


def _source(args: argparse.Namespace, folder_attr: str, database_attr: str) -> TableSource:
    return TableSource(folder=getattr(args, folder_attr), database=getattr(args, database_attr))


def run_offline(args: argparse.Namespace) -> str:
    spark = build_session(app_name="clickwise-offline")
    if args.jdbc_url:
        sink = JdbcResultSink(args.jdbc_url, {"user": args.jdbc_user or "", "password": args.jdbc_password or ""})
    else:
        sink = CatalogResultSink(spark, args.results_database)
    condition = ActionFilter(args.start_date, args.end_date, args.start_age, args.end_age)
    flow = [int(p) for p in args.flow.split(",")] if args.flow else list(DEFAULT_FLOW)
    task_id = run_offline_task(
        spark, _source(args, "tables", "database"), sink, condition, flow, args.task_id
    )
    print(task_id)
    return task_id


def run_stream(args: argparse.Namespace) -> None:
    spark = build_session(app_name="clickwise-stream")
    if args.kafka:
        messages = kafka_topic_stream(spark, args.kafka, args.topic, args.starting_offsets, args.max_offsets)
    else:
        messages = message_files_stream(spark, args.message_folder, max_files_per_trigger=args.max_files)
    edits = blacklist_edits(spark, _source(args, "blacklist", "blacklist_database"))
    if args.blacklist_edits:
        edits = edits.unionByName(spark.readStream.schema(edits.schema).parquet(args.blacklist_edits))
    if args.redis_host:
        host, port = args.redis_host, args.redis_port
        store = ClientStore(lambda: RedisClient(host, port))
    else:
        store = ChangeTable(spark, f"{args.folder.rstrip('/')}/store")
    settings = StreamSettings(threshold=None if args.no_detection else args.threshold)
    stream = AdsStream(spark, args.folder, store, settings)
    for query in stream.start(messages, edits, processing_time=args.trigger, available_now=args.once):
        query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="clickwise", description=__doc__.splitlines()[0])
    commands = top.add_subparsers(dest="command", required=True)

    offline = commands.add_parser("offline", help="run the four batch analyses for one task")
    offline.add_argument("--tables", help="folder holding <name>.parquet input tables")
    offline.add_argument("--database", help="catalog database holding the input tables")
    offline.add_argument("--results-database", default="shop_reports")
    offline.add_argument("--jdbc-url")
    offline.add_argument("--jdbc-user")
    offline.add_argument("--jdbc-password")
    offline.add_argument("--start-date")
    offline.add_argument("--end-date")
    offline.add_argument("--start-age", type=int, default=20)
    offline.add_argument("--end-age", type=int, default=50)
    offline.add_argument("--flow", help="comma-separated page ids, default 1..7")
    offline.add_argument("--task-id")
    offline.set_defaults(run=run_offline)

    stream = commands.add_parser("stream", help="run the ad-click stream job")
    stream.add_argument("--kafka", help="bootstrap servers; without it, --message-folder is read")
    stream.add_argument("--topic", default="ads_log")
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--message-folder")
    stream.add_argument("--max-files", type=int, help="message files to take per micro-batch")
    stream.add_argument("--max-offsets", type=int, default=10_000_000, help="topic messages to take per micro-batch")
    stream.add_argument("--blacklist", help="folder holding ads_blacklist.parquet")
    stream.add_argument("--blacklist-database")
    stream.add_argument("--blacklist-edits", help="folder where files of later edits arrive: user_id, at, listed")
    stream.add_argument("--folder", required=True, help="shared folder for the stream's tables and checkpoints")
    stream.add_argument("--redis-host")
    stream.add_argument("--redis-port", type=int, default=6379)
    stream.add_argument("--threshold", type=int, default=100_000)
    stream.add_argument("--no-detection", action="store_true")
    stream.add_argument("--trigger", default="2 seconds")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    stream.set_defaults(run=run_stream)
    return top


def main(argv: Sequence[str] | None = None):
    args = parser().parse_args(argv)
    return args.run(args)
