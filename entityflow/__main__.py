"""Command line: run a query, ingest landed responses, sync the feed, or report.

    python -m entityflow run QUERY FOLDER [--out PATH] [--show N]
    python -m entityflow ingest FOLDER --store STORE [--mode incremental|full] [--groups a,b]
    python -m entityflow ingest-live URL... --store STORE [--mode incremental|full] [--groups a,b]
    python -m entityflow sync-feed FOLDER --store STORE
    python -m entityflow report --store STORE

``FOLDER`` holds the input tables as ``<name>.parquet``; ``STORE`` is the
folder of a snapshot store that keeps the published entity and attribute
tables between runs. Under spark-submit the session's settings come from
the cluster.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from entityflow import jobs, schemas
from entityflow.operators import crawl, sync
from entityflow.plans import ingest, live, refresh, report
from entityflow.plans.snapshots import SnapshotStore
from entityflow.session import run_folder
from entityflow.sources import tables
from entityflow.sources.http import http_api


def _query_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)


def _seed(spark: SparkSession, store: SnapshotStore, folder: str):
    """Before the store's first snapshot, start from the folder's stored tables (or empty ones)."""
    if store.latest() is not None:
        return None
    return (
        tables.read_or_empty(spark, folder, tables.STORED_ENTITIES, schemas.ENTITIES),
        tables.read_or_empty(spark, folder, tables.STORED_STATS, schemas.ATTRIBUTES),
    )


def _allowed(groups: str) -> tuple[str, ...] | None:
    return None if groups == "*" else tuple(g for g in groups.split(",") if g)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="entityflow")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one query and show or write its rows")
    run.add_argument("query", choices=_query_names())
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20)

    ing = sub.add_parser("ingest", help="crawl landed responses and publish the tables")
    ing.add_argument("folder")
    ing.add_argument("--store", required=True)

    live_ing = sub.add_parser("ingest-live", help="crawl the API from its index urls and publish the tables")
    live_ing.add_argument("urls", nargs="+", metavar="url")
    live_ing.add_argument("--store", required=True)
    live_ing.add_argument("--partitions", type=int, default=8, help="tasks that fetch at the same time")
    live_ing.add_argument("--concurrency", type=int, default=4, help="requests at the same time in each task")

    for command in (ing, live_ing):
        command.add_argument("--mode", choices=["incremental", "full"], default="incremental")
        command.add_argument("--groups", default=",".join(crawl.DEFAULT_GROUPS), help="allowed group names; '*' for all")

    feed = sub.add_parser("sync-feed", help="sync the record feed into the store incrementally")
    feed.add_argument("folder")
    feed.add_argument("--store", required=True)

    for command in (ing, live_ing, feed):
        command.add_argument("--buckets", type=int, help="buckets of the published tables; default: the session's shuffle partitions")

    rep = sub.add_parser("report", help="row counts of the six report queries on the newest snapshot")
    rep.add_argument("--store", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"entityflow-{args.command}").getOrCreate()

    if args.command == "run":
        df = getattr(jobs, args.query)(spark, args.folder)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "ingest":
        store = SnapshotStore(spark, args.store, args.buckets)
        allowed = _allowed(args.groups)
        seed = _seed(spark, store, args.folder) if args.mode == "incremental" else None
        log = tables.read_fetch_log(spark, args.folder)
        number = ingest.ingest(spark, log, store, run_folder(spark, "ingest"), args.mode, seed, allowed)
        store.read_summary(number).show(truncate=False)
    elif args.command == "ingest-live":
        store = SnapshotStore(spark, args.store, args.buckets)
        empty = (spark.createDataFrame([], schemas.ENTITIES), spark.createDataFrame([], schemas.ATTRIBUTES))
        done = live.ingest_live(
            spark.createDataFrame([(url,) for url in args.urls], "url string"),
            store,
            run_folder(spark, "ingest-live"),
            args.mode,
            empty if store.latest() is None else None,
            http_api(partitions=args.partitions, concurrency=args.concurrency),
            _allowed(args.groups),
        )
        done.loads.show(truncate=False)
        store.read_summary(done.snapshot).show(truncate=False)
    elif args.command == "sync-feed":
        store = SnapshotStore(spark, args.store, args.buckets)
        latest = sync.latest_records(tables.read_records(spark, args.folder))
        number = refresh.incremental_sync(
            spark, store, latest, seed=_seed(spark, store, args.folder), work=run_folder(spark, "sync-feed")
        )
        store.read_summary(number).show(truncate=False)
    elif args.command == "report":
        summary, results = report.run_report(spark, *SnapshotStore(spark, args.store).read())
        summary.show(truncate=False)
        if "top_dominant_groups" in results:
            for row in results["top_dominant_groups"].toLocalIterator():
                print(f"{row['tags']}\t{row['dominant_count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
