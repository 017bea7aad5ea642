"""Streaming jobs over landed files: many micro-batches equal one batch, restarts change nothing."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from entityflow import jobs
from entityflow.session import run_folder
from entityflow.sources import tables
from entityflow.streaming import fetches
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The sf0.01 feed and fetch log re-landed as several files, oldest first."""
    source = f"{data_root}/sf0.01"
    folder = run_folder(spark, "test-landed")
    # Land each table as four files written one after another, in arrival order.
    records = tables.read_records(spark, source).withColumn("_part", F.ntile(4).over(Window.orderBy("seq")))
    log = tables.read_fetch_log(spark, source).withColumn("_part", F.ntile(4).over(Window.orderBy("landed_at", "fetch_id")))
    for part in range(1, 5):
        records.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/record_feed.parquet")
        log.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/fetch_log.parquet")
        time.sleep(1.1)
    for name in ("stored_entities", "stored_stats"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_dedup_in_batches_and_restart(spark, landed):
    work = run_folder(spark, "test-stream-dedup")
    out = fetches.dedup_fetches(spark, landed, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    log = tables.read_fetch_log(spark, landed)
    assert out.count() == log.select("fetch_id").distinct().count()
    assert out.groupBy("fetch_id").count().where("count > 1").count() == 0
    again = fetches.dedup_fetches(spark, landed, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    assert again.count() == out.count()


def test_hourly_counts_in_batches(spark, landed):
    work = run_folder(spark, "test-stream-hourly")
    got = fetches.fetch_status_hourly(spark, landed, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    log = tables.read_fetch_log(spark, landed)
    want = log.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), "stage", "status").agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    assert spark_rows(got) == spark_rows(want)


def test_crawl_stream_in_batches(spark, landed):
    work = run_folder(spark, "test-stream-crawl")
    got = fetches.crawl_stream(spark, landed, f"{work}/crawl", f"{work}/ck", max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(jobs.crawl_records(spark, landed))
