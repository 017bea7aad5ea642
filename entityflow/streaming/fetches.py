"""Streaming jobs over landed HTTP responses.

* :func:`dedup_fetches` lands each fetch exactly once.
* :func:`fetch_status_hourly` counts distinct fetches per hour, stage, status.
* :func:`crawl_stream` keeps the crawl's records current as responses land.

Event time and lateness: a fetch may land up to days after ``fetched_at``.
De-duplication keeps every first copy whatever its delay, checking earlier
copies in the sink by landing date. The hourly counts watermark on
``fetched_at`` with a 73-hour allowance, so late landings within it count
while the de-duplication state stays bounded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow import schemas
from entityflow.operators import crawl
from entityflow.plans import ingest
from entityflow.plans.snapshots import CommitLog
from entityflow.session import path_missing
from entityflow.sources.tables import FETCH_LOG
from entityflow.streaming.common import batch_keyed_writer, read_batches, run_available, stream_table

# How far behind the newest fetch time a landed row may be and still count: 73 hours, that moment included.
FETCH_LATENESS = "73 hours 1 second"


def dedup_fetches(
    spark: SparkSession, folder: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land one row per ``fetch_id`` into the Parquet table ``out``; returns that table.

    No watermark is involved, so a row is kept however late it lands. Copies
    of a fetch are identical rows, so they share ``landed_at``: each batch is
    de-duplicated within itself and then anti-joined only against the sink
    partitions of the landing dates it contains, which keeps the check
    proportional to the batch rather than to the whole table: rows are sorted
    by landing date within each file, so Parquet row-group statistics skip
    the other dates. The sink is partitioned by batch id; a replayed batch
    replaces its own partition and ignores it when checking for copies.
    """
    stream = stream_table(spark, folder, FETCH_LOG, schemas.FETCH_LOG, max_files_per_trigger)
    stored = T.StructType(
        list(schemas.FETCH_LOG.fields)
        + [T.StructField("landed_date", T.DateType()), T.StructField("batch_id", T.LongType())]
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["fetch_id"]).withColumn("landed_date", F.to_date("landed_at"))
        dates = [r["landed_date"] for r in rows.select("landed_date").distinct().collect()]
        try:
            earlier = (
                spark.read.schema(stored).parquet(out)
                .where(F.col("landed_date").isin(dates) & (F.col("batch_id") < batch_id))
                .select("fetch_id")
            )
            rows = rows.join(earlier, "fetch_id", "left_anti")
        except AnalysisException as error:
            if not path_missing(error):
                raise
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .sortWithinPartitions("landed_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    run_available(stream.writeStream.foreachBatch(apply), checkpoint)
    try:
        return spark.read.schema(stored).parquet(out).select(*schemas.FETCH_LOG.fieldNames())
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schemas.FETCH_LOG)


HOURLY = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetches", T.LongType()),
    ]
)


def utc_hour(ts: str) -> F.Column:
    """The UTC hour of an instant, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(ts)) / 3_600_000_000) * 3600)


def _hourly_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(utc_hour("fetched_at").alias("hour"), "stage", "status").agg(
        F.count(F.lit(1)).alias("fetches")
    )


def fetch_status_hourly(
    spark: SparkSession, folder: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct fetches per hour of fetch time, stage and status.

    Each micro-batch of first-seen fetches is pre-aggregated to one row per
    ``(hour, stage, status)`` and written under its batch id; the result sums
    those partial counts, so the stored data stays one small row per key
    and batch however many fetches arrive.
    """
    stream = stream_table(spark, folder, FETCH_LOG, schemas.FETCH_LOG, max_files_per_trigger)
    first_seen = stream.withWatermark("fetched_at", FETCH_LATENESS).dropDuplicatesWithinWatermark(["fetch_id"])
    run_available(first_seen.writeStream.foreachBatch(batch_keyed_writer(out, _hourly_counts)), checkpoint)
    parts = read_batches(spark, out, HOURLY)
    return parts.groupBy("hour", "stage", "status").agg(F.sum("fetches").cast("bigint").alias("fetches"))


def crawl_stream(
    spark: SparkSession, folder: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Crawl records kept current while responses land; returns the newest records.

    A streaming aggregation keeps the latest response of every url in its
    state store and emits only the urls a micro-batch changed. Each batch
    merges those into a new version of the current-responses table (parsing
    only the changed bodies), re-runs the crawl stages over it and commits
    the version. A replayed batch rewrites its own version; readers take the
    newest committed one.
    """
    versions = CommitLog(spark, f"{root}/commits")
    stream = stream_table(spark, folder, FETCH_LOG, schemas.FETCH_LOG, max_files_per_trigger)
    latest = stream.groupBy("url").agg(*crawl.response_aggregates())

    def apply(batch: DataFrame, batch_id: int) -> None:
        if versions.committed(batch_id):
            return
        changed = crawl.finish_responses(batch)
        previous = versions.latest()
        if previous is None:
            merged = changed
        else:
            base = spark.read.parquet(f"{root}/versions/{previous}/responses").drop("batch_id")
            merged = base.join(changed.select("url"), "url", "left_anti").unionByName(changed)
        work = f"{root}/versions/{batch_id}"
        responses = ingest.refresh.land_bucketed(merged, f"{work}/responses", "url", ingest.response_buckets(spark))
        ingest.crawl_responses(responses, work)
        versions.commit(batch_id)

    run_available(latest.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    newest = versions.latest()
    if newest is None:
        return spark.createDataFrame([], "group_url string, position int, member_url string, detail_url string, "
                                         "id bigint, name string, tags string, attrs map<string,bigint>")
    return spark.read.parquet(f"{root}/versions/{newest}/records").select(*crawl.RECORD_COLUMNS)
