"""Shared pieces of the streaming jobs: sources, runs and restart-safe sinks.

Progress lives in a checkpoint folder per query. Sinks written from
``foreachBatch`` are keyed by the micro-batch id and overwrite that key when
a batch is replayed after a restart, so a batch is applied exactly once
whether or not the previous run got to record it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from entityflow.session import path_missing


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``<folder>/<name>.parquet`` (a file or a folder of landed files) in arrival order.

    A stream can read a single file only through a pattern, so the name is given as one that matches nothing else.
    """
    reader = spark.readStream.schema(schema).option("basePath", folder).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_keyed_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch under ``batch_id=<n>`` of ``path``.

    A replayed batch replaces its own partition only (dynamic partition
    overwrite), so nothing is lost or counted twice across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        (
            out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything a :func:`batch_keyed_writer` wrote, or no rows before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], full)
