"""Readers for the stored tables, the record feed and the landed fetch log.

Every reader takes the folder that holds ``<name>.parquet`` and applies the
explicit schema from :mod:`entityflow.schemas`, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from entityflow import schemas
from entityflow.session import path_missing

STORED_ENTITIES = "stored_entities"
STORED_STATS = "stored_stats"
RECORD_FEED = "record_feed"
FETCH_LOG = "fetch_log"
FETCH_ATTEMPTS = "fetch_attempts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The table, or an empty typed DataFrame when it does not exist yet."""
    try:
        return read_table(spark, folder, name, schema)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


def read_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The stored parent table: ``id, name, tags``."""
    return read_table(spark, folder, STORED_ENTITIES, schemas.ENTITIES)


def read_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored attribute table: ``entity_id, attr, value``."""
    return read_table(spark, folder, STORED_STATS, schemas.ATTRIBUTES)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The incoming record feed: ``seq, loaded_at, id, name, tags, attrs``."""
    return read_table(spark, folder, RECORD_FEED, schemas.RECORDS)


def read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Landed HTTP responses, one row per fetch (copies possible)."""
    return read_table(spark, folder, FETCH_LOG, schemas.FETCH_LOG)


def read_fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP requests sent for the fetches, one row per try."""
    return read_table(spark, folder, FETCH_ATTEMPTS, schemas.FETCH_ATTEMPTS)
