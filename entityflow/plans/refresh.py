"""Jobs that publish new entity and attribute tables from incoming records.

* :func:`incremental_sync` upserts the fed entities, gives each fed entity
  exactly the attributes of its latest record and leaves every other row
  alone (the default ingest mode).
* :func:`full_refresh` replaces both tables with the latest records.

Both land the reduced incoming records once, so the two table writes and
the load summary do not recompute them, and both publish through a
:class:`~entityflow.plans.snapshots.SnapshotStore`, which makes the two
tables visible together or not at all.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from entityflow.operators import sync
from entityflow.plans.snapshots import SnapshotStore

log = logging.getLogger(__name__)


class EmptyLoadError(RuntimeError):
    """A full refresh was given no records; the previous tables stay current."""


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``key`` and read it back as a catalog table.

    Later joins and aggregations on ``key`` use the buckets instead of
    shuffling this table; only the other side of a join is shuffled.
    """
    spark = df.sparkSession
    table = "entityflow_" + hashlib.sha1(path.encode()).hexdigest()[:20]
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)


def _log_summary(summary: DataFrame) -> None:
    row = summary.first()
    if row is not None:
        log.info(
            "load: %s records, %s attribute rows, %s attributes deleted, ids %s..%s",
            row["records"], row["attribute_rows"], row["deleted_attributes"], row["min_id"], row["max_id"],
        )


def incremental_sync(
    spark: SparkSession,
    store: SnapshotStore,
    latest: DataFrame,
    seed: tuple[DataFrame, DataFrame] | None = None,
    work: str | None = None,
    note: str = "incremental",
) -> int:
    """Sync ``latest`` (one record per id) into the store; returns the new snapshot.

    Before the first commit the store starts from ``seed`` (the tables of an
    earlier load) or from empty typed tables. If records have a ``seq``, the
    store remembers it for each id.
    """
    ordered = "seq" in latest.columns
    if work is not None:
        latest = land(latest.select("id", "name", "tags", "attrs", *["seq"] * ordered), f"{work}/incoming")
    from_store = store.latest() is not None and store.laid_out_like_this_store()
    entities, attributes = store.current(seed)
    summary = sync.load_summary(attributes, latest)
    kept_entities, new_entities = sync.entity_parts(entities, latest)
    kept_attributes, new_attributes = sync.attribute_parts(attributes, latest)
    # Rows kept from a bucketed snapshot stay in their buckets; only new rows move.
    number = store.publish(
        [(kept_entities, from_store), (new_entities, False)],
        [(kept_attributes, from_store), (new_attributes, False)],
        summary=summary,
        note=note,
        applied=latest.select("id", "seq") if ordered else None,
    )
    _log_summary(store.read_summary(number))
    return number


def full_refresh(spark: SparkSession, store: SnapshotStore, latest: DataFrame, work: str | None = None) -> int:
    """Replace both tables with ``latest``; refuses an empty load."""
    if work is not None:
        latest = land(latest.select("id", "name", "tags", "attrs"), f"{work}/incoming")
    if latest.isEmpty():
        raise EmptyLoadError("no incoming records; keeping the previous snapshot")
    empty_attributes = spark.createDataFrame([], "entity_id bigint, attr string, value bigint")
    summary = sync.load_summary(empty_attributes, latest)
    entities = latest.select("id", "name", "tags")
    attributes = sync.incoming_attributes(latest)
    number = store.publish(entities, attributes, summary=summary, note="full")
    _log_summary(store.read_summary(number))
    return number
