"""Publishing the entity and attribute tables together as numbered snapshots.

Parquet files cannot be updated in place, and overwriting a folder that the
same job reads destroys it. So every sync writes both new tables into a new
snapshot folder and only then appends one row to a commit log::

    <root>/snapshots/<n>/entities/     Parquet
    <root>/snapshots/<n>/attributes/   Parquet
    <root>/snapshots/<n>/summary/      Parquet, optional load summary
    <root>/commits/                    Parquet, one row per published snapshot

Both tables are bucketed by entity id (see :class:`SnapshotStore`), so jobs
that read a published snapshot aggregate attributes per entity and join them
to entities without shuffling either table.

Readers take the largest committed snapshot number, so they see both tables
of one snapshot or neither. A job that fails before its commit row leaves
the previous snapshot current; its partial folder is never read. One writer
at a time is assumed.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityflow import schemas
from entityflow.session import path_missing

log = logging.getLogger(__name__)

COMMITS = T.StructType(
    [
        T.StructField("snapshot", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("buckets", T.LongType()),
    ]
)


class CommitLog:
    """An append-only Parquet log of committed version numbers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> int | None:
        """The newest committed number, or None before the first commit."""
        try:
            commits = self.spark.read.schema(COMMITS).parquet(self.path)
            row = commits.agg(F.max("snapshot").alias("m")).first()
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return None
        return None if row is None else row["m"]

    def committed(self, number: int) -> bool:
        latest = self.latest()
        return latest is not None and latest >= number

    def noted(self, note: str) -> bool:
        """Whether a version with this note is committed."""
        return self.latest() is not None and not self.spark.read.schema(COMMITS).parquet(self.path).where(F.col("note") == note).isEmpty()

    def commit(self, number: int, note: str = "", buckets: int | None = None) -> None:
        row = self.spark.createDataFrame([(number, note, buckets)], "snapshot bigint, note string, buckets bigint")
        row = row.select("snapshot", F.current_timestamp().alias("committed_at"), "note", "buckets")
        row.coalesce(1).write.mode("append").parquet(self.path)

    def buckets_of(self, number: int) -> int | None:
        """The bucket count a committed version was written with (None: not bucketed)."""
        commits = self.spark.read.schema(COMMITS).parquet(self.path)
        row = commits.where(F.col("snapshot") == number).orderBy(F.desc("committed_at")).first()
        return None if row is None or row["buckets"] is None else int(row["buckets"])


APPLIED = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("seq", T.LongType()), T.StructField("snapshot", T.LongType())]
)


class SnapshotStore:
    """Entity and attribute tables published atomically under ``root``.

    Both tables are written bucketed and sorted by the entity id and read back
    through the session catalog with that bucket spec, so the per-entity
    aggregate and the entity join of later reads need no shuffle. ``buckets``
    defaults to the session's shuffle partitions, which a cluster sizes to its
    data; with ``buckets=0`` the tables are plain Parquet folders.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if buckets is None else buckets
        self.commits = CommitLog(spark, f"{self.root}/commits")
        self._prefix = "entityflow_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]

    def _folder(self, snapshot: int) -> str:
        return f"{self.root}/snapshots/{snapshot}"

    def _table(self, snapshot: int, part: str) -> str:
        return f"{self._prefix}_{snapshot}_{part}"

    def _write(self, parts: Sequence[tuple[DataFrame, bool]], path: str, key: str, table: str) -> None:
        """Write the parts of one table; a part flagged as bucketed is already laid
        out by this store's buckets and is written without a shuffle."""
        for n, (df, bucketed) in enumerate(parts):
            mode = "overwrite" if n == 0 else "append"
            if not self.buckets:
                df.write.mode(mode).parquet(path)
                continue
            laid_out = df if bucketed else df.repartition(self.buckets, key)
            (
                laid_out.write.mode(mode)
                .bucketBy(self.buckets, key)
                .sortBy(key)
                .option("path", path)
                .saveAsTable(table)
            )

    def _read(self, path: str, schema: T.StructType, key: str, table: str, buckets: int | None) -> DataFrame:
        """Read one table with the bucket count it was written with."""
        if not buckets:
            return self.spark.read.schema(schema).parquet(path)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(table)

    def laid_out_like_this_store(self, snapshot: int | None = None) -> bool:
        """True when ``snapshot`` (default: newest) is bucketed the way this store writes."""
        snapshot = self.latest() if snapshot is None else snapshot
        return bool(self.buckets) and snapshot is not None and self.commits.buckets_of(snapshot) == self.buckets

    def latest(self) -> int | None:
        """The newest committed snapshot number, or None before the first commit."""
        return self.commits.latest()

    def read(self, snapshot: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Both tables of ``snapshot`` (default: the newest committed one)."""
        snapshot = self.latest() if snapshot is None else snapshot
        if snapshot is None:
            raise LookupError(f"no committed snapshot under {self.root}")
        folder = self._folder(snapshot)
        buckets = self.commits.buckets_of(snapshot)
        entities = self._read(f"{folder}/entities", schemas.ENTITIES, "id", self._table(snapshot, "entities"), buckets)
        attributes = self._read(
            f"{folder}/attributes", schemas.ATTRIBUTES, "entity_id", self._table(snapshot, "attributes"), buckets
        )
        return entities, attributes

    def current(self, seed: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
        """The newest tables; before the first commit, ``seed`` or empty typed tables."""
        if self.latest() is not None:
            return self.read()
        if seed is not None:
            return seed
        self.ensure()
        return self.read()

    def ensure(self) -> int:
        """Create both tables empty and typed when nothing is committed yet."""
        snapshot = self.latest()
        if snapshot is not None:
            return snapshot
        empty_e = self.spark.createDataFrame([], schemas.ENTITIES)
        empty_a = self.spark.createDataFrame([], schemas.ATTRIBUTES)
        return self.publish(empty_e, empty_a, note="empty")

    def read_summary(self, snapshot: int | None = None) -> DataFrame:
        snapshot = self.latest() if snapshot is None else snapshot
        return self.spark.read.parquet(f"{self._folder(snapshot)}/summary")

    def publish(
        self,
        entities: DataFrame | Sequence[tuple[DataFrame, bool]],
        attributes: DataFrame | Sequence[tuple[DataFrame, bool]],
        summary: DataFrame | None = None,
        note: str = "",
        snapshot: int | None = None,
        applied: DataFrame | None = None,
    ) -> int:
        """Write both tables as the next snapshot, then commit it; returns its number.

        Each table is a DataFrame or a list of ``(part, bucketed)`` pairs, where
        ``bucketed`` says the part comes straight from a bucketed read of this
        store (rows kept from the previous snapshot) and needs no shuffle.
        ``applied`` (``id``, ``seq``) records which record of each id went in, for
        :meth:`applied_sequences`.
        """
        if isinstance(entities, DataFrame):
            entities = [(entities, False)]
        if isinstance(attributes, DataFrame):
            attributes = [(attributes, False)]
        if snapshot is None:
            previous = self.latest()
            snapshot = 0 if previous is None else previous + 1
        folder = self._folder(snapshot)
        self._write(
            [(df.select("id", "name", "tags"), b) for df, b in entities],
            f"{folder}/entities",
            "id",
            self._table(snapshot, "entities"),
        )
        self._write(
            [(df.select("entity_id", "attr", "value"), b) for df, b in attributes],
            f"{folder}/attributes",
            "entity_id",
            self._table(snapshot, "attributes"),
        )
        if summary is not None:
            summary.write.mode("overwrite").parquet(f"{folder}/summary")
        if applied is not None:
            (
                applied.select("id", "seq", F.lit(snapshot).cast("bigint").alias("snapshot"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot")
                .parquet(f"{self.root}/applied")
            )
        self.commits.commit(snapshot, note, self.buckets or None)
        log.info("published snapshot %s under %s", snapshot, self.root)
        return snapshot

    def applied_sequences(self) -> DataFrame:
        """``id`` and the largest ``seq`` that any committed sync applied for it."""
        latest = self.latest()
        try:
            applied = self.spark.read.schema(APPLIED).parquet(f"{self.root}/applied")
        except AnalysisException as error:
            if not path_missing(error):
                raise
            applied = self.spark.createDataFrame([], APPLIED)
        return applied.where(F.col("snapshot") <= F.lit(latest)).groupBy("id").agg(F.max("seq").alias("seq"))

    def committed(self, snapshot: int) -> bool:
        return self.commits.committed(snapshot)
