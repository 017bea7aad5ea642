"""Filling gaps of the stored tables from landed responses, without touching a value that is there."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.operators import sync
from entityflow.plans.refresh import land
from entityflow.plans.snapshots import SnapshotStore


@dataclass
class Repair:
    """The published snapshot, and the gaps that it still has (``id, gap, attr``)."""

    snapshot: int
    open_gaps: DataFrame


def repaired_entities(entities: DataFrame, attributes: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entity table in two parts: stored rows with missing names and tags filled, and rows for ids that had attributes only."""
    known = sources.select("id", F.col("name").alias("_name"), F.col("tags").alias("_tags"))
    no_name = F.coalesce(F.col("name") == "", F.lit(True))
    stored = entities.join(known, "id", "left").select(
        "id",
        F.when(no_name, F.coalesce("_name", "name")).otherwise(F.col("name")).alias("name"),
        F.coalesce("tags", "_tags").alias("tags"),
    )
    orphans = sources.join(attributes.select(F.col("entity_id").alias("id")), "id", "left_semi")
    return stored, orphans.join(entities.select("id"), "id", "left_anti").select("id", "name", "tags")


def repaired_attributes(entities: DataFrame, attributes: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attribute table in two parts: stored rows with null values filled, and rows for the sources' other attributes."""
    known = sources.select(F.col("id").alias("entity_id"), "attrs")
    value = F.coalesce("value", F.try_element_at("attrs", F.col("attr")))
    stored = attributes.join(known, "entity_id", "left").select("entity_id", "attr", value.alias("value"))
    held = attributes.join(known.select("entity_id"), "entity_id", "left_semi").groupBy("entity_id").agg(F.collect_set("attr").alias("held"))
    ids = entities.select(F.col("id").alias("entity_id")).withColumn("_stored", F.lit(True))
    wanted = known.join(held, "entity_id", "left").join(ids, "entity_id", "left").where("_stored or held is not null")
    missing = F.map_filter("attrs", lambda attr, _: ~F.coalesce(F.array_contains("held", attr), F.lit(False)))
    return stored, wanted.select("entity_id", F.explode(missing).alias("attr", "value"))


def open_gaps(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """What the tables lack: ``id``, ``gap`` (``entity``, ``name``, ``tags`` or ``value``) and the ``attr`` without a value."""
    no_attr = F.lit(None).cast("string")
    gaps = F.array_compact(
        F.array(F.when(F.coalesce(F.col("name") == "", F.lit(True)), F.lit("name")), F.when(F.col("tags").isNull(), F.lit("tags")))
    )
    of_entities = entities.select("id", F.explode(gaps).alias("gap"), no_attr.alias("attr"))
    of_values = attributes.where("value is null").select(F.col("entity_id").alias("id"), F.lit("value").alias("gap"), "attr")
    ids = attributes.select(F.col("entity_id").alias("id")).distinct().join(entities.select("id"), "id", "left_anti")
    return of_entities.unionByName(of_values).unionByName(ids.select("id", F.lit("entity").alias("gap"), no_attr.alias("attr")))


def repair_tables(
    spark: SparkSession, store: SnapshotStore, records: DataFrame, work: str, seed: tuple[DataFrame, DataFrame] | None = None
) -> Repair:
    """Fill the gaps of the store's newest tables and publish both as one snapshot.

    ``records`` (``id, name, tags, attrs, fetched_at, fetch_id``) may hold several
    of one id; the newest is its source. It fills a null or empty name, null
    tags, null values, missing attributes, and the missing entity row of an id
    that has attributes. Values that are there stay, and no id is added that
    neither table has, so a second run changes nothing. Before the first
    snapshot the store starts from ``seed``. The gaps left open are written too.
    """
    from_store = store.latest() is not None and store.laid_out_like_this_store()
    entities, attributes = store.current(seed)
    stored_ids = entities.select("id").unionByName(attributes.select(F.col("entity_id").alias("id")))
    wanted = records.select("id", "name", "tags", "attrs", "fetched_at", "fetch_id").join(stored_ids, "id", "left_semi")
    sources = land(sync.latest_records(wanted, order=("fetched_at", "fetch_id")), f"{work}/sources")
    kept_entities, new_entities = repaired_entities(entities, attributes, sources)
    kept_attributes, new_attributes = repaired_attributes(entities, attributes, sources)
    snapshot = store.publish(
        [(kept_entities, from_store), (new_entities, False)], [(kept_attributes, from_store), (new_attributes, False)], note="repair"
    )
    return Repair(snapshot, land(open_gaps(*store.read(snapshot)), f"{work}/open_gaps"))
