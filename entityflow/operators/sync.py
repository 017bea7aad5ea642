"""Keeping the entity and attribute tables current from incoming records.

Incoming records have the columns ``id, name, tags, attrs`` (a map from
attribute name to value) and an ordering column; for every id only the
latest whole record counts. All steps are DataFrame-to-DataFrame functions:

* upserts are ``old LEFT ANTI JOIN new`` followed by ``UNION`` with the new
  rows, i.e. "insert or replace" by key;
* the scoped sync removes a fed entity's attributes that its latest record no
  longer carries, and never touches entities that were not fed;
* every step joins on the entity id only, so both sides are hash partitioned
  once on ``id`` and later joins on the same key reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow import schemas

# The attributes every entity is expected to carry.
EXPECTED_ATTRIBUTES = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")


def empty_attr_map():
    return F.create_map().cast(schemas.ATTR_MAP)


# ---------------------------------------------------------------- incoming records


def latest_records(records: DataFrame, order: Sequence[str] = ("seq",), key: str = "id") -> DataFrame:
    """The latest whole record of every ``key``, latest by the ``order`` columns.

    ``max_by`` is a partial aggregate: each task keeps one candidate per id
    before the shuffle, so an id that arrives millions of times costs one row
    per task in the exchange.
    """
    columns = records.columns
    ordering = F.struct(*order) if len(order) > 1 else F.col(order[0])
    best = records.groupBy(key).agg(F.max_by(F.struct(*columns), ordering).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def incoming_attributes(latest: DataFrame) -> DataFrame:
    """Long rows ``entity_id, attr, value`` of the latest records' maps."""
    return latest.select(F.col("id").alias("entity_id"), F.explode("attrs").alias("attr", "value"))


def unpivot_attributes(records: DataFrame) -> DataFrame:
    """One row per map entry of every record: ``seq, id, attr, value``."""
    return records.select("seq", "id", F.explode("attrs").alias("attr", "value"))


# ---------------------------------------------------------------- upserts and deletes


def entity_parts(entities: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The upserted entity table as two parts: stored rows kept, and the new rows."""
    new = latest.select("id", "name", "tags")
    return entities.join(new.select("id"), "id", "left_anti"), new


def upsert_entities(entities: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace whole entity rows by id; stored ids absent from ``latest`` stay."""
    kept, new = entity_parts(entities, latest)
    return kept.unionByName(new)


def upsert_attributes(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Insert or replace attribute values by ``(entity_id, attr)``; nothing is deleted."""
    new = incoming_attributes(latest)
    kept = attributes.join(new.select("entity_id", "attr"), ["entity_id", "attr"], "left_anti")
    return kept.unionByName(new)


def stale_attributes(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored keys of fed entities that the entity's latest map no longer carries."""
    fed = latest.select(F.col("id").alias("entity_id"), "attrs")
    joined = attributes.join(fed, "entity_id", "inner")
    return joined.where(~F.map_contains_key("attrs", F.col("attr"))).select("entity_id", "attr")


def delete_stale_attributes(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored attribute rows minus the stale keys, in one left join on the id."""
    fed = latest.select(F.col("id").alias("entity_id"), "attrs")
    joined = attributes.join(fed, "entity_id", "left")
    keep = F.col("attrs").isNull() | F.map_contains_key("attrs", F.col("attr"))
    return joined.where(keep).select("entity_id", "attr", "value")


def sync_attributes(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Fed entities get exactly their latest attributes; all other rows stay.

    Equal to :func:`delete_stale_attributes` followed by :func:`upsert_attributes`,
    but needs a single anti join on the id.
    """
    kept, new = attribute_parts(attributes, latest)
    return kept.unionByName(new)


def attribute_parts(attributes: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The synced attribute table as two parts: rows of ids not fed, and the fed rows."""
    kept = attributes.join(latest.select(F.col("id").alias("entity_id")), "entity_id", "left_anti")
    return kept, incoming_attributes(latest)


# ---------------------------------------------------------------- reporting


def attribute_maps(attributes: DataFrame) -> DataFrame:
    """``entity_id, attrs``: each entity's rows as one map (null values kept)."""
    entries = F.collect_list(F.struct("attr", "value"))
    return attributes.groupBy("entity_id").agg(F.map_from_entries(entries).alias("attrs"))


def table_state(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per id present in either table: ``id, name, tags, in_entities, attrs``."""
    e = entities.select("id", "name", "tags", F.lit(True).alias("_present"))
    a = attribute_maps(attributes)
    joined = e.join(a, e["id"] == a["entity_id"], "full_outer")
    return joined.select(
        F.coalesce(e["id"], a["entity_id"]).alias("id"),
        "name",
        "tags",
        F.coalesce(F.col("_present"), F.lit(False)).alias("in_entities"),
        F.coalesce(F.col("attrs"), empty_attr_map()).alias("attrs"),
    )


def entity_changes(entities: DataFrame, attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify every fed id as ``added``, ``changed`` or ``unchanged``.

    Attribute sets are compared as sorted ``(attr, value)`` entry arrays; only
    the fed ids' stored rows are gathered.
    """
    fed_ids = latest.select(F.col("id").alias("entity_id"))
    stored_attrs = (
        attributes.join(fed_ids, "entity_id", "left_semi")
        .groupBy("entity_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("attr").alias("key"), "value"))).alias("_stored"))
    )
    stored = entities.select("id", F.col("name").alias("_name"), F.col("tags").alias("_tags"), F.lit(True).alias("_in"))
    j = latest.join(stored, "id", "left").join(stored_attrs, F.col("id") == F.col("entity_id"), "left")
    incoming = F.array_sort(F.map_entries("attrs"))
    stored_entries = F.coalesce(F.col("_stored"), F.map_entries(empty_attr_map()))
    same = (
        F.coalesce(F.col("name") == F.col("_name"), F.lit(False))
        & F.coalesce(F.col("tags") == F.col("_tags"), F.lit(False))
        & F.coalesce(incoming == stored_entries, F.lit(False))
    )
    change = F.when(F.col("_in").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return j.select("id", change.alias("change"))


def load_summary(attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """One row: records, attribute rows submitted, stale attributes deleted, id range."""
    fed = latest.select(
        F.lit(1).alias("rec"), "id", F.size("attrs").cast("bigint").alias("n"), F.lit(0).alias("stale")
    )
    stale = stale_attributes(attributes, latest).select(
        F.lit(0).alias("rec"), F.lit(None).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("stale")
    )
    both = fed.unionByName(stale)
    return both.agg(
        F.coalesce(F.sum("rec"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("attribute_rows"),
        F.coalesce(F.sum("stale"), F.lit(0)).cast("bigint").alias("deleted_attributes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
