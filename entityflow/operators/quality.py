"""Checks the stored tables do not enforce: keys, references, nulls, coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.operators.sync import EXPECTED_ATTRIBUTES


def orphan_attributes(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attribute rows whose entity id has no entity row."""
    return attributes.join(entities.select(F.col("id").alias("entity_id")), "entity_id", "left_anti")


def entities_without_attributes(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Entity rows with no attribute row at all (null-valued rows count as rows)."""
    return entities.join(attributes.select(F.col("entity_id").alias("id")), "id", "left_anti")


def missing_attributes(
    entities: DataFrame, attributes: DataFrame, expected: Sequence[str] = EXPECTED_ATTRIBUTES
) -> DataFrame:
    """``(entity_id, attr)`` for every expected attribute an entity has no row for.

    The expected names are a fixed literal list, expanded per entity with an
    ``explode`` rather than a join.
    """
    wanted = entities.select(
        F.col("id").alias("entity_id"), F.explode(F.array(*[F.lit(a) for a in expected])).alias("attr")
    )
    return wanted.join(attributes.select("entity_id", "attr"), ["entity_id", "attr"], "left_anti")


def key_grid(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every distinct entity id paired with every distinct attribute name.

    The result is a product by definition; Spark chooses how to form it from the sizes.
    """
    ids = entities.select(F.col("id").alias("entity_id")).distinct()
    names = attributes.select("attr").distinct()
    return ids.crossJoin(names)


def validate_stored_tables(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per check with the number of violating rows (0 when clean)."""
    per_id = entities.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("missing_name"),
        F.count_if(F.col("tags").isNull()).alias("null_tags"),
    )
    e = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_entity_id"),
        F.coalesce(F.sum("missing_name"), F.lit(0)).alias("missing_name"),
        F.coalesce(F.sum("null_tags"), F.lit(0)).alias("null_tags"),
    )
    per_key = attributes.groupBy("entity_id", "attr").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("null_value")
    )
    a = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_attribute_key"),
        F.coalesce(F.sum("null_value"), F.lit(0)).alias("null_value"),
    )
    o = orphan_attributes(entities, attributes).agg(F.count(F.lit(1)).alias("orphan_attribute"))

    def rows(df: DataFrame, checks: Sequence[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in checks])
        return df.select(F.explode(pairs).alias("r")).select("r.check", "r.violations")

    return (
        rows(e, ["duplicate_entity_id", "missing_name", "null_tags"])
        .unionByName(rows(a, ["duplicate_attribute_key", "null_value"]))
        .unionByName(rows(o, ["orphan_attribute"]))
    )
