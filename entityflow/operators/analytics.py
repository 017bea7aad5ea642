"""Analytics over the entity table and the long attribute table.

Inputs are DataFrames with the columns of :data:`entityflow.schemas.ENTITIES`
(``id, name, tags``) and :data:`entityflow.schemas.ATTRIBUTES`
(``entity_id, attr, value``); entity ids are unique.

Plan shape, chosen for large inputs:

* Attributes are reduced to one narrow row per entity (partial + final hash
  aggregate) *before* the join with entities, so the join moves one row per
  entity instead of one per attribute.
* Per-tag work explodes ``array_distinct`` of an entity's tokens, which gives
  distinct ``(entity, tag)`` pairs without a shuffle, then counts with a
  partially aggregated ``groupBy`` that tolerates a hot tag.
* Ranks are computed on a pre-aggregated ``(group, total) -> count`` table and
  joined back, so no single task has to sort every member of a hot group.
* "Keep every row equal to the maximum" joins against a one-row aggregate that
  is broadcast; its size is fixed at one row.
* Where one intermediate feeds two branches of a plan, it is checkpointed to
  the shared checkpoint folder, so the attribute table is aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityflow.functions.tags import lateral_tag_tokens, normalise_tag, tag_pieces, tag_tokens
from entityflow.schemas import ATTR_MAP

# Attributes whose lead makes an entity dominant, and the two label texts.
FOCUS_ATTRIBUTES = ("hp", "defense")
DOMINANT_LABEL = "tanky"
OTHER_LABEL = "not_tanky"


# ---------------------------------------------------------------- per entity


def entity_stats(attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES) -> DataFrame:
    """One row per ``entity_id`` with ``total, attr_rows, top, focus_top``."""
    return attributes.groupBy("entity_id").agg(*entity_aggregates(focus))


def entity_aggregates(focus: Sequence[str] = FOCUS_ATTRIBUTES) -> list[Column]:
    """The aggregates ``total, attr_rows, top, focus_top`` over an entity's attribute rows.

    ``focus_top`` is the largest value of a focus attribute, where every other
    attribute row counts as 0; null values are ignored by both maxima.
    """
    focus_value = F.when(F.col("attr").isin(*focus), F.col("value")).otherwise(F.lit(0).cast("bigint"))
    return [
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("attr_rows"),
        F.max("value").alias("top"),
        F.max(focus_value).alias("focus_top"),
    ]


def map_is_dominant(attrs: Column, focus: Sequence[str] = FOCUS_ATTRIBUTES) -> Column:
    """The dominance flag of an attribute map: as in :func:`participants`, and false for an empty map."""
    focus_values = F.transform(
        F.map_entries(attrs), lambda e: F.when(e["key"].isin(*focus), e["value"]).otherwise(F.lit(0).cast("bigint"))
    )
    return F.coalesce(F.array_max(focus_values) == F.array_max(F.map_values(attrs)), F.lit(False))


def participants(
    entities: DataFrame, attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES
) -> DataFrame:
    """Entities with at least one attribute row, joined to their statistics.

    Columns: ``entity_id, name, tags, total, attr_rows, top, focus_top,
    is_dominant``. Orphan attribute rows and entities without rows drop out.
    """
    stats = entity_stats(attributes, focus)
    joined = entities.join(stats, entities["id"] == stats["entity_id"], "inner")
    return joined.select(
        stats["entity_id"],
        entities["name"],
        entities["tags"],
        "total",
        "attr_rows",
        "top",
        "focus_top",
        F.coalesce(F.col("focus_top") == F.col("top"), F.lit(False)).alias("is_dominant"),
    )


def entity_totals(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attribute total and attribute row count of every participating entity."""
    return participants(entities, attributes).select("entity_id", "name", "tags", "total", "attr_rows")


def entity_top_values(
    entities: DataFrame, attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES
) -> DataFrame:
    """Top value, top focus value and the dominance flag of every participating entity."""
    return participants(entities, attributes, focus).select("entity_id", "top", "focus_top", "is_dominant")


def label_column(is_dominant: Column, labels: tuple[str, str] = (DOMINANT_LABEL, OTHER_LABEL)) -> Column:
    return F.when(is_dominant, F.lit(labels[0])).otherwise(F.lit(labels[1]))


def label_dominant(
    entities: DataFrame,
    attributes: DataFrame,
    focus: Sequence[str] = FOCUS_ATTRIBUTES,
    labels: tuple[str, str] = (DOMINANT_LABEL, OTHER_LABEL),
) -> DataFrame:
    """Label each participating entity dominant when a focus attribute holds its top value."""
    return label_dominant_of(participants(entities, attributes, focus), labels)


def label_dominant_of(p: DataFrame, labels: tuple[str, str] = (DOMINANT_LABEL, OTHER_LABEL)) -> DataFrame:
    """:func:`label_dominant` over a :func:`participants` table."""
    return p.select("entity_id", "name", "tags", label_column(F.col("is_dominant"), labels).alias("label"))


# ---------------------------------------------------------------- helpers


def keep_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its maximum, ties kept; no rows if all are null.

    The maximum is a one-row aggregate, so broadcasting it is always safe.
    ``df`` is checkpointed first: both the maximum and the filter read it, and
    without the checkpoint each would recompute it from the base tables.
    """
    df = df.checkpoint()
    best = df.agg(F.max(column).alias(column))
    return df.join(F.broadcast(best), on=column, how="left_semi")


def distinct_tag_pairs(df: DataFrame, id_col: str, tags_col: str = "tags", keep: Sequence[str] = ()) -> DataFrame:
    """``(id, tag)`` once per distinct normalised token of each row; ids must be unique."""
    return df.select(id_col, *keep, F.explode(F.array_distinct(tag_tokens(tags_col))).alias("tag"))


def rank_desc(rows: DataFrame, group_col: str, score_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same group with a strictly larger score.

    Nulls rank after every non-null score; a null group is a group. The window
    runs over the pre-aggregated ``(group, score)`` counts, not over the rows,
    which keeps a hot group from landing whole in one task; the join back is a
    plain equi-join that adaptive execution can split when one key is skewed.
    ``rows`` is checkpointed because both the counts and the join read it.
    """
    rows = rows.checkpoint()
    counts = rows.groupBy(group_col, score_col).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(group_col)
        .orderBy(F.col(score_col).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select(
        F.col(group_col).alias("_g"),
        F.col(score_col).alias("_s"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("bigint").alias(rank_col),
    )
    cond = rows[group_col].eqNullSafe(ranks["_g"]) & rows[score_col].eqNullSafe(ranks["_s"])
    return rows.join(ranks, cond, "inner").drop("_g", "_s")


# ---------------------------------------------------------------- tag counts


def count_by_tags(entities: DataFrame) -> DataFrame:
    """Entities per exact tags string (null and '' are groups), largest first."""
    counts = entities.groupBy("tags").agg(F.count(F.lit(1)).alias("entity_count"))
    return counts.orderBy(F.desc("entity_count"), F.asc_nulls_first("tags"))


def count_by_tag(entities: DataFrame) -> DataFrame:
    """Distinct entities per normalised single tag, largest first."""
    pairs = distinct_tag_pairs(entities, "id")
    counts = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("entity_count"))
    return counts.orderBy(F.desc("entity_count"), "tag")


def count_by_tag_lateral(entities: DataFrame) -> DataFrame:
    """As :func:`count_by_tag`, but pieces are tested for '' before trimming."""
    pairs = entities.select("id", F.explode(F.array_distinct(lateral_tag_tokens("tags"))).alias("tag"))
    counts = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("entity_count"))
    return counts.orderBy(F.desc("entity_count"), "tag")


def approx_count_by_tag(entities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct entities per tag from a HyperLogLog++ sketch; one shuffle of sketches."""
    tokens = entities.select("id", F.explode(tag_tokens("tags")).alias("tag"))
    counts = tokens.groupBy("tag").agg(F.approx_count_distinct("id", rsd).alias("entity_count"))
    return counts.orderBy(F.desc("entity_count"), "tag")


def top_tag_combinations(entities: DataFrame) -> DataFrame:
    """Exact tags strings shared by the most entities, ties kept."""
    counts = entities.groupBy("tags").agg(F.count(F.lit(1)).alias("entity_count"))
    return keep_max(counts, "entity_count").select("tags", "entity_count")


def split_tags(entities: DataFrame) -> DataFrame:
    """One row per kept token with its 0-based position among all pieces."""
    pieces = entities.select("id", F.posexplode(tag_pieces("tags")).alias("position", "piece"))
    return pieces.select("id", F.col("position").cast("int"), normalise_tag(F.col("piece")).alias("tag")).where(
        F.col("tag") != ""
    )


def tag_pair_counts(entities: DataFrame) -> DataFrame:
    """Entities that carry both tags of a pair: ``tag_a, tag_b, entity_count``, ``tag_a`` first by code points.

    An entity's sorted distinct tokens give its pairs within the row, so there is
    no self-join, and common pairs are counted in each task before the shuffle.
    """
    tokens = entities.select(F.array_sort(F.array_distinct(tag_tokens("tags"))).alias("tokens")).where(F.size("tokens") > 1)

    def with_later_ones(a: Column, i: Column) -> Column:
        later = F.slice("tokens", i + 2, F.size("tokens"))
        return F.transform(later, lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))

    pairs = F.transform("tokens", with_later_ones)
    counts = tokens.select(F.explode(F.flatten(pairs)).alias("p")).groupBy("p.tag_a", "p.tag_b")
    return counts.agg(F.count(F.lit(1)).alias("entity_count"))


# ---------------------------------------------------------------- crawled groups


def group_strength(groups: DataFrame, records: DataFrame, latest: DataFrame) -> DataFrame:
    """Crawled groups compared by their entities: ``name, entities, mean_total, best_total, dominant_count``.

    ``groups`` are the listed groups, ``records`` what the crawl reached through
    them, and ``latest`` one record per id, which counts under every name that
    leads to the id. Entities without attributes have no total. A name without
    entities keeps its row; null is a name like others.
    """
    listed = groups.where(F.col("group_url").isNotNull()).select("name", "group_url").distinct()
    members = records.select("group_url", "id").distinct().join(listed, "group_url").select("name", "id").distinct()
    total = F.aggregate(F.map_values("attrs"), F.lit(0).cast("bigint"), lambda x, y: x + y)
    measured = latest.select("id", F.when(F.size("attrs") > 0, total).alias("total"), map_is_dominant(F.col("attrs")).alias("dominant"))
    found = members.join(measured, "id").groupBy(F.col("name").alias("_name")).agg(
        F.count(F.lit(1)).alias("entities"),
        F.avg("total").alias("mean_total"),
        F.max("total").alias("best_total"),
        F.count_if("dominant").alias("dominant_count"),
    )
    names = groups.select("name").distinct()
    zero = F.lit(0).cast("bigint")
    return names.join(found, F.col("name").eqNullSafe(F.col("_name")), "left").select(
        "name", F.coalesce("entities", zero).alias("entities"), "mean_total", "best_total", F.coalesce("dominant_count", zero).alias("dominant_count")
    )


# ---------------------------------------------------------------- sheet

# Attributes with a column of their own in the entity sheet.
SHEET_ATTRIBUTES = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")


def entity_sheet(
    entities: DataFrame,
    attributes: DataFrame,
    names: Sequence[str] = SHEET_ATTRIBUTES,
    focus: Sequence[str] = FOCUS_ATTRIBUTES,
    labels: tuple[str, str] = (DOMINANT_LABEL, OTHER_LABEL),
) -> DataFrame:
    """One wide row per entity: its tags as a list, a column per name, the other attributes, total and label.

    A name's hyphens become underscores in its column. Entities without attribute
    rows have nulls and an empty map. The attribute table is reduced to one row
    per entity in a single aggregate, before the join.
    """
    column = {name: name.replace("-", "_") for name in names}
    other = F.when(~F.col("attr").isin(*names), F.struct("attr", "value"))
    wide = attributes.groupBy(F.col("entity_id").alias("id")).agg(
        *(F.max(F.when(F.col("attr") == name, F.col("value"))).alias(column[name]) for name in names),
        F.map_from_entries(F.collect_set(other)).alias("other_attrs"),
        *entity_aggregates(focus),
    )
    dominant = F.coalesce(F.col("focus_top") == F.col("top"), F.lit(False))
    tag_list = F.coalesce(tag_tokens("tags"), F.array().cast("array<string>"))
    return entities.join(wide, "id", "left").select(
        "id",
        "name",
        "tags",
        tag_list.alias("tag_list"),
        *column.values(),
        F.coalesce("other_attrs", F.create_map().cast(ATTR_MAP)).alias("other_attrs"),
        "total",
        F.when(F.col("attr_rows").isNotNull(), label_column(dominant, labels)).alias("label"),
    )


def complete_entities(entities: DataFrame, attributes: DataFrame, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Entities with a value for each of the attribute ``names``: their own columns, and the values as ``columns``."""
    known = attributes.where(F.col("attr").isin(*names) & F.col("value").isNotNull())
    values = [F.max(F.when(F.col("attr") == name, F.col("value"))).alias(c) for name, c in zip(names, columns, strict=True)]
    complete = known.groupBy(F.col("entity_id").alias("id")).agg(*values).dropna()
    # Ids are many times larger in memory than in their files, whose size would have Spark send them all to every task.
    return entities.join(complete.hint("merge"), "id")


# ---------------------------------------------------------------- ranks


def rank_by_tags(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rank entities by attribute total within each exact tags string."""
    return rank_by_tags_of(participants(entities, attributes))


def rank_by_tags_of(p: DataFrame) -> DataFrame:
    """:func:`rank_by_tags` over a :func:`participants` table."""
    ranked = rank_desc(p.select("entity_id", "name", "tags", "total"), "tags", "total", "rank_in_tags")
    return ranked.orderBy(F.asc_nulls_first("tags"), "rank_in_tags", "entity_id")


def rank_by_tag(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rank entities by total within each single tag; a repeated token competes twice."""
    return rank_by_tag_of(participants(entities, attributes))


def rank_by_tag_of(p: DataFrame) -> DataFrame:
    """:func:`rank_by_tag` over a :func:`participants` table."""
    rows = p.select("entity_id", "name", F.explode(tag_tokens("tags")).alias("tag"), "total")
    return rank_desc(rows, "tag", "total", "rank_in_tag").select("entity_id", "name", "tag", "total", "rank_in_tag")


def top_k_per_tag(entities: DataFrame, attributes: DataFrame, k: int = 3) -> DataFrame:
    """Rows of :func:`rank_by_tag` ranked at most ``k``, ties at the cut kept.

    The filter on the rank lets each task drop all but its own first ranks before the shuffle.
    """
    rows = participants(entities, attributes).select("entity_id", "name", F.explode(tag_tokens("tags")).alias("tag"), "total")
    by_total = Window.partitionBy("tag").orderBy(F.desc_nulls_last("total"))
    return rows.withColumn("rank_in_tag", F.rank().over(by_total)).where(F.col("rank_in_tag") <= k)


# ---------------------------------------------------------------- dominance


def top_dominant_groups(
    entities: DataFrame, attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES
) -> DataFrame:
    """Exact tags strings holding the most dominant entities, ties kept."""
    return top_dominant_groups_of(participants(entities, attributes, focus))


def top_dominant_groups_of(p: DataFrame) -> DataFrame:
    """:func:`top_dominant_groups` over a :func:`participants` table."""
    dominant = p.where("is_dominant")
    counts = dominant.groupBy("tags").agg(F.count(F.lit(1)).alias("dominant_count"))
    return keep_max(counts, "dominant_count").select("tags", "dominant_count")


def top_dominant_tags(
    entities: DataFrame, attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES
) -> DataFrame:
    """Single tags holding the most dominant entities, ties kept."""
    dominant = participants(entities, attributes, focus).where("is_dominant")
    counts = distinct_tag_pairs(dominant, "entity_id").groupBy("tag").agg(F.count(F.lit(1)).alias("dominant_count"))
    return keep_max(counts, "dominant_count").select("tag", "dominant_count")


def dominant_count_per_tag(
    entities: DataFrame, attributes: DataFrame, focus: Sequence[str] = FOCUS_ATTRIBUTES
) -> DataFrame:
    """Per single tag: participating entities and how many of them are dominant."""
    p = participants(entities, attributes, focus)
    pairs = distinct_tag_pairs(p, "entity_id", keep=["is_dominant"])
    return pairs.groupBy("tag").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.count_if("is_dominant").alias("dominant_count"),
    )


def approx_total_quantiles_per_tag(
    entities: DataFrame, attributes: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of entity totals within each tag.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    a hot tag is pre-aggregated map-side; relative rank error is ``1/accuracy``.
    """
    p = participants(entities, attributes).where(F.col("total").isNotNull())
    pairs = distinct_tag_pairs(p, "entity_id", keep=["total"])
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    out = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("tag", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def attribute_profile_per_tag(
    entities: DataFrame, attributes: DataFrame, names: Sequence[str] = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
) -> DataFrame:
    """Per single tag and attribute: entities with a value, and the mean, min and max value.

    Attribute rows are joined to distinct ``(entity, tag)`` pairs on the
    entity id, then aggregated with a partial aggregate, so a hot tag is
    combined before the shuffle.
    """
    pairs = distinct_tag_pairs(entities, "id").withColumnRenamed("id", "entity_id")
    values = attributes.where(F.col("attr").isin(*names) & F.col("value").isNotNull())
    joined = values.join(pairs, "entity_id", "inner")
    return joined.groupBy("tag", "attr").agg(
        F.count(F.lit(1)).alias("entities"),
        F.round(F.avg("value"), 6).alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def count_by_tag_set(entities: DataFrame) -> DataFrame:
    """Entities per normalised tag set: tokens de-duplicated, sorted and joined by '/'.

    ``a/b``, ``B/a`` and ``a/ b/a`` fall into one group ``a/b``; an entity
    without tokens (null, '' or only empty pieces) counts under ''.
    """
    tag_set = F.array_join(F.array_sort(F.array_distinct(tag_tokens("tags"))), "/")
    counts = entities.groupBy(F.coalesce(tag_set, F.lit("")).alias("tag_set")).agg(
        F.count(F.lit(1)).alias("entity_count")
    )
    return counts.orderBy(F.desc("entity_count"), "tag_set")
