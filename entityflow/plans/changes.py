"""Which dominance labels an incremental sync would change.

A scoped sync rewrites only the entity rows and attribute rows of fed ids,
so only fed ids can change label. Both sides are therefore computed over the
fed ids alone: the stored tables semi-joined to the fed ids before, the
latest records and their attribute maps after. This equals labelling both
whole tables and comparing, at a fraction of the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.operators import analytics, sync


def dominant_changes(entities: DataFrame, attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """``id, label_before, label_after`` where the label differs or exists on one side only."""
    fed = latest.select("id")
    before_e = entities.join(fed, "id", "left_semi")
    before_a = attributes.join(fed.select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
    before = analytics.label_dominant(before_e, before_a).select("entity_id", F.col("label").alias("label_before"))
    after_e = latest.select("id", "name", "tags")
    after_a = sync.incoming_attributes(latest)
    after = analytics.label_dominant(after_e, after_a).select(
        F.col("entity_id").alias("_id"), F.col("label").alias("label_after")
    )
    joined = before.join(after, before["entity_id"] == after["_id"], "full_outer")
    return joined.where(~F.col("label_before").eqNullSafe(F.col("label_after"))).select(
        F.coalesce("entity_id", "_id").alias("id"), "label_before", "label_after"
    )
