"""Predicting an entity's first tag from its six attribute values (Spark ML).

Features are the six expected attributes, one column each from a single
aggregate per entity (a missing or null attribute counts as 0). Entities are split into training and held-out
sets by a hash of the id, so the split is stable across runs and cluster
sizes. A random forest is trained with Spark ML's distributed tree learner
and every participating entity is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.functions.tags import first_tag
from entityflow.operators.sync import EXPECTED_ATTRIBUTES

# One id in this many goes to the held-out set.
HOLDOUT_BUCKETS = 5


@dataclass
class TagModel:
    model: PipelineModel
    scored: DataFrame
    features: Sequence[str]


def attribute_features(entities: DataFrame, attributes: DataFrame, names: Sequence[str] = EXPECTED_ATTRIBUTES) -> DataFrame:
    """``entity_id, tag, <one column per attribute>`` for entities with attribute rows."""
    values = [F.first(F.when(F.col("attr") == n, F.col("value")), ignorenulls=True).alias(_feature(n)) for n in names]
    wide = attributes.groupBy("entity_id").agg(*values)
    e = entities.select(F.col("id").alias("entity_id"), first_tag("tags").alias("tag"))
    features = [F.coalesce(_feature(n), F.lit(0)).cast("double").alias(_feature(n)) for n in names]
    return e.join(wide, "entity_id").select("entity_id", "tag", *features)


def _feature(name: str) -> str:
    return "f_" + name.replace("-", "_")


def in_holdout(id_col: str = "entity_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_BUCKETS)) == 0


def train_and_score(
    entities: DataFrame, attributes: DataFrame, num_trees: int = 20, max_depth: int = 6, seed: int = 7
) -> TagModel:
    """Fit on the training ids, score all participating entities."""
    # The indexer, every level of the forest and the scoring read these rows.
    data = attribute_features(entities, attributes).withColumn("holdout", in_holdout()).checkpoint()
    features = [_feature(n) for n in EXPECTED_ATTRIBUTES]
    train = data.where(~F.col("holdout") & F.col("tag").isNotNull())
    indexer = StringIndexer(inputCol="tag", outputCol="label", handleInvalid="keep").fit(train)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    back = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels)
    model = Pipeline(stages=[indexer, assembler, forest, back]).fit(train)
    scored = model.transform(data.fillna({"tag": ""})).select(
        "entity_id",
        F.when(F.col("tag") != "", F.col("tag")).alias("tag"),
        "predicted_tag",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        F.when(F.col("holdout"), "holdout").otherwise("train").alias("split"),
    )
    return TagModel(model, scored, features)


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """One row: held-out entities with a tag, how many were predicted right, and the share."""
    held = scored.where((F.col("split") == "holdout") & F.col("tag").isNotNull())
    return held.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("tag") == F.col("predicted_tag")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("entities"))
