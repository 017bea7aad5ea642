"""Held-out accuracy of the tag model, and the shape of the analytics plans."""

from __future__ import annotations

import random
import re

import pytest

from entityflow import jobs
from entityflow.operators import predict
from entityflow.sources import tables

ATTRS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")


def test_model_learns_a_planted_rule(spark):
    # Made-up entities whose first tag is the name of their largest attribute.
    rng = random.Random(3)
    entities, attributes = [], []
    for i in range(1, 1201):
        values = [rng.randint(10, 100) for _ in ATTRS]
        top = ATTRS[values.index(max(values))]
        entities.append((i, f"e{i}", f"{top.upper()} /other"))
        attributes += [(i, a, v) for a, v in zip(ATTRS, values)]
    e = spark.createDataFrame(entities, "id bigint, name string, tags string")
    a = spark.createDataFrame(attributes, "entity_id bigint, attr string, value bigint")
    model = predict.train_and_score(e, a)
    acc = predict.holdout_accuracy(model.scored).first()
    assert acc["entities"] > 150
    assert acc["accuracy"] > 0.6


def test_model_no_worse_than_majority_on_stored_tables(spark, data_root):
    path = f"{data_root}/sf0.01"
    scored = predict.train_and_score(tables.read_entities(spark, path), tables.read_attributes(spark, path)).scored
    acc = predict.holdout_accuracy(scored).first()
    held = scored.where("split = 'holdout' and tag is not null")
    majority = held.groupBy("tag").count().agg({"count": "max"}).first()[0] / acc["entities"]
    assert acc["accuracy"] >= majority - 0.05
    assert scored.count() == jobs.entity_totals(spark, path).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["count_by_tag", "rank_by_tags", "rank_by_tag", "label_dominant", "top_dominant_groups", "dominant_count_per_tag"],
)
def test_analytics_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Every window has a partition key; only one-row global aggregates gather into one partition.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert not any(re.search(r"\], \[\], \[", line) for line in windows)


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.count_by_tags(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tags:string>" in plan


def test_published_snapshot_joins_without_shuffle(spark, data_root):
    from entityflow.operators import analytics
    from entityflow.plans.snapshots import SnapshotStore
    from entityflow.session import run_folder

    path = f"{data_root}/sf0.001"
    store = SnapshotStore(spark, run_folder(spark, "test-buckets"), buckets=4)
    store.publish(tables.read_entities(spark, path), tables.read_attributes(spark, path))
    e, a = store.read()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = analytics.label_dominant(e, a)
        plan = _plan(df)
        assert "Exchange" not in plan and "Bucketed: true" in plan
        want = analytics.label_dominant(tables.read_entities(spark, path), tables.read_attributes(spark, path))
        assert sorted(df.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
