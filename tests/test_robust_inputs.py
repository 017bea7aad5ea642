"""Bodies that only look like documents, neighbouring tables, and records that arrive in the wrong order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from entityflow import schemas
from entityflow.functions.documents import entity_name, parse_document
from entityflow.plans import refresh
from entityflow.session import run_folder
from entityflow.streaming.common import stream_table

# Made-up response bodies, some deliberately malformed.
BODIES = [
    ('{"a": 1}', True),
    (' \n{"a": {"b": [1, 2]}} \t', True),
    ("{}", True),
    ('{"a": 1} xyz', False),
    ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False),
    ('{"a": 1', False),
    ("[1, 2]", False),
    ('"text"', False),
    ("", False),
    (None, False),
]


def test_a_document_is_exactly_one_json_object(spark):
    rows = spark.createDataFrame(BODIES, "body string, expected boolean")
    got = rows.select("body", "expected", parse_document(F.col("body")).isNotNull().alias("found")).collect()
    assert [(r["body"], r["found"]) for r in got] == BODIES


@pytest.mark.parametrize(("body", "name"), [('{"name": "x"}', "x"), ('{"name": 123}', None), ('{"name": {}}', None), ("{}", None)])
def test_a_name_is_a_json_string(spark, body, name):
    row = spark.createDataFrame([(body,)], "body string").select(entity_name(parse_document(F.col("body"))).alias("name")).first()
    assert row["name"] == name


def _records(spark, rows):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(seq, at, i, name, "", {"hp": seq}) for seq, i, name in rows], schemas.RECORDS)


def _land(spark, folder, rows):
    _records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/record_feed.parquet")


def _state(store):
    entities, attributes = store.read()
    names = {r["id"]: r["name"] for r in entities.collect()}
    return {r["entity_id"]: (names[r["entity_id"]], r["value"]) for r in attributes.collect()}


def test_a_stream_reads_no_neighbouring_table(spark):
    work = run_folder(spark, "test_neighbours")
    _land(spark, work, [(1, 1, "mine")])
    _records(spark, [(2, 2, "foreign")]).write.parquet(f"{work}/record_feed.parquet_bak")
    query = (
        stream_table(spark, work, "record_feed", schemas.RECORDS)
        .writeStream.format("memory").queryName("neighbours").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert [r["name"] for r in spark.table("neighbours").collect()] == ["mine"]
