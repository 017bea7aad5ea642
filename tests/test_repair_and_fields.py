"""Repair of the stored tables and the list of document fields, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from entityflow.operators.fields import document_fields
from entityflow.operators.sync import table_state
from entityflow.plans.refresh import land
from entityflow.plans.repair import repair_tables
from entityflow.plans.snapshots import SnapshotStore
from entityflow.schemas import ATTRIBUTES, ENTITIES
from entityflow.session import run_folder
from tests.test_crawl_documents import BASE, T0, log_frame

RECORDS = "id long, name string, tags string, attrs map<string,bigint>, fetched_at timestamp, fetch_id long"


def state(store):
    return {r["id"]: (r["name"], r["tags"], r["in_entities"], r["attrs"]) for r in table_state(*store.read()).collect()}


def test_only_gaps_are_filled(spark):
    entities = spark.createDataFrame([(1, "", None), (2, "kept", ""), (3, None, None), (5, "no source", None)], ENTITIES)
    attributes = spark.createDataFrame([(1, "hp", None), (2, "hp", 7), (4, "hp", 1), (5, "hp", None), (6, "hp", 2)], ATTRIBUTES)
    late = T0 + dt.timedelta(hours=1)
    records = spark.createDataFrame(
        [
            (1, "older", "old", {"hp": 1, "speed": 1}, T0, 9),
            (1, "one", "a/b", {"hp": 10}, late, 1),
            (1, "smaller fetch", "c", {"hp": 11}, late, 0),
            (2, "new name", "new", {"hp": 8, "speed": 3}, T0, 2),
            (3, "three", "", {"hp": 5}, T0, 3),
            (4, "four", "d", {"hp": 2, "speed": 4}, T0, 4),
            (99, "not stored", "", {"hp": 1}, T0, 5),
        ],
        RECORDS,
    )
    work = run_folder(spark, "test-repair")
    store = SnapshotStore(spark, f"{work}/tables")
    done = repair_tables(spark, store, records, f"{work}/1", seed=(entities, attributes))
    want = {
        1: ("one", "a/b", True, {"hp": 10}),
        2: ("kept", "", True, {"hp": 7, "speed": 3}),
        3: ("three", "", True, {"hp": 5}),
        4: ("four", "d", True, {"hp": 1, "speed": 4}),
        5: ("no source", None, True, {"hp": None}),
        6: (None, None, False, {"hp": 2}),
    }
    assert state(store) == want
    assert {tuple(r) for r in done.open_gaps.collect()} == {(5, "tags", None), (5, "value", "hp"), (6, "entity", None)}

    again = repair_tables(spark, store, records, f"{work}/2")
    assert again.snapshot == done.snapshot + 1 and state(store) == want


def test_fields_of_documents(spark):
    url = f"{BASE}/entity/1/"
    log = log_frame(spark, [
        (url, "detail", 200, '{"id": 1, "stats": [{"v": 1}, {"v": "x"}, 2], "a.b": {"c": null}}', 0, 1),
        (url, "detail", 200, ' {"stats":[{"v":3},{"v":""},4], "a.b":{"c":null},\n"id":2.5}', 5, 2),
        (url, "detail", 200, '{"id": "later", "id": true}', 9, 3),
        (url, "detail", 200, '{"id": ' + "9" * 60 + "}", 7, 4),
        (url, "member", 201, '{"id": [], "": {"x": "y"}}', 3, 5),
        (url, "detail", 404, '{"lost": 1}'), (url, "detail", 200, "[1]"), (url, "detail", 200, "{cut"), (url, "detail", None, None), (url, "detail", 200, "{}"),
    ])
    work = run_folder(spark, "test-fields")
    # Every row is there twice, as a landed copy.
    rows = document_fields(log.unionByName(log), lambda df, name: land(df, f"{work}/{name}")).collect()
    minutes = lambda at: int((at.astimezone(dt.timezone.utc).replace(tzinfo=None) - T0).total_seconds() // 60)
    got = {(r["stage"], r["path"], r["type"]): (r["documents"], minutes(r["first_seen"]), minutes(r["last_seen"])) for r in rows}
    twice = (2, 0, 5)
    assert got == {
        ("detail", "id", "number"): (3, 0, 7),
        ("detail", "id", "boolean"): (1, 9, 9),
        ("detail", "stats", "array"): twice,
        ("detail", "stats[]", "object"): twice,
        ("detail", "stats[]", "number"): twice,
        ("detail", "stats[].v", "number"): twice,
        ("detail", "stats[].v", "string"): twice,
        ("detail", "a.b", "object"): twice,
        ("detail", "a.b.c", "null"): twice,
        ("member", "id", "array"): (1, 3, 3),
        ("member", "", "object"): (1, 3, 3),
        ("member", ".x", "string"): (1, 3, 3),
    }
    assert len(rows) == len(got)
