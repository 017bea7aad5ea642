"""Sync semantics, snapshot publishing and refusal rules on made-up tables."""

from __future__ import annotations

import pytest

from entityflow import schemas
from entityflow.operators import sync
from entityflow.plans import refresh
from entityflow.plans.snapshots import SnapshotStore
from entityflow.session import run_folder


def stored(spark):
    entities = spark.createDataFrame(
        [(1, "e1", "grass"), (2, "e2", "water"), (3, "e3", "rock")], schemas.ENTITIES
    )
    attributes = spark.createDataFrame(
        [(1, "hp", 10), (1, "speed", 20), (2, "hp", 30), (3, "hp", 40)], schemas.ATTRIBUTES
    )
    return entities, attributes


def incoming(spark):
    rows = [
        (1, None, 1, "e1", "grass", {"hp": 1}),                 # superseded by seq 3
        (2, None, 4, "e4", "ice", {"defense": 50}),
        (3, None, 1, "e1", "grass/poison", {"hp": 11, "attack": 5}),
        (4, None, 3, "e3", "rock", {}),
    ]
    return spark.createDataFrame(rows, schemas.RECORDS)


def state(df):
    return {r["id"]: (r["name"], r["tags"], r["in_entities"], r["attrs"]) for r in df.collect()}


def test_latest_record_wins_whole(spark):
    latest = {r["id"]: r["seq"] for r in sync.latest_records(incoming(spark)).collect()}
    assert latest == {1: 3, 3: 4, 4: 2}


def test_stale_keys_and_summary(spark):
    e, a = stored(spark)
    latest = sync.latest_records(incoming(spark))
    stale = sorted((r["entity_id"], r["attr"]) for r in sync.stale_attributes(a, latest).collect())
    assert stale == [(1, "speed"), (3, "hp")]
    s = sync.load_summary(a, latest).first().asDict()
    assert s == {"records": 3, "attribute_rows": 3, "deleted_attributes": 2, "min_id": 1, "max_id": 4}


def test_incremental_and_full_refresh(spark):
    e, a = stored(spark)
    latest = sync.latest_records(incoming(spark))
    inc = SnapshotStore(spark, run_folder(spark, "test-sync"))
    refresh.incremental_sync(spark, inc, latest, seed=(e, a))
    assert state(sync.table_state(*inc.read())) == {
        1: ("e1", "grass/poison", True, {"hp": 11, "attack": 5}),
        2: ("e2", "water", True, {"hp": 30}),
        3: ("e3", "rock", True, {}),
        4: ("e4", "ice", True, {"defense": 50}),
    }
    # A second run over the published tables changes nothing and deletes nothing.
    refresh.incremental_sync(spark, inc, latest)
    assert state(sync.table_state(*inc.read())) == state(sync.table_state(*inc.read(0)))
    assert inc.read_summary().first()["deleted_attributes"] == 0
    full = SnapshotStore(spark, run_folder(spark, "test-sync"))
    refresh.full_refresh(spark, full, latest)
    assert state(sync.table_state(*full.read())) == {
        1: ("e1", "grass/poison", True, {"hp": 11, "attack": 5}),
        3: ("e3", "rock", True, {}),
        4: ("e4", "ice", True, {"defense": 50}),
    }


def test_sync_equals_delete_then_upsert(spark):
    e, a = stored(spark)
    latest = sync.latest_records(incoming(spark))
    one = sorted(sync.sync_attributes(a, latest).collect())
    two = sorted(sync.upsert_attributes(sync.delete_stale_attributes(a, latest), latest).collect())
    assert one == two


def test_sync_into_empty_tables_equals_full_refresh(spark):
    latest = sync.latest_records(incoming(spark))
    inc = SnapshotStore(spark, run_folder(spark, "test-sync"))
    refresh.incremental_sync(spark, inc, latest)
    full = SnapshotStore(spark, run_folder(spark, "test-sync"))
    refresh.full_refresh(spark, full, latest)
    assert state(sync.table_state(*inc.read())) == state(sync.table_state(*full.read()))


def test_empty_full_refresh_is_refused_and_keeps_tables(spark):
    e, a = stored(spark)
    store = SnapshotStore(spark, run_folder(spark, "test-sync"))
    store.publish(e, a)
    empty = spark.createDataFrame([], schemas.RECORDS)
    with pytest.raises(refresh.EmptyLoadError):
        refresh.full_refresh(spark, store, sync.latest_records(empty))
    assert store.latest() == 0 and store.read()[0].count() == 3


def test_failed_write_publishes_nothing(spark):
    e, a = stored(spark)
    store = SnapshotStore(spark, run_folder(spark, "test-sync"))
    store.publish(e, a)
    # A division by zero under ANSI mode makes the attribute write fail mid-way.
    broken = a.selectExpr("entity_id", "attr", "value div (value - value) AS value")
    with pytest.raises(Exception):
        store.publish(e, broken)
    assert store.latest() == 0
    assert sorted(store.read()[1].collect()) == sorted(a.collect())


def test_ensure_creates_empty_typed_tables(spark):
    store = SnapshotStore(spark, run_folder(spark, "test-sync"))
    assert store.ensure() == 0
    e, a = store.read()
    assert e.schema == schemas.ENTITIES and a.count() == 0


def test_entity_changes(spark):
    e, a = stored(spark)
    rows = [
        (1, None, 1, "e1", "grass", {"hp": 10, "speed": 20}),   # unchanged
        (2, None, 2, "e2", "water", {"hp": 31}),                # value changed
        (3, None, 3, "e3", "Rock", {"hp": 40}),                 # tags changed
        (4, None, 9, "e9", "", {}),                             # added
    ]
    latest = sync.latest_records(spark.createDataFrame(rows, schemas.RECORDS))
    got = {r["id"]: r["change"] for r in sync.entity_changes(e, a, latest).collect()}
    assert got == {1: "unchanged", 2: "changed", 3: "changed", 9: "added"}


def test_report_counts_and_stops_at_a_failing_query(spark):
    from entityflow.plans import report

    e, a = stored(spark)
    summary, results = report.run_report(spark, e, a)
    got = {r["query"]: r["row_count"] for r in summary.collect()}
    assert got == {"count_by_tags": 3, "count_by_tag": 3, "rank_by_tags": 3, "rank_by_tag": 3,
                   "label_dominant": 3, "top_dominant_groups": 2}
    # Attribute values that are text make the per-entity sum fail: only the
    # two tag counts, which do not read attributes, are reported.
    bad = a.selectExpr("entity_id", "attr", "'x' AS value")
    summary, _ = report.run_report(spark, e, bad)
    assert [r["query"] for r in summary.collect()] == ["count_by_tags", "count_by_tag"]


def test_sync_job_starts_from_empty_tables_when_none_are_stored(spark, data_root):
    from entityflow import jobs
    from entityflow.sources import tables

    folder = run_folder(spark, "test-no-tables")
    tables.read_records(spark, f"{data_root}/sf0.001").write.parquet(f"{folder}/record_feed.parquet")
    synced = state(jobs.sync_feed_incremental(spark, folder))
    refreshed = state(jobs.full_refresh_from_feed(spark, folder))
    assert synced == refreshed and len(synced) > 0


def test_command_line_sync_then_report(spark, data_root, capsys):
    from entityflow.__main__ import main

    work = run_folder(spark, "test-cli")
    assert main(["sync-feed", f"{data_root}/sf0.001", "--store", f"{work}/store"]) == 0
    assert main(["report", "--store", f"{work}/store"]) == 0
    assert main(["run", "count_by_tags", f"{data_root}/sf0.001", "--out", f"{work}/out"]) == 0
    assert spark.read.parquet(f"{work}/out").count() > 0
    assert SnapshotStore(spark, f"{work}/store").latest() == 0


def test_snapshot_is_read_with_its_own_bucket_count(spark):
    e, a = stored(spark)
    root = run_folder(spark, "test-buckets")
    SnapshotStore(spark, root, buckets=4).publish(e, a)
    # A store configured differently must still read the earlier snapshot correctly
    # and must not treat it as laid out its own way.
    other = SnapshotStore(spark, root, buckets=8)
    assert not other.laid_out_like_this_store()
    assert sorted(other.read()[1].collect()) == sorted(a.collect())
    latest = sync.latest_records(incoming(spark))
    refresh.incremental_sync(spark, other, latest)
    assert other.laid_out_like_this_store()
    assert state(sync.table_state(*other.read())) == {
        1: ("e1", "grass/poison", True, {"hp": 11, "attack": 5}),
        2: ("e2", "water", True, {"hp": 30}),
        3: ("e3", "rock", True, {}),
        4: ("e4", "ice", True, {"defense": 50}),
    }
