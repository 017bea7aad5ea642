"""Versions of records and the monthly report, against direct versions over the same rows.

Records and responses built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from entityflow import jobs
from entityflow.operators import analytics, history, sync
from entityflow.plans import ingest, refresh
from entityflow.session import run_folder
from entityflow.sources import tables
from tests.compare import spark_rows

RECORDS = "url string, fetch_id long, fetched_at timestamp, id long, name string, tags string, attrs map<string,bigint>"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def direct_versions(rows):
    """Each url's versions from one sorted pass."""
    out = []
    for url, own in itertools.groupby(sorted(set(rows), key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        runs = [list(run) for _, run in itertools.groupby(own, key=lambda r: r[3:])]
        for n, run in enumerate(runs):
            until = runs[n + 1][0][2] if n + 1 < len(runs) else None
            out.append((url, n + 1, *run[0][3:], run[0][2], until, len(run)))
    return out


def test_versions_match_a_sorted_pass(spark):
    draw = random.Random(5)
    rows = []
    for n in range(3000):
        url = "hot" if n % 3 else f"u{draw.randrange(40)}"
        record = (draw.choice([7, 7, 7, 8]), "n", draw.choice(["a", "a", "b"]), (("hp", draw.choice([1, 1, 1, 2])), ("speed", 3)))
        rows.append((url, n, T0 + dt.timedelta(minutes=draw.randrange(900)), *record))
    # One long run over several slices, copies of a response, and a url seen once.
    rows += [("steady", 5000 + n, T0 + dt.timedelta(minutes=n), 1, "s", "", ()) for n in range(800)]
    rows += rows[:50] + [("once", 9000, T0, 2, "o", "", (("hp", 0),))]
    draw.shuffle(rows)
    frame = spark.createDataFrame([(*r[:6], dict(r[6])) for r in rows], RECORDS).repartition(7)
    work = run_folder(spark, "test-history")
    found = history.record_versions(frame, lambda df, name: refresh.land(df, f"{work}/{name}")).collect()

    def utc(at):
        return None if at is None else at.astimezone(dt.timezone.utc)

    got = sorted((*r[:5], tuple(sorted(r["attrs"].items())), utc(r["valid_from"]), utc(r["valid_to"]), r["fetches"]) for r in found)
    assert got == sorted(direct_versions(rows))
    assert max(r["fetches"] for r in found if r["url"] == "steady") == 800


def test_no_versions_of_nothing(spark):
    work = run_folder(spark, "test-history")
    none = history.record_versions(spark.createDataFrame([], RECORDS), lambda df, name: refresh.land(df, f"{work}/{name}"))
    assert none.count() == 0


def test_a_month_equals_a_refresh_of_the_log_until_then(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = spark_rows(jobs.report_by_month(spark, folder))
    log = tables.read_fetch_log(spark, folder)
    months = sorted({(r["at"].year, r["at"].month) for r in log.select(F.col("fetched_at").alias("at")).collect()})
    assert {(r[0].year, r[0].month) for r in got} <= set(months)
    for year, month in (months[2], months[-1]):
        until = dt.datetime(year, month + 1, 1, tzinfo=dt.timezone.utc)
        stages = ingest.run_crawl(log.where(F.col("fetched_at") < F.lit(until)), run_folder(spark, "test-history"))
        latest = ingest.incoming_records(stages).checkpoint()
        labels = analytics.label_dominant(latest.select("id", "name", "tags"), sync.incoming_attributes(latest))
        dominant = labels.where("label = 'tanky'").groupBy("tags").agg(F.count("*").alias("d"))
        rows = analytics.count_by_tags(latest).join(dominant, "tags", "left").collect()
        wanted = {(dt.date(year, month, 1), r["tags"], r["entity_count"], r["d"] or 0) for r in rows}
        assert wanted == {r for r in got if (r[0].year, r[0].month) == (year, month)}


def test_history_ends_with_the_current_record(spark, data_root):
    folder = f"{data_root}/odd"
    versions = jobs.record_history(spark, folder)
    current = {r["url"]: r for r in versions.where("valid_to is null").collect()}
    assert len(current) == versions.select("url").distinct().count()
    for r in jobs.normalize_details(spark, folder).collect():
        assert [current[r["url"]][c] for c in ("id", "name", "tags", "attrs")] == [r[c] for c in ("id", "name", "tags", "attrs")]


def test_compacting_again_changes_nothing(spark, data_root):
    log = tables.read_fetch_log(spark, f"{data_root}/odd")
    work = run_folder(spark, "test-history")
    once = history.compact(log, lambda df, name: refresh.land(df, f"{work}/1/{name}")).checkpoint()
    again = history.compact(once, lambda df, name: refresh.land(df, f"{work}/2/{name}"))
    assert spark_rows(again) == spark_rows(once)
    assert once.count() < log.select("fetch_id").distinct().count()
