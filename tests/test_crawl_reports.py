"""Reports on a crawl's losses, loads and freshness, on made-up responses worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from entityflow import jobs
from entityflow.operators import analytics, crawl, requests
from entityflow.operators.percentiles import exact_percentiles
from entityflow.plans import ingest
from entityflow.schemas import FETCH_ATTEMPTS
from entityflow.session import run_folder
from tests.compare import diff, spark_rows
from tests.test_crawl_documents import BASE, T0, detail, log_frame

INDEX = f"{BASE}/catalogue/1/group/"
G = [f"{BASE}/group/{i}/" for i in range(5)]
M = [f"{BASE}/member/{i}/" for i in range(6)]
E = [f"{BASE}/entity/{i}/" for i in range(6)]


def _member(entity):
    return {"variants": [{"is_default": True, "entity": {"url": entity}}]}


@pytest.fixture(scope="module")
def log(spark):
    """Group 0 is listed twice and holds member 0 twice; group 1 failed, group 2 was never fetched, group 3 is broken."""
    groups = [("group-i", G[0]), ("group-i", G[0]), ("group-i", G[1]), ("group-i", G[2]), ("group-i", None), ("other", G[3])]
    return log_frame(spark, [
        (INDEX, "index", 200, {"results": [{"name": n, "url": u} for n, u in groups]}),
        (G[0], "group", 200, {"members": [{"url": M[0]}, {"url": M[0]}, {"url": M[1]}, {"url": M[2]}, {"url": M[3]}]}),
        (G[1], "group", 500, None),
        (G[1], "group", None, None),
        (G[3], "group", 200, {"members": [{"url": M[0]}, {"name": "no link"}]}),
        (M[0], "member", 200, _member(E[0])),
        (M[1], "member", 200, _member(E[1])),
        (M[2], "member", 200, "{cut off"),
        (M[3], "member", 200, _member(E[3])),
        (E[0], "detail", 200, detail(10, "e0", ["a"], [("hp", 1), ("speed", 2)])),
        (E[1], "detail", 404, None),
        (E[3], "detail", 200, detail(0, "no id")),
        (f"{BASE}/unlinked/", "detail", 500, None),
    ])


@pytest.fixture(scope="module")
def stages(spark, log):
    return ingest.run_crawl(log, run_folder(spark, "test-reports"), allowed=None)


def test_loads_per_listed_group(stages):
    loads = crawl.group_loads(stages.groups, stages.members, stages.resolved, stages.records).collect()
    got = {r["position"]: (r["group_url"], r["members"], r["details"], r["records"], r["attribute_rows"]) for r in loads}
    full = (G[0], 5, 4, 2, 4)
    assert got == {0: full, 1: full, 2: (G[1], 0, 0, 0, 0), 3: (G[2], 0, 0, 0, 0), 4: (None, 0, 0, 0, 0), 5: (G[3], 0, 0, 0, 0)}


def test_group_strength(spark):
    """Id 2 is under both names; of id 1's records the newest counts; group c has no entities."""
    groups = spark.createDataFrame([("a", "u1"), ("a", "u1"), ("a", "u2"), (None, "u2"), ("c", None)], "name string, group_url string")
    records = spark.createDataFrame([("u1", 1), ("u1", 1), ("u1", 3), ("u2", 2)], "group_url string, id long")
    latest = spark.createDataFrame([(1, {"hp": 9, "speed": 1}), (2, {"hp": 1, "speed": 4}), (3, {})], "id long, attrs map<string,bigint>")
    found = analytics.group_strength(groups, records, latest).collect()
    assert {tuple(r) for r in found} == {("a", 3, 7.5, 10, 1), (None, 1, 5.0, 5, 0), ("c", 0, None, None, 0)}


def test_urls_to_retry(stages, log):
    rows = crawl.urls_to_retry(ingest.links_per_level(stages), stages.responses, log).collect()
    assert {tuple(r) for r in rows} == {
        ("group", G[1], "no_response", 1, 2),
        ("group", G[2], "never_fetched", 1, 0),
        ("member", M[2], "bad_body", 2, 1),
        ("detail", E[1], "http_error", 2, 1),
    }


def test_freshness(stages, log):
    rows = crawl.freshness(ingest.links_per_level(stages), stages.responses, log, ingest.CRAWL_LEVELS).collect()
    # Responses are a minute apart, and the newest is the thirteenth.
    assert {r["level"]: tuple(r)[1:] for r in rows} == {
        "index": (1, 720, 720, 720, 720),
        "group": (2, 480, 480, 660, 660),
        "member": (3, 240, 360, 420, 420),
        "detail": (2, 60, 60, 180, 180),
    }
    nothing = log.where("false")
    empty = crawl.freshness(ingest.links_per_level(stages).where("false"), stages.responses, nothing, ingest.CRAWL_LEVELS)
    assert {tuple(r) for r in empty.collect()} == {(level, 0, None, None, None, None) for level in ingest.CRAWL_LEVELS}


def test_unreached_entities(spark, stages):
    stored = spark.createDataFrame([(10, "e0", "a"), (11, None, None), (12, "x", ""), (13, "y", "t")], "id long, name string, tags string")
    answering = spark.createDataFrame([(11,), (11,), (10,)], "id long")
    seen = spark.createDataFrame([(11, T0), (11, T0 + dt.timedelta(days=1)), (12, T0)], "id long, fetched_at timestamp")
    rows = crawl.unreached_entities(stored, stages.records, answering, seen).collect()
    assert {r["id"]: (r["name"], r["answering"], r["last_seen"]) for r in rows} == {
        11: (None, True, T0 + dt.timedelta(days=1)), 12: ("x", False, T0), 13: ("y", False, None)}


def test_back_off(spark):
    """Three throttled fetches: one waits exactly as told, one is early, one gives up."""
    def at(seconds):
        return dt.datetime(2026, 3, 1, 23, 59, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    def wait(value, name="retry-AFTER"):
        return [("Date", "x"), (name, value), ("Retry-After", "999999")]

    attempts = [
        (1, 1, at(0), 429, 500, wait("10")), (1, 2, at(10.5), 200, 20, []),
        (2, 1, at(0), 429, None, wait("10")), (2, 2, at(9.999999), 429, 1, wait("1234567")), (2, 3, at(30), 503, 1, None),
        (3, 1, at(70), 429, 1, wait("7\n")), (4, 1, at(0), 200, 1, wait("5")),
    ]
    rows = requests.rate_limit_backoff(spark.createDataFrame(attempts, FETCH_ATTEMPTS)).collect()
    assert {tuple(r) for r in rows} == {
        (dt.date(2026, 3, 1), 3, 3, 1, 1, 10),
        (dt.date(2026, 3, 2), 1, 0, 0, 0, 0),
    }


def test_exact_percentiles(spark):
    rows = [("a", v) for v in [5, 1, 1, 9, None]] + [("b", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", {"p50": 50, "p75": 75, "p76": 76})
    assert {tuple(r) for r in found.collect()} == {("a", 5, 4, 1, 9, 1, 5, 9), ("b", 1, 0, None, None, None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requested_crawl_equals_ingest_of_landed_responses(spark, data_root, folder):
    got = spark_rows(jobs.ingest_live(spark, f"{data_root}/{folder}"))
    want = spark_rows(jobs.ingest_incremental(spark, f"{data_root}/{folder}"))
    assert got == want, diff(got, want)


def test_loads_add_up_to_the_crawl(spark, data_root):
    folder = f"{data_root}/sf0.01"
    loads = jobs.load_summary_per_group(spark, folder).collect()
    assert sum(r["records"] for r in loads) == jobs.crawl_records_all_groups(spark, folder).count()


def test_answering_entities_were_seen(spark, data_root):
    assert jobs.unreached_entities(spark, f"{data_root}/sf0.01").where("answering and last_seen is null").count() == 0
