"""Fetching from executors and crawling live, against an in-process fake API.

The documents below are made up for the test; no network is used.
"""

from __future__ import annotations

import json

from entityflow.functions.documents import DocumentFields
from entityflow.plans.live import crawl_live, fetch_urls_live, ingest_live
from entityflow.plans.snapshots import SnapshotStore
from entityflow.session import run_folder
from entityflow.sources.http import http_api

B = "https://api.test"


def fake_site() -> dict:
    return {
        f"{B}/index/": (200, {"results": [{"name": "group-i", "url": f"{B}/group/1/"},
                                          {"name": "group-ii", "url": f"{B}/group/2/"}]}),
        f"{B}/group/1/": (200, {"members": [{"url": f"{B}/member/{i}/"} for i in range(1, 6)]}),
        **{f"{B}/member/{i}/": (200, {"variants": [{"is_default": True, "entity": {"url": f"{B}/entity/{i}/"}}]})
           for i in range(1, 6)},
        **{f"{B}/entity/{i}/": (200, {"id": i, "name": f"e{i}", "types": [{"type": {"name": "t"}}],
                                      "stats": [{"base_stat": i, "stat": {"name": "hp"}}]}) for i in range(1, 5)},
        f"{B}/entity/5/": (503, None),
    }


def index_urls(spark):
    return spark.createDataFrame([(f"{B}/index/",)], "url string")


def make_fetcher(site: dict):
    pages = {url: (status, None if body is None else json.dumps(body)) for url, (status, body) in site.items()}

    def fetch(url: str):
        if url.endswith("/timeout/"):
            raise TimeoutError("made-up timeout")
        status, body = pages.get(url, (404, "not found"))
        return status, body, None

    return fetch


def test_fetch_urls_live_lands_every_url(spark):
    urls = spark.createDataFrame([(f"{B}/entity/{i}/",) for i in range(1, 7)] + [(f"{B}/timeout/",)], "url string")
    log = fetch_urls_live(spark, urls, run_folder(spark, "test-live"), http_api(make_fetcher(fake_site()), partitions=3))
    got = {r["url"]: (r["status"], r["error"] is not None) for r in log.collect()}
    assert got[f"{B}/entity/1/"] == (200, False)
    assert got[f"{B}/entity/5/"] == (503, False)
    assert got[f"{B}/entity/6/"] == (404, False)
    assert got[f"{B}/timeout/"] == (None, True)
    assert len(got) == 7


def test_crawl_live_reaches_records(spark):
    stages = crawl_live(index_urls(spark), run_folder(spark, "test-live"), http_api(make_fetcher(fake_site()), partitions=2))
    records = sorted((r["id"], r["attrs"]["hp"]) for r in stages.records.collect())
    assert records == [(1, 1), (2, 2), (3, 3), (4, 4)]
    rejects = {(r["level"], r["url"], r["reason"]) for r in stages.fetch_rejects.collect()}
    assert rejects == {("detail", f"{B}/entity/5/", "http_error")}


def test_ingest_live_publishes_and_then_syncs(spark):
    store = SnapshotStore(spark, run_folder(spark, "test-live-store"))
    site = fake_site()
    api = http_api(make_fetcher(site), partitions=2)
    ingest_live(index_urls(spark), store, run_folder(spark, "test-live"), "full", api=api)
    assert sorted((r["entity_id"], r["attr"], r["value"]) for r in store.read()[1].collect()) == [(i, "hp", i) for i in range(1, 5)]

    # Entity 1 changes, entity 5 answers at last, and entity 4 fails: its rows stay.
    site[f"{B}/entity/1/"][1]["stats"] = [{"base_stat": 9, "stat": {"name": "speed"}}]
    site[f"{B}/entity/5/"] = (200, site[f"{B}/entity/4/"][1] | {"id": 5, "name": "e5"})
    site[f"{B}/entity/4/"] = (503, None)
    done = ingest_live(index_urls(spark), store, run_folder(spark, "test-live"), api=http_api(make_fetcher(site), partitions=2))
    loads = [(r["name"], r["members"], r["details"], r["records"], r["attribute_rows"]) for r in done.loads.collect()]
    assert loads == [("group-i", 5, 5, 4, 4)]
    entities, attributes = store.read()
    assert sorted((r["id"], r["name"]) for r in entities.collect()) == [(i, f"e{i}") for i in range(1, 6)]
    assert sorted((r["entity_id"], r["attr"], r["value"]) for r in attributes.collect()) == [
        (1, "speed", 9), (2, "hp", 2), (3, "hp", 3), (4, "hp", 4), (5, "hp", 4),
    ]


def renamed(value, names: dict):
    """A document with each object's fields renamed; keys are (enclosing list or object, field)."""

    def walk(v, inside):
        if isinstance(v, dict):
            return {names.get((inside, k), k): walk(x, k) for k, x in v.items()}
        return [walk(x, inside) for x in v] if isinstance(v, list) else v

    return walk(value, "")


def test_renamed_fields_change_nothing(spark):
    names = {
        ("", "results"): "all groups", ("results", "name"): "title", ("results", "url"): "href",
        ("", "members"): "items", ("members", "url"): "link.to",
        ("", "variants"): "forms", ("variants", "is_default"): "main?", ("variants", "entity"): "thing", ("entity", "url"): "at",
        ("", "id"): "key", ("", "name"): "label", ("", "types"): "kinds", ("types", "type"): "kind", ("type", "name"): "k",
        ("", "stats"): "numbers", ("stats", "stat"): "what's", ("stat", "name"): "n", ("stats", "base_stat"): "v",
    }
    fields = DocumentFields(
        "all groups", "title", "href", "items", "link.to", "forms", "main?", "thing", "at",
        "key", "label", "kinds", "kind", "k", "numbers", "what's", "n", "v",
    )
    found = []
    for site, known in ((fake_site(), DocumentFields()), ({u: (s, renamed(b, names)) for u, (s, b) in fake_site().items()}, fields)):
        stages = crawl_live(index_urls(spark), run_folder(spark, "test-live"), http_api(make_fetcher(site)), fields=known)
        found.append(sorted((r["id"], r["name"], r["tags"], str(r["attrs"])) for r in stages.records.collect()))
    assert found[0] == found[1] and len(found[0]) == 4


def test_only_linked_urls_are_requested_and_each_once(spark):
    asked = []
    api = http_api(make_fetcher(fake_site()), partitions=2)

    def counting(urls):
        asked.extend(r["url"] for r in urls.collect())
        return api(urls)

    crawl_live(index_urls(spark).union(index_urls(spark)), run_folder(spark, "test-live"), counting)
    unlinked = {f"{B}/group/2/"}
    assert sorted(asked) == sorted(set(fake_site()) - unlinked)
