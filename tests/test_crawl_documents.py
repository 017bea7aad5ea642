"""Crawl stages over hand-built landed responses.

All urls, bodies and statuses are made up for the test; several bodies are
deliberately broken to exercise the rejection rules.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from entityflow import schemas
from entityflow.functions.documents import parse_document
from entityflow.operators import crawl
from entityflow.plans.ingest import run_crawl
from entityflow.session import run_folder

BASE = "https://api.test"
T0 = dt.datetime(2026, 1, 1)


def log_frame(spark, rows):
    """rows: (url, stage, status, body) or (url, stage, status, body, minutes, fetch_id)."""
    out = []
    for n, r in enumerate(rows):
        url, stage, status, body = r[:4]
        minutes = r[4] if len(r) > 4 else n
        fetch_id = r[5] if len(r) > 5 else n + 1
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        at = T0 + dt.timedelta(minutes=minutes)
        error = "timeout" if status is None else None
        out.append((fetch_id, url, stage, status, text, error, at, at + dt.timedelta(minutes=1)))
    return spark.createDataFrame(out, schemas.FETCH_LOG)


def detail(id_, name, types=None, stats=None, **extra):
    d = {"id": id_, "name": name}
    if types is not None:
        d["types"] = [{"slot": i, "type": {"name": t}} for i, t in enumerate(types)]
    if stats is not None:
        d["stats"] = [{"base_stat": v, "stat": {"name": k}} for k, v in stats]
    d.update(extra)
    return d


def normalise(spark, bodies):
    rows = [(f"{BASE}/entity/{i}/", "detail", 200, b) for i, b in enumerate(bodies)]
    responses = crawl.current_responses(log_frame(spark, rows))
    out = crawl.normalise_documents(crawl.detail_documents(responses)).collect()
    return {int(r["url"].rstrip("/").rsplit("/", 1)[1]): r for r in out}


def test_valid_detail(spark):
    body = detail(1, "e1", ["grass", "poison"], [("hp", 50), ("speed", 0)])
    r = normalise(spark, [body])[0]
    assert r["reason"] is None
    assert (r["id"], r["name"], r["tags"], r["attrs"]) == (1, "e1", "grass/poison", {"hp": 50, "speed": 0})


def test_type_names_dropped_and_joined(spark):
    body = {"id": 2, "name": "e2", "types": [
        {"type": {"name": "b"}}, {"type": {"name": None}}, {"type": {"name": ""}}, {"type": {"name": "a"}}, {"type": {}}]}
    r = normalise(spark, [body])[0]
    assert r["reason"] is None and r["tags"] == "b/a" and r["attrs"] == {}


def test_missing_lists_are_empty(spark):
    r = normalise(spark, [{"id": 3, "name": "e3"}])[0]
    assert r["reason"] is None and r["tags"] == "" and r["attrs"] == {}


def test_last_entry_wins_then_nulls_drop(spark):
    stats = [{"base_stat": 1, "stat": {"name": "a"}}, {"base_stat": 2, "stat": {"name": "b"}},
             {"base_stat": 3, "stat": {"name": "a"}}, {"base_stat": None, "stat": {"name": "b"}},
             {"base_stat": 4, "stat": {"name": None}}]
    r = normalise(spark, [{"id": 4, "name": "e4", "stats": stats}])[0]
    assert r["reason"] is None and r["attrs"] == {"a": 3}


@pytest.mark.parametrize(
    "body, reason",
    [
        ({"id": 5, "name": "e5", "stats": None}, "bad_stats"),
        ({"id": 5, "name": "e5", "stats": [{"base_stat": 1, "stat": None}]}, "bad_stats"),
        ({"id": 5, "name": "e5", "stats": [None]}, "bad_stats"),
        ({"id": 5, "name": "e5", "types": None}, "bad_types"),
        ({"id": 5, "name": "e5", "types": [{"type": None}]}, "bad_types"),
        ({"id": 0, "name": "e5"}, "bad_id"),
        ({"name": "e5"}, "bad_id"),
        ({"id": None, "name": "e5"}, "bad_id"),
        ({"id": 5, "name": ""}, "bad_name"),
        ({"id": 5}, "bad_name"),
        ({"id": 0, "name": "", "stats": None, "types": None}, "bad_stats"),
    ],
)
def test_rejections(spark, body, reason):
    assert normalise(spark, [body])[0]["reason"] == reason


def test_responses_pick_latest_and_parse(spark):
    rows = [
        (f"{BASE}/a/", "detail", 200, {"id": 1}, 5, 10),
        (f"{BASE}/a/", "detail", 404, None, 9, 11),        # newest: a gives nothing
        (f"{BASE}/b/", "detail", 200, "{bad", 1, 12),       # broken body
        (f"{BASE}/c/", "detail", None, None, 1, 13),        # no response
        (f"{BASE}/d/", "detail", 200, "[1, 2]", 1, 14),     # JSON, not an object
        (f"{BASE}/e/", "detail", 200, {"id": 2}, 3, 15),
        (f"{BASE}/e/", "detail", 200, {"id": 2}, 3, 15),    # landed twice
        (f"{BASE}/f/", "detail", 500, {"id": 3}, 3, 16),    # error status with a body
        (f"{BASE}/g/", "detail", 200, '{"id": 4, "id": 5}', 3, 17),    # a repeated key is still an object
    ]
    r = {x["url"][len(BASE) + 1:-1]: x for x in crawl.current_responses(log_frame(spark, rows)).collect()}
    assert {k: v["has_document"] for k, v in r.items()} == {
        "a": False, "b": False, "c": False, "d": False, "e": True, "f": False, "g": True}
    assert r["a"]["status"] == 404 and r["a"]["fetch_id"] == 11
    fails = {(x["stage"], x["reason"]): x["url_count"] for x in crawl.fetch_failures(crawl.current_responses(log_frame(spark, rows))).collect()}
    assert fails == {("detail", "http_error"): 2, ("detail", "bad_body"): 2, ("detail", "no_response"): 1}


def _site(spark, group_members=None, variants=None, index_body=None):
    index = f"{BASE}/catalogue/1/group/"
    g1, g2 = f"{BASE}/group/1/", f"{BASE}/group/2/"
    members = group_members or [{"name": "m1", "url": f"{BASE}/member/1/"}, {"name": "m2", "url": f"{BASE}/member/2/"}]
    rows = [
        (index, "index", 200, index_body or {"results": [{"name": "group-i", "url": g1}, {"name": "group-ii", "url": g2}]}),
        (g1, "group", 200, {"members": members}),
        (g2, "group", 200, {"members": [{"url": f"{BASE}/member/3/"}]}),
        (f"{BASE}/member/1/", "member", 200, {"variants": variants or [
            {"is_default": False, "entity": {"url": f"{BASE}/entity/9/"}},
            {"is_default": True, "entity": {"url": f"{BASE}/entity/1/"}},
            {"is_default": True, "entity": {"url": f"{BASE}/entity/8/"}}]}),
        (f"{BASE}/member/2/", "member", 200, {"variants": [{"is_default": True, "entity": {"url": f"{BASE}/entity/2/"}}]}),
        (f"{BASE}/member/3/", "member", 200, {"variants": [{"is_default": True, "entity": {"url": f"{BASE}/entity/3/"}}]}),
        (f"{BASE}/entity/1/", "detail", 200, detail(1, "e1", ["grass"], [("hp", 5)])),
        (f"{BASE}/entity/2/", "detail", 404, None),
        (f"{BASE}/entity/3/", "detail", 200, detail(3, "e3", ["ice"], [("hp", 7)])),
        (f"{BASE}/entity/8/", "detail", 200, detail(8, "e8", ["x"], [("hp", 1)])),
        (f"{BASE}/entity/9/", "detail", 200, detail(9, "e9", ["x"], [("hp", 1)])),
    ]
    return log_frame(spark, rows)


def test_crawl_follows_first_default_of_allowed_group(spark):
    stages = run_crawl(_site(spark), run_folder(spark, "test-crawl"))
    assert [r["name"] for r in stages.groups.collect()] == ["group-i"]
    resolved = {r["member_url"]: r["detail_url"] for r in stages.resolved.collect()}
    assert resolved == {f"{BASE}/member/1/": f"{BASE}/entity/1/", f"{BASE}/member/2/": f"{BASE}/entity/2/"}
    records = stages.records.collect()
    assert [(r["id"], r["tags"]) for r in records] == [(1, "grass")]
    fetch_rejects = {(r["level"], r["url"]) for r in stages.fetch_rejects.collect()}
    assert fetch_rejects == {("detail", f"{BASE}/entity/2/")}


def test_member_without_url_drops_whole_group(spark):
    log = _site(spark, group_members=[{"name": "m1", "url": f"{BASE}/member/1/"}, {"name": "m2"}])
    stages = run_crawl(log, run_folder(spark, "test-crawl"))
    assert stages.members.count() == 0 and stages.records.count() == 0


def test_first_default_without_url_is_not_retried(spark):
    variants = [{"is_default": True, "entity": {"name": "x"}}, {"is_default": True, "entity": {"url": f"{BASE}/entity/8/"}}]
    stages = run_crawl(_site(spark, variants=variants), run_folder(spark, "test-crawl"))
    assert f"{BASE}/member/1/" not in {r["member_url"] for r in stages.resolved.collect()}


def test_index_without_results_lists_nothing(spark):
    stages = run_crawl(_site(spark, index_body={"count": 0}), run_folder(spark, "test-crawl"))
    assert stages.groups.count() == 0 and stages.records.count() == 0


def test_all_groups_crawl(spark):
    stages = run_crawl(_site(spark), run_folder(spark, "test-crawl"), allowed=None)
    assert sorted(r["id"] for r in stages.records.collect()) == [1, 3]


@pytest.mark.parametrize("bad_id", ['"7"', "true", "7.5"])
def test_id_must_be_a_json_integer(spark, bad_id):
    body = '{"id": %s, "name": "e7"}' % bad_id
    assert normalise(spark, [body])[0]["reason"] == "bad_id"


def test_a_body_is_parsed_once_per_document(spark, capsys):
    bodies = spark.createDataFrame([('{"id": 1}',), ('{"id": 1} x',), ("[1]",), (None,)], "body string")
    parsed = bodies.select(parse_document(F.col("body")).alias("doc"))
    parsed.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
    assert [r[0] for r in parsed.select(F.col("doc").isNotNull()).collect()] == [True, False, False, False]
