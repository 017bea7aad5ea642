"""Analytics on a hand-built table covering ties, nulls, repeated tags and missing rows.

The entities and values are made up for the test; each row exercises one rule.
"""

from __future__ import annotations

import pytest

from entityflow.operators import analytics

ATTRS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
M = "missing"

# id: (tags, values in ATTRS order; M means no row)
TABLE = {
    1: ("grass/poison", (50, 40, 40, 60, 60, 50)),
    2: ("grass/poison", (80, 40, 40, 50, 50, 40)),
    3: ("grass/poison", (30, 30, 30, 30, 30, 50)),
    4: ("poison/grass", (40, 40, 90, 40, 40, 40)),
    5: ("water", (70, 70, 10, 10, 10, 10)),
    6: ("water", (10, 10, 60, 10, 10, 10)),
    7: ("water", (M, M, M, M, M, M)),
    8: ("rock", (20, 20, 99, 20, 20, 20)),
    9: ("rock", (M, 0, M, M, M, M)),
    10: ("", (5, M, M, M, M, 9)),
    11: (None, (7, M, M, M, M, M)),
    12: (" Fire //fire", (M, M, M, M, M, 33)),
    13: ("ice", (None, M, M, M, M, M)),
    14: ("ice", (-1, -5, M, M, M, M)),
}


def _frames(spark, table=TABLE, orphan=True):
    entities = spark.createDataFrame(
        [(i, f"e{i}", tags) for i, (tags, _) in table.items()], "id bigint, name string, tags string"
    )
    rows = [(i, a, v) for i, (_, vals) in table.items() for a, v in zip(ATTRS, vals) if v != M]
    if orphan:
        rows.append((99, "hp", 500))
    attributes = spark.createDataFrame(rows, "entity_id bigint, attr string, value bigint")
    return entities, attributes


@pytest.fixture(scope="module")
def frames(spark):
    return _frames(spark)


def test_input_sizes(frames):
    e, a = frames
    assert e.count() == 14
    assert a.count() == 51


def test_count_by_tags(frames):
    e, _ = frames
    got = {r["tags"]: r["entity_count"] for r in analytics.count_by_tags(e).collect()}
    assert got == {
        "grass/poison": 3, "water": 3, "rock": 2, "ice": 2,
        "poison/grass": 1, "": 1, None: 1, " Fire //fire": 1,
    }


def test_count_by_tags_is_ordered(frames):
    e, _ = frames
    counts = [r["entity_count"] for r in analytics.count_by_tags(e).collect()]
    assert counts == sorted(counts, reverse=True)


def test_count_by_tag(frames):
    e, _ = frames
    got = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag(e).collect()}
    assert got == {"grass": 4, "poison": 4, "water": 3, "rock": 2, "ice": 2, "fire": 1}


def test_count_by_tag_lateral_keeps_blank_piece(spark, frames):
    e, _ = frames
    got = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag_lateral(e).collect()}
    assert got == {"grass": 4, "poison": 4, "water": 3, "rock": 2, "ice": 2, "fire": 1}
    extra = e.unionByName(spark.createDataFrame([(20, "e20", "a/ ")], e.schema))
    lateral = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag_lateral(extra).collect()}
    plain = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag(extra).collect()}
    assert lateral[""] == 1 and "" not in plain


def test_rank_by_tags(frames):
    e, a = frames
    rows = analytics.rank_by_tags(e, a).collect()
    got = {r["entity_id"]: (r["total"], r["rank_in_tags"]) for r in rows}
    assert got == {
        1: (300, 1), 2: (300, 1), 3: (200, 3), 4: (290, 1), 5: (180, 1), 6: (110, 2),
        8: (199, 1), 9: (0, 2), 10: (14, 1), 11: (7, 1), 12: (33, 1), 13: (None, 2), 14: (-6, 1),
    }
    keys = [(r["tags"] is not None, r["tags"] or "", r["rank_in_tags"]) for r in rows]
    assert keys == sorted(keys)


def test_rank_by_tag_repeated_token_competes_twice(frames):
    e, a = frames
    rows = analytics.rank_by_tag(e, a).collect()
    got = sorted((r["tag"], r["entity_id"], r["rank_in_tag"]) for r in rows)
    want = sorted(
        [("grass", 1, 1), ("grass", 2, 1), ("grass", 4, 3), ("grass", 3, 4)]
        + [("poison", 1, 1), ("poison", 2, 1), ("poison", 4, 3), ("poison", 3, 4)]
        + [("water", 5, 1), ("water", 6, 2), ("rock", 8, 1), ("rock", 9, 2)]
        + [("ice", 14, 1), ("ice", 13, 2), ("fire", 12, 1), ("fire", 12, 1)]
    )
    assert got == want


def test_top_k_per_tag_keeps_ties_at_cut(spark):
    table = {i: ("t", (10 if i <= 4 else i * 10, M, M, M, M, M)) for i in range(1, 7)}
    e, a = _frames(spark, table, orphan=False)
    got = sorted(r["entity_id"] for r in analytics.top_k_per_tag(e, a, k=3).collect())
    # totals: ids 6 and 5 lead (60, 50), then ids 1-4 tie at 10 with rank 3
    assert got == [1, 2, 3, 4, 5, 6]
    got2 = sorted(r["entity_id"] for r in analytics.top_k_per_tag(e, a, k=2).collect())
    assert got2 == [5, 6]


def test_label_dominant(frames):
    e, a = frames
    got = {r["entity_id"]: r["label"] for r in analytics.label_dominant(e, a).collect()}
    assert got == {
        1: "not_tanky", 2: "tanky", 3: "not_tanky", 4: "tanky", 5: "tanky", 6: "tanky",
        8: "tanky", 9: "tanky", 10: "not_tanky", 11: "tanky", 12: "not_tanky",
        13: "not_tanky", 14: "not_tanky",
    }


def test_top_dominant_groups(frames):
    e, a = frames
    got = {r["tags"]: r["dominant_count"] for r in analytics.top_dominant_groups(e, a).collect()}
    assert got == {"water": 2, "rock": 2}


def test_top_dominant_groups_empty_when_nobody_dominant(spark):
    e, a = _frames(spark, {i: TABLE[i] for i in (1, 3)}, orphan=False)
    assert analytics.top_dominant_groups(e, a).count() == 0


def test_top_dominant_tags_and_counts(frames):
    e, a = frames
    top = {r["tag"]: r["dominant_count"] for r in analytics.top_dominant_tags(e, a).collect()}
    assert top == {"water": 2, "rock": 2, "grass": 2, "poison": 2}
    per = {r["tag"]: (r["entity_count"], r["dominant_count"]) for r in analytics.dominant_count_per_tag(e, a).collect()}
    assert per["fire"] == (1, 0) and per["ice"] == (2, 0) and per["grass"] == (4, 2)


def test_split_tags_positions(spark):
    e = spark.createDataFrame([(1, "x", " Fire //fire"), (2, "y", None), (3, "z", "")], "id bigint, name string, tags string")
    got = sorted((r["id"], r["position"], r["tag"]) for r in analytics.split_tags(e).collect())
    assert got == [(1, 0, "fire"), (1, 2, "fire")]


def test_tabs_are_not_trimmed(spark):
    e = spark.createDataFrame([(1, "x", "a\t/ b ")], "id bigint, name string, tags string")
    got = sorted(r["tag"] for r in analytics.count_by_tag(e).collect())
    assert got == ["a\t", "b"]


def test_unicode_lower_case(spark):
    e = spark.createDataFrame([(1, "x", "ÉCLAIR"), (2, "y", "éclair")], "id bigint, name string, tags string")
    got = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag(e).collect()}
    assert got == {"éclair": 2}


def test_approx_counts_within_five_percent(spark, data_root):
    from entityflow.sources import tables

    for folder in ("sf0.01", "odd"):
        e = tables.read_entities(spark, f"{data_root}/{folder}")
        exact = {r["tag"]: r["entity_count"] for r in analytics.count_by_tag(e).collect()}
        approx = {r["tag"]: r["entity_count"] for r in analytics.approx_count_by_tag(e).collect()}
        assert set(exact) == set(approx)
        for tag, n in exact.items():
            assert abs(approx[tag] - n) <= round(0.05 * n), (tag, n, approx[tag])


def test_approx_quantiles_close_to_exact(spark, data_root):
    import math

    from entityflow.sources import tables

    path = f"{data_root}/sf0.01"
    e, a = tables.read_entities(spark, path), tables.read_attributes(spark, path)
    got = {r["tag"]: r for r in analytics.approx_total_quantiles_per_tag(e, a).collect()}
    pairs = analytics.distinct_tag_pairs(
        analytics.participants(e, a).where("total is not null"), "entity_id", keep=["total"]
    ).collect()
    by_tag: dict[str, list[int]] = {}
    for r in pairs:
        by_tag.setdefault(r["tag"], []).append(r["total"])
    assert set(by_tag) == set(got)
    for tag, totals in by_tag.items():
        totals.sort()
        n = len(totals)
        assert got[tag]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            value = got[tag][col]
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            target = math.ceil(q * n)
            assert ranks, (tag, col, value)
            assert min(ranks) <= target + 0.01 * n and max(ranks) >= target - 0.01 * n
